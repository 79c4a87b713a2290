SELECT employee_code, fst_nm || ' ' || lst_nm AS ae_name, division,
       count(*) FILTER (funded_date >= month_start) AS funded_mo,
       count(*) FILTER (appr_ord_date >= month_start) AS ao_mo
FROM loan_rows JOIN roster_rows USING (employee_code), ${report_periods}
WHERE is_refi AND contains(division, 'plus')
GROUP BY ALL
