SELECT employee_code, fst_nm || ' ' || lst_nm AS ae_name,
       count(*) FILTER (funded_date >= month_start) AS funded_mo_other,
       count(*) FILTER (appr_ord_date >= month_start) AS ao_mo_other
FROM loan_rows JOIN roster_rows USING (employee_code), ${report_periods}
WHERE NOT is_refi
GROUP BY ALL
