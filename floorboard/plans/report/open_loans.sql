SELECT employee_code, fst_nm || ' ' || lst_nm AS ae_name,
       count(DISTINCT application_dtm) AS current_pipe
FROM loan_rows JOIN roster_rows USING (employee_code)
WHERE is_refi AND in_process_date IS NOT NULL
  AND coalesce(funded_date, denied_date, withdrawn_dt, rescinded_dtm) IS NULL
GROUP BY ALL
