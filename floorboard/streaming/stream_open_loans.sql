SELECT lower(rtrim(ae_emp_id, ' ')) AS employee_code,
       count(DISTINCT application_dtm) AS current_pipe
FROM ${loan_merge}
WHERE regexp_matches(lower(uw_program_nm), 'yr (co|rt)') AND in_process_date IS NOT NULL
  AND coalesce(funded_date, denied_date, withdrawn_dt, rescinded_dtm) IS NULL
  AND ae_emp_id IS NOT NULL AND application_dtm IS NOT NULL
GROUP BY ALL
