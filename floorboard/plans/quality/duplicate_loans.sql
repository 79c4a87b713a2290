SELECT loan_num, count(*) AS row_count, count(DISTINCT l) AS variants,
       count(DISTINCT employee_code) AS aes, count(funded_date) AS funded_rows,
       count(coalesce(funded_date, denied_date, withdrawn_dt, rescinded_dtm))
           NOT IN (0, count(*)) AS state_conflict
FROM loan_rows l
WHERE loan_num IS NOT NULL
GROUP BY loan_num
HAVING row_count > 1
