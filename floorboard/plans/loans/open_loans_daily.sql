WITH days AS (
    SELECT CAST(unnest(generate_series(DATE '2023-07-03', DATE '2024-01-24', INTERVAL 1 DAY))
                AS DATE) AS open_date
)
SELECT employee_code, open_date, count(DISTINCT application_dtm) AS current_pipe
FROM loan_rows
JOIN days
    ON open_date >= CAST(in_process_date AS DATE)
   AND open_date < CAST(least(denied_date, funded_date, withdrawn_dt, rescinded_dtm,
                              TIMESTAMP '9999-01-01') AS DATE)
WHERE is_refi AND employee_code IS NOT NULL AND application_dtm IS NOT NULL
GROUP BY ALL
