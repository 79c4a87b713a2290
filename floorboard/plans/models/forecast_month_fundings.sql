-- The counts that stand beside the month-end forecast.
SELECT employee_code,
       count(*) FILTER (funded_date >= '2023-12-01' AND funded_date < '2023-12-15')
           AS funded_so_far,
       count(*) FILTER (funded_date >= '2023-12-01' AND funded_date < '2024-01-01')
           AS funded_actual
FROM loan_rows
WHERE is_refi AND employee_code IS NOT NULL AND application_dtm < '2023-12-15'
GROUP BY ALL
