WITH applications AS (
    SELECT DISTINCT employee_code, application_dtm,
           CAST(report_date - CAST(application_dtm AS DATE) AS INT) AS age
    FROM loan_rows, report_day
    WHERE is_refi AND in_process_date IS NOT NULL
      AND coalesce(funded_date, denied_date, withdrawn_dt, rescinded_dtm) IS NULL
      AND employee_code IS NOT NULL AND application_dtm IS NOT NULL
)
SELECT employee_code,
       count(*) FILTER (age <= 30) AS up_to_30,
       count(*) FILTER (age > 30 AND age <= 60) AS days_31_60,
       count(*) FILTER (age > 60 AND age <= 90) AS days_61_90,
       count(*) FILTER (age > 90) AS over_90,
       max(age) AS oldest_days
FROM applications
GROUP BY ALL
