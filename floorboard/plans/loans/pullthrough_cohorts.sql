WITH per_loan AS (
    SELECT employee_code, program_class, loan_num,
           CAST(min(pre_in_process_dtm) AS DATE) AS start_day,
           CAST(min(funded_date) AS DATE) AS funding_day
    FROM ${classified_loans}
    WHERE employee_code IS NOT NULL AND loan_num IS NOT NULL
    GROUP BY ALL
)
SELECT employee_code, program_class, CAST(date_trunc('month', start_day) AS DATE) AS cohort_month,
       count(*) AS loan_count, count(funding_day) AS funded,
       count(*) FILTER (funding_day BETWEEN start_day AND start_day + 30) AS funded_30d,
       count(*) FILTER (funding_day BETWEEN start_day AND start_day + 60) AS funded_60d,
       count(funding_day) / count(*) AS pullthrough_rate
FROM per_loan
WHERE start_day IS NOT NULL
GROUP BY ALL
