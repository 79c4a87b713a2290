WITH entries AS (
    SELECT division, CAST(date_trunc('month', funded_date) AS DATE) AS month_start, employee_code,
           count(DISTINCT loan_num) AS funded
    FROM loan_rows JOIN roster_rows USING (employee_code)
    WHERE division IS NOT NULL AND funded_date IS NOT NULL AND loan_num IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (contest ORDER BY funded DESC) AS ae_rank,
       funded / sum(funded) OVER contest AS division_share
FROM entries
WINDOW contest AS (PARTITION BY division, month_start)
QUALIFY ae_rank <= 10
