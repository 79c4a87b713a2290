WITH funded AS (
    SELECT lead_id, loan_num, max(loan_amount) AS amount
    FROM loan_rows
    WHERE funded_date IS NOT NULL AND loan_num IS NOT NULL
    GROUP BY ALL
)
SELECT marketing_channel, CAST(date_trunc('month', arrived_at) AS DATE) AS month_start,
       count(DISTINCT lead_id) AS leads,
       count(DISTINCT lead_id) FILTER (lead_id IN (SELECT lead_id FROM loan_rows)) AS applied,
       count(loan_num) AS funded_loans,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS funded_amount
FROM ${lead_arrivals} LEFT JOIN funded USING (lead_id)
GROUP BY marketing_channel, month_start
