SELECT employee_code,
       count(*) FILTER (event_day = loan_day) AS same_day,
       count(*) FILTER (event_day <> loan_day) AS other_day,
       count(*) FILTER (loan_day IS NULL) AS events_only,
       count(*) FILTER (event_day IS NULL) AS loans_only
FROM (
    SELECT employee_code, lead_id, min(activity_date) AS event_day
    FROM event_rows
    WHERE is_order AND activity_date >= DATE '2023-10-02'
    GROUP BY ALL
)
FULL JOIN (
    SELECT employee_code, lead_id, CAST(min(appr_ord_date) AS DATE) AS loan_day
    FROM loan_rows
    WHERE appr_ord_date >= TIMESTAMP '2023-10-02'
    GROUP BY ALL
) USING (employee_code, lead_id)
WHERE employee_code IS NOT NULL AND lead_id IS NOT NULL
GROUP BY ALL
