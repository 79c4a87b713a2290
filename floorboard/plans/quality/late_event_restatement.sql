WITH orders_logged AS (
    SELECT *, CAST(date_trunc('week', activity_date) AS DATE) AS week_start,
           loaded_at >= week_start + 7 AS is_late
    FROM event_rows
    WHERE is_order AND employee_code IS NOT NULL
)
SELECT employee_code, week_start, count(*) FILTER (NOT is_late) AS aos_reported,
       count(*) AS aos_final, max(loaded_at) AS settled_at
FROM orders_logged
GROUP BY ALL
HAVING bool_or(is_late)
