-- The counts that stand beside the weekly forecast of orders.
SELECT employee_code, week_start,
       count(*) FILTER (is_order AND activity_date BETWEEN week_start AND week_start + 6)
           AS actual_aos,
       count(*) FILTER (is_order AND activity_date BETWEEN '2023-12-25' AND '2023-12-31')
           AS baseline_aos
FROM event_rows, (SELECT DATE '2024-01-01' + unnest([0, 7, 14]) AS week_start)
WHERE employee_code IS NOT NULL
GROUP BY ALL
HAVING min(activity_date) < '2024-01-01'
