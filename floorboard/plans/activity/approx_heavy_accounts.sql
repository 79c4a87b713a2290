SELECT CAST(date_trunc('week', activity_date) AS DATE) AS week_start, employee_code,
       count(*) AS event_estimate,
       CAST(sum(count(*)) OVER (PARTITION BY week_start) AS BIGINT) AS week_events
FROM event_rows
WHERE employee_code IS NOT NULL AND activity_date IS NOT NULL
GROUP BY week_start, employee_code
QUALIFY 50 * event_estimate >= week_events
