SELECT employee_code, CAST(date_trunc('week', activity_date) AS DATE) AS week_start,
       CAST(sum(net_web_leads) AS BIGINT) AS net_web_leads,
       CAST(sum(net_router_leads) AS BIGINT) AS net_router_leads,
       CAST(sum(opens) AS BIGINT) AS opens,
       CAST(sum(pitches) AS BIGINT) AS pitches,
       CAST(sum(aos) AS BIGINT) AS aos
FROM ${event_amounts}
WHERE activity_date IS NOT NULL AND employee_code IN (
    SELECT employee_code FROM roster_rows
    WHERE active_cd = 'y' AND starts_with(division, 'refi plus')
)
GROUP BY ALL
