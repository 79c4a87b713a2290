SELECT employee_code, activity_date,
       CAST(sum(net_web_leads) AS BIGINT) AS net_web_leads,
       CAST(sum(net_router_leads) AS BIGINT) AS net_router_leads,
       CAST(sum(opens) AS BIGINT) AS opens,
       CAST(sum(pitches) AS BIGINT) AS pitches,
       CAST(sum(aos) AS BIGINT) AS aos
FROM ${event_amounts}
WHERE employee_code IS NOT NULL AND activity_date IS NOT NULL
GROUP BY ALL
