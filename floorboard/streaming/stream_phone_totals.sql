SELECT extension, CAST(date_trunc('week', call_date) AS DATE) AS week_start,
       count(*) AS days_reported, CAST(sum(outbounds) AS BIGINT) AS outbounds
FROM ${daily_calls}
GROUP BY ALL
