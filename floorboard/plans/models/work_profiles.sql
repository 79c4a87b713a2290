-- The three traits by which active AEs are sorted into segments.
SELECT DISTINCT employee_code, extension, daily_calls, daily_talk_sec, web_share
FROM roster_rows
JOIN (SELECT extension, avg(outbounds) AS daily_calls FROM ${daily_calls} GROUP BY ALL)
    USING (extension)
JOIN (SELECT extension, avg(total_talk_sec) AS daily_talk_sec FROM talk_rows GROUP BY ALL)
    USING (extension)
JOIN (
    SELECT employee_code, avg(if(event_name = 'web lead', 1, 0)) AS web_share
    FROM event_rows
    WHERE is_lead
    GROUP BY ALL
) USING (employee_code)
WHERE active_cd = 'y' AND daily_talk_sec IS NOT NULL
