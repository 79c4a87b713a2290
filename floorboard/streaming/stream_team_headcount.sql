SELECT team_desc, CAST(date_trunc('week', event_dtm) AS DATE) AS week_start,
       count(DISTINCT user_id) AS headcount
FROM event_rows JOIN roster_rows USING (user_id)
WHERE is_lead AND event_dtm IS NOT NULL AND active_cd = 'y' AND contains(division, 'plus')
GROUP BY ALL
