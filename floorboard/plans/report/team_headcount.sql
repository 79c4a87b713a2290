SELECT team_desc, count(DISTINCT user_id) AS headcount
FROM roster_rows JOIN event_rows USING (user_id), ${report_periods}
WHERE active_cd = 'y' AND contains(division, 'plus') AND is_lead AND event_dtm >= week_start
GROUP BY ALL
