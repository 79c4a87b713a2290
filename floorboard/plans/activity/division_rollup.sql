SELECT week_start,
       CASE grouping(division, team_desc) WHEN 0 THEN 'team' WHEN 1 THEN 'division' ELSE 'floor' END
           AS grain,
       division, team_desc,
       count(DISTINCT employee_code) AS aes,
       count(DISTINCT event_id) FILTER (is_lead) AS leads,
       count(DISTINCT event_id) FILTER (is_order) AS aos
FROM (SELECT *, CAST(date_trunc('week', activity_date) AS DATE) AS week_start FROM event_rows)
JOIN roster_rows USING (employee_code)
WHERE week_start IS NOT NULL
GROUP BY week_start, ROLLUP (division, team_desc)
