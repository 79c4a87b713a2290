WITH goals AS (
    SELECT employee_code, min(ao_week) AS goal
    FROM roster_rows JOIN target_rows USING (division)
    WHERE active_cd = 'y' AND expectation = 'goal' AND ao_week > 0
    GROUP BY ALL
)
SELECT employee_code, CAST(date_trunc('week', event_dtm) AS DATE) AS week_start, goal,
       list(event_dtm ORDER BY event_dtm)[goal] AS reached_at
FROM (SELECT DISTINCT * FROM event_rows WHERE is_order AND event_dtm IS NOT NULL)
JOIN goals USING (employee_code)
GROUP BY employee_code, week_start, goal
HAVING count(*) >= goal
