WITH marked AS (
    SELECT *, event_dtm > lag(event_dtm) OVER (PARTITION BY employee_code ORDER BY event_dtm)
                  + INTERVAL 60 MINUTE AS after_break
    FROM (SELECT DISTINCT * FROM event_rows)
    WHERE employee_code IS NOT NULL AND event_dtm IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY employee_code ORDER BY event_dtm)
                  AS breaks
    FROM marked
)
SELECT employee_code, min(event_dtm) AS started_at, max(event_dtm) AS ended_at,
       count(*) AS event_count, count(*) FILTER (event_name = 'pitch') AS pitches
FROM numbered
GROUP BY employee_code, breaks
