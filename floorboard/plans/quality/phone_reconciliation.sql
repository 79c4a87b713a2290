SELECT extension, call_date,
       CASE WHEN s.n IS NULL THEN 'no_snapshot' WHEN t.n IS NULL THEN 'no_talk_row'
            WHEN totals > 1 THEN 'conflicting_talk' END AS problem,
       coalesce(s.n, 0) AS snapshot_rows, coalesce(t.n, 0) AS talk_rows
FROM (SELECT extension, call_date, count(*) AS n FROM snapshot_rows GROUP BY ALL) s
FULL JOIN (
    SELECT extension, call_date, count(*) AS n, count(DISTINCT total_talk_sec) AS totals
    FROM talk_rows
    GROUP BY ALL
) t USING (extension, call_date)
WHERE extension IS NOT NULL AND call_date IS NOT NULL AND problem IS NOT NULL
