WITH lines AS (SELECT DISTINCT employee_code, extension FROM roster_rows)
SELECT employee_code, fact_date, coalesce(e.leads, 0) AS leads, coalesce(e.aos, 0) AS aos,
       coalesce(l.funded, 0) AS funded, CAST(coalesce(c.outbounds, 0) AS BIGINT) AS outbounds,
       CAST(coalesce(t.talk_sec, 0) AS BIGINT) AS talk_sec
FROM (
    SELECT employee_code, activity_date AS fact_date,
           count(*) FILTER (is_lead) AS leads, count(*) FILTER (is_order) AS aos
    FROM event_rows
    GROUP BY ALL
) e
FULL JOIN (
    SELECT employee_code, CAST(funded_date AS DATE) AS fact_date, count(*) AS funded
    FROM loan_rows
    WHERE is_refi
    GROUP BY ALL
) l USING (employee_code, fact_date)
FULL JOIN (
    SELECT employee_code, call_date AS fact_date, sum(outbounds) AS outbounds
    FROM ${daily_calls} JOIN lines USING (extension)
    GROUP BY ALL
) c USING (employee_code, fact_date)
FULL JOIN (
    SELECT employee_code, call_date AS fact_date, sum(seconds) AS talk_sec
    FROM (
        SELECT extension, call_date, max(coalesce(total_talk_sec, 0)) AS seconds
        FROM talk_rows
        GROUP BY ALL
    )
    JOIN lines USING (extension)
    GROUP BY ALL
) t USING (employee_code, fact_date)
WHERE employee_code IN (SELECT employee_code FROM lines) AND fact_date IS NOT NULL
  AND (e.leads <> 0 OR e.aos <> 0 OR l.funded <> 0 OR c.outbounds <> 0 OR t.talk_sec <> 0)
