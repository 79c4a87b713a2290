WITH steps AS ${lead_events},
starts AS (
    SELECT * FROM steps
    WHERE event_name = 'web lead'
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY event_dtm, event_id) = 1
),
waits AS (
    SELECT s.employee_code, s.lead_id,
           (epoch_us(min(a.event_dtm)) - epoch_us(min(s.event_dtm))) // 1000000 AS wait_sec
    FROM starts s
    LEFT JOIN steps a ON a.lead_id = s.lead_id AND a.is_work AND a.event_dtm >= s.event_dtm
    GROUP BY ALL
)
SELECT employee_code, count(*) AS web_leads, count(wait_sec) AS answered,
       count(*) FILTER (wait_sec <= 3600) AS within_hour,
       quantile_disc(wait_sec, 0.5) AS p50_sec, quantile_disc(wait_sec, 0.9) AS p90_sec
FROM waits
GROUP BY ALL
