WITH steps AS ${lead_events},
opened AS (
    SELECT *, (SELECT min(event_dtm) FROM steps s WHERE s.lead_id = l.lead_id
               AND event_name = 'credit pull' AND event_dtm >= arrived_at) AS opened_at
    FROM ${lead_arrivals} l
),
pitched AS (
    SELECT *, (SELECT min(event_dtm) FROM steps s WHERE s.lead_id = l.lead_id
               AND event_name = 'pitch' AND event_dtm >= opened_at) AS pitched_at
    FROM opened l
),
ordered AS (
    SELECT *, (SELECT min(event_dtm) FROM steps s WHERE s.lead_id = l.lead_id
               AND is_order AND event_dtm >= pitched_at) AS ordered_at
    FROM pitched l
)
SELECT employee_code, count(*) AS leads, count(opened_at) AS opened,
       count(pitched_at) AS pitched, count(ordered_at) AS ordered
FROM ordered
GROUP BY ALL
