WITH halves AS (SELECT * FROM ${lead_events} WHERE employee_code IS NOT NULL),
pairs AS (
    SELECT o.employee_code AS from_code, i.employee_code AS to_code,
           (epoch_us(i.event_dtm) - epoch_us(o.event_dtm)) // 1000000 AS wait_sec
    FROM halves i
    LEFT JOIN halves o
        ON o.lead_id = i.lead_id AND o.event_name = 'transfer out' AND o.event_dtm <= i.event_dtm
    WHERE i.event_name = 'transfer in'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY i.event_id ORDER BY o.event_dtm DESC, o.event_id DESC
    )
)
SELECT from_code, to_code, count(*) AS transfers, max(wait_sec) AS longest_wait_sec
FROM pairs
GROUP BY ALL
