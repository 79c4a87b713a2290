WITH halves AS ${lead_events}
SELECT o.event_id AS out_event_id, i.event_id AS in_event_id, o.lead_id,
       o.employee_code AS from_code, i.employee_code AS to_code,
       (epoch_us(i.event_dtm) - epoch_us(o.event_dtm)) // 1000000 AS wait_sec
FROM halves o
LEFT JOIN halves i
    ON i.lead_id = o.lead_id AND i.event_name = 'transfer in'
   AND i.event_dtm BETWEEN o.event_dtm AND o.event_dtm + INTERVAL 15 MINUTE
WHERE o.event_name = 'transfer out'
