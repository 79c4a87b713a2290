SELECT lead_id, employee_code, arrived_at
FROM ${lead_arrivals} a
WHERE arrived_at + INTERVAL 24 HOUR < (SELECT max(event_dtm) FROM ${lead_events})
  AND NOT EXISTS (
      SELECT * FROM event_rows e
      WHERE e.lead_id = a.lead_id AND is_work
        AND event_dtm BETWEEN arrived_at AND arrived_at + INTERVAL 24 HOUR
  )
