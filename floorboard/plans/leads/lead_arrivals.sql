-- The event with which each lead first came in.
SELECT lead_id, employee_code, marketing_channel, event_dtm AS arrived_at
FROM ${lead_events}
WHERE is_lead
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY event_dtm, event_id) = 1
