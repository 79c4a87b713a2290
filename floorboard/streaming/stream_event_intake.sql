SELECT DISTINCT event_id, employee_code, event_name, activity_date, event_dtm,
       loaded_at > event_dtm + INTERVAL 24 HOUR AS is_late
FROM event_rows
WHERE employee_code IS NOT NULL AND event_name IS NOT NULL AND activity_date IS NOT NULL
