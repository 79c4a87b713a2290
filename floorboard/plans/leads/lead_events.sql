-- Each event that can be placed in a lead's story, once.
SELECT DISTINCT * FROM event_rows WHERE lead_id IS NOT NULL AND event_dtm IS NOT NULL
