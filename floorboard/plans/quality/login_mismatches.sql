SELECT employee_code, user_id, count(*) AS event_count, count(*) FILTER (is_lead) AS leads,
       max(activity_date) AS last_seen
FROM event_rows ANTI JOIN roster_rows USING (employee_code, user_id)
WHERE employee_code IS NOT NULL AND user_id IN (SELECT user_id FROM roster_rows)
GROUP BY ALL
