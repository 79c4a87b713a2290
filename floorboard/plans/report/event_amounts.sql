-- What each event adds to the five activity figures.
SELECT event_id, employee_code, activity_date,
       if(marketing_channel = 'web',
          CASE event_name WHEN 'web lead' THEN 1 WHEN 'transfer in' THEN 1
                          WHEN 'transfer out' THEN -1 ELSE 0 END, 0) AS net_web_leads,
       if(marketing_channel <> 'web',
          CASE event_name WHEN 'router call' THEN 1 WHEN 'transfer in' THEN 1
                          WHEN 'transfer out' THEN -1 ELSE 0 END, 0) AS net_router_leads,
       if(event_name = 'credit pull', 1, 0) AS opens,
       if(event_name = 'pitch', 1, 0) AS pitches,
       if(is_order, 1, 0) AS aos
FROM event_rows
