-- The true counts that the lead sketches estimate.
WITH seen AS (
    SELECT DISTINCT marketing_channel, activity_date, lead_id
    FROM event_rows
    WHERE lead_id IS NOT NULL
)
SELECT d.marketing_channel, d.activity_date,
       count(*) FILTER (s.activity_date = d.activity_date) AS leads_day,
       count(DISTINCT lead_id) AS leads_28d
FROM (SELECT DISTINCT marketing_channel, activity_date FROM seen) d
JOIN seen s
    ON s.marketing_channel IS NOT DISTINCT FROM d.marketing_channel
   AND d.activity_date - s.activity_date BETWEEN 0 AND 27
GROUP BY ALL
