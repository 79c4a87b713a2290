SELECT CAST(grouping(product_cat, va_fha, marketing_channel) AS INT) AS rolled_up,
       product_cat, va_fha, marketing_channel,
       count(*) FILTER (NOT is_order) AS pitches,
       count(*) FILTER (is_order) AS aos,
       aos / nullif(pitches, 0) AS aos_per_pitch
FROM event_rows
WHERE is_order OR event_name = 'pitch'
GROUP BY CUBE (product_cat, va_fha, marketing_channel)
HAVING count(*) > 0
