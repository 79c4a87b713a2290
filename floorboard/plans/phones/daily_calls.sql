-- The highest counter reading of each extension and day.
SELECT extension, call_date, max(coalesce(outbound_count, 0)) AS outbounds
FROM snapshot_rows
WHERE extension IS NOT NULL AND call_date IS NOT NULL
GROUP BY ALL
