SELECT extension, call_date, coalesce(outbound_count, 0) AS outbounds, captured_at
FROM snapshot_rows
WHERE extension IS NOT NULL AND call_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY extension, call_date ORDER BY outbounds DESC, captured_at
)
