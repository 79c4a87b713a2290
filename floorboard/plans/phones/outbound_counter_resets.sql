WITH readings AS (
    SELECT *, lag(outbound_count, 1, 0) OVER (
               PARTITION BY extension, call_date ORDER BY captured_at, outbound_count
           ) AS previous
    FROM snapshot_rows
    WHERE extension IS NOT NULL AND call_date IS NOT NULL AND outbound_count >= 0
)
SELECT extension, call_date,
       count(*) FILTER (outbound_count < previous) AS resets,
       max(outbound_count) AS highest_count,
       last(outbound_count ORDER BY captured_at, outbound_count) AS last_count,
       CAST(sum(if(outbound_count < previous, outbound_count, outbound_count - previous)) AS BIGINT)
           AS recovered_calls
FROM readings
GROUP BY ALL
HAVING resets > 0
