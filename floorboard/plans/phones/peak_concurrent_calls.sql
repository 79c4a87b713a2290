WITH pieces AS (
    SELECT hour_start, greatest(started_at, hour_start) AS piece_start,
           least(ended_at, hour_start + INTERVAL 1 HOUR) AS piece_end
    FROM (
        SELECT *, unnest(range(date_trunc('hour', started_at), ended_at, INTERVAL 1 HOUR))
                      AS hour_start
        FROM ${covered_spans}
        WHERE agent_state = 'talk'
    )
),
peaks AS (
    SELECT hour_start, instant, count(*) AS calls
    FROM (SELECT DISTINCT hour_start, piece_start AS instant FROM pieces)
    JOIN pieces USING (hour_start)
    WHERE piece_start <= instant AND instant < piece_end
    GROUP BY hour_start, instant
    QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY calls DESC, instant) = 1
)
SELECT hour_start, calls AS peak_calls, instant AS peak_at,
       CAST(sum(epoch_us(piece_end) - epoch_us(piece_start)) // 1000000 AS BIGINT) AS talk_sec
FROM peaks JOIN pieces USING (hour_start)
GROUP BY ALL
