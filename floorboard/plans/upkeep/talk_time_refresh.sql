WITH pieces AS (
    SELECT extension, CAST(day_start AS DATE) AS call_date, agent_state,
           epoch_us(least(ended_at, day_start + INTERVAL 1 DAY))
               - epoch_us(greatest(started_at, day_start)) AS micros
    FROM (
        SELECT *,
               unnest(range(date_trunc('day', started_at), ended_at, INTERVAL 1 DAY)) AS day_start
        FROM ${covered_spans}
        WHERE agent_state IN ('talk', 'idle')
    )
),
new_days AS (
    SELECT extension, call_date,
           CAST(sum(if(agent_state = 'talk', micros, 0)) // 1000000 AS BIGINT) AS total_talk_sec,
           CAST(sum(if(agent_state = 'idle', micros, 0)) // 1000000 AS BIGINT) AS total_idle_sec
    FROM pieces
    GROUP BY ALL
)
SELECT extension AS reporting, call_date AS talk_date, total_talk_sec, total_idle_sec,
       true AS refreshed
FROM new_days
UNION ALL
SELECT extension, call_date, max(total_talk_sec), max(total_idle_sec), false
FROM talk_rows ANTI JOIN new_days USING (extension, call_date)
WHERE extension IS NOT NULL AND call_date IS NOT NULL
GROUP BY ALL
