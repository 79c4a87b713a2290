WITH RECURSIVE handovers AS MATERIALIZED (
    SELECT * FROM ${transfer_flows} WHERE from_code <> to_code
),
aes AS MATERIALIZED (
    SELECT employee_code, CAST(sum(sent) AS BIGINT) AS sent,
           CAST(sum(received) AS BIGINT) AS received, count(*) OVER () AS n
    FROM (
        SELECT from_code AS employee_code, transfers AS sent, 0 AS received FROM handovers
        UNION ALL
        SELECT to_code, 0, transfers FROM handovers
    )
    GROUP BY employee_code
),
ranks AS (
    SELECT 0 AS iteration, *, CAST(1 / n AS DOUBLE) AS score FROM aes
    UNION ALL
    SELECT iteration + 1, employee_code, sent, received, n,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(sent = 0, score, 0)) OVER () / n)
    FROM ranks
    LEFT JOIN (
        SELECT to_code, sum(score * transfers / sent) AS inflow
        FROM ranks JOIN handovers ON from_code = employee_code
        GROUP BY to_code
    ) ON to_code = employee_code
    WHERE iteration < 20
)
SELECT employee_code, sent, received, score FROM ranks WHERE iteration = 20
