WITH RECURSIVE moves AS MATERIALIZED (
    SELECT employee_code, event_name,
           lead(event_name) OVER path AS next_name, lead(is_order) OVER path AS wins
    FROM ${lead_events}
    WHERE employee_code IS NOT NULL AND event_name IS NOT NULL
    WINDOW path AS (PARTITION BY employee_code, lead_id ORDER BY event_dtm, event_id)
    QUALIFY NOT bool_or(is_order) OVER path
),
chances AS (
    SELECT 1 AS horizon, employee_code, event_name, count(*) AS moves,
           avg(if(wins, 1, 0)) AS win_chance
    FROM moves
    GROUP BY ALL
    UNION ALL
    SELECT own.horizon + 1, m.employee_code, m.event_name, count(*),
           avg(if(m.wins, 1, coalesce(onward.win_chance, 0)))
    FROM moves m
    JOIN chances own USING (employee_code, event_name)
    LEFT JOIN chances onward
        ON onward.employee_code = m.employee_code AND onward.event_name = m.next_name
    WHERE own.horizon < 20
    GROUP BY ALL
)
SELECT employee_code, event_name, moves, win_chance FROM chances WHERE horizon = 20
