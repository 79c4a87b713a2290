WITH minimums AS (
    SELECT employee_code, min(ao_week) AS minimum
    FROM roster_rows JOIN target_rows USING (division)
    WHERE active_cd = 'y' AND starts_with(division, 'refi plus') AND expectation = 'minimum'
    GROUP BY ALL
),
missed AS (
    SELECT *, week_start - 7 * CAST(row_number() OVER weeks AS INT) AS streak
    FROM ${weekly_counts} JOIN minimums USING (employee_code)
    WHERE aos < minimum
    WINDOW weeks AS (PARTITION BY employee_code ORDER BY week_start)
)
SELECT employee_code, min(week_start) AS first_week, max(week_start) AS last_week,
       CAST(count(*) AS INT) AS weeks, CAST(sum(aos) AS BIGINT) AS aos
FROM missed
GROUP BY employee_code, streak
HAVING count(*) >= 3
