WITH holding AS (
    SELECT * FROM move_rows
    QUALIFY move_id = max(move_id) OVER (PARTITION BY employee_code, effective_date)
),
starts AS (
    SELECT * FROM holding
    QUALIFY [division, team_desc, active_cd] IS DISTINCT FROM lag([division, team_desc, active_cd])
        OVER (PARTITION BY employee_code ORDER BY effective_date)
)
SELECT employee_code, effective_date AS valid_from,
       lead(effective_date) OVER (PARTITION BY employee_code ORDER BY effective_date) AS valid_to,
       division, team_desc, active_cd
FROM starts
