WITH latest AS (
    SELECT move_rows.* FROM move_rows, report_day
    WHERE effective_date <= report_date
    QUALIFY 1 = row_number() OVER (
        PARTITION BY employee_code ORDER BY effective_date DESC, move_id DESC
    )
),
compared AS (
    SELECT employee_code, unnest(['division', 'team_desc', 'active_cd']) AS field,
           unnest([r.division, r.team_desc, r.active_cd]) AS on_roster,
           unnest([m.division, m.team_desc, m.active_cd]) AS by_moves,
           effective_date AS moved_on
    FROM roster_rows r JOIN latest m USING (employee_code)
)
SELECT DISTINCT * FROM compared WHERE on_roster IS DISTINCT FROM by_moves
