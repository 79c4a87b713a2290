SELECT employee_code, aos, ao_week_target, points AS ao_week_points, level AS ao_week_level
FROM ${weekly_activity}
JOIN ${prorated_targets} USING (division)
JOIN ${level_points} ON level = expectation AND reached = (aos >= ao_week_target)
QUALIFY 1 = row_number() OVER (
    PARTITION BY employee_code
    ORDER BY points DESC, division, ae_name NULLS FIRST, team_desc NULLS FIRST, ao_week_target DESC
)
