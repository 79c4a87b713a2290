SELECT employee_code, ae_name, division, team_desc, aos, expectation, ao_week_target,
       points AS ao_week_points,
       CAST(if(ao_week_target < aos, 0, ceil(ao_week_target - aos)) AS BIGINT) AS shortfall
FROM ${weekly_activity}
LEFT JOIN ${prorated_targets} USING (division)
LEFT JOIN ${level_points} ON level = expectation AND reached = (aos >= ao_week_target)
