SELECT employee_code, ao_mo, ao_month_target, points AS ao_month_points, level AS ao_month_level
FROM ${month_counts}
JOIN ${prorated_targets} USING (division)
JOIN ${level_points} ON level = expectation AND reached = (ao_mo >= ao_month_target)
QUALIFY 1 = row_number() OVER (
    PARTITION BY employee_code
    ORDER BY points DESC, division, ae_name NULLS FIRST, ao_month_target DESC
)
