SELECT employee_code, funded_mo, fund_target, points AS fund_points, level AS fund_level
FROM ${month_counts}
JOIN ${prorated_targets} USING (division)
JOIN ${level_points} ON level = expectation AND reached = (funded_mo >= fund_target)
QUALIFY 1 = row_number() OVER (
    PARTITION BY employee_code
    ORDER BY points DESC, division, ae_name NULLS FIRST, fund_target DESC
)
