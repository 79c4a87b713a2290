SELECT employee_code, ae_name, division, funded_mo, expectation, fund_target, points AS fund_points,
       CAST(if(fund_target < funded_mo, 0, ceil(fund_target - funded_mo)) AS BIGINT) AS shortfall
FROM ${month_counts}
LEFT JOIN ${prorated_targets} USING (division)
LEFT JOIN ${level_points} ON level = expectation AND reached = (funded_mo >= fund_target)
