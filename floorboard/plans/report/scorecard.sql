SELECT line.*,
       coalesce(outbounds, 0) AS outbounds,
       CAST(coalesce(talk_hours, 0) AS DECIMAL(10, 1)) AS talk_hours,
       coalesce(voo, 0) AS voo,
       coalesce(current_pipe, 0) AS current_pipe,
       coalesce(this_month.ao_mo, 0) AS ao_mo,
       coalesce(this_month.funded_mo, 0) AS funded_mo,
       coalesce(headcount, 0) AS headcount,
       preip, funded_since, preip_other, funded_since_other,
       fund_target, fund_points, fund_level,
       ao_month_target, ao_month_points, ao_month_level,
       ao_week_target, ao_week_points, ao_week_level
FROM ${weekly_activity} line
LEFT JOIN ${phone_totals} USING (employee_code)
LEFT JOIN ${opt_outs} USING (employee_code)
LEFT JOIN ${open_loans} USING (employee_code)
LEFT JOIN ${month_counts} this_month USING (employee_code)
LEFT JOIN ${pullthrough_refi} USING (employee_code)
LEFT JOIN ${pullthrough_other} USING (employee_code)
LEFT JOIN ${fund_scores} USING (employee_code)
LEFT JOIN ${ao_month_scores} USING (employee_code)
LEFT JOIN ${ao_week_scores} USING (employee_code)
LEFT JOIN ${team_headcount} USING (team_desc)
WHERE employee_code <> 'a27x' AND NOT regexp_matches(line.division, 'avp|rookie')
