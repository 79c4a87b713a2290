WITH both_ways AS (
    SELECT employee_code, loan_num, funded_date, 'before' AS side FROM loan_rows WHERE is_refi
    UNION ALL
    SELECT lower(rtrim(ae_emp_id, ' ')), lower(rtrim(loan_num, ' ')), funded_date, 'after'
    FROM ${loan_merge}
    WHERE regexp_matches(lower(uw_program_nm), 'yr (co|rt)')
),
sizes AS (
    SELECT employee_code, CAST(date_trunc('month', funded_date) AS DATE) AS month_start,
           count(DISTINCT loan_num) AS in_either,
           count(DISTINCT loan_num) FILTER (side = 'after') AS funded_after
    FROM both_ways
    GROUP BY ALL
)
SELECT employee_code, month_start, division,
       in_either - funded AS loans_gained, in_either - funded_after AS loans_lost,
       funded AS funded_before, funded_after,
       settled.points AS points_before, max(earned.points) AS points_after
FROM ${month_end_tiers} settled
JOIN sizes USING (employee_code, month_start)
LEFT JOIN target_rows USING (division)
LEFT JOIN ${level_points} earned ON level = expectation AND reached = (funded_after >= close_month)
WHERE in_either > least(funded, funded_after)
GROUP BY ALL
