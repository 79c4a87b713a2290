WITH staffed AS (
    SELECT division, unnest(['close_month', 'ao_month', 'ao_week']) AS figure,
           count(DISTINCT employee_code) AS active_aes
    FROM roster_rows
    WHERE active_cd = 'y' AND contains(division, 'plus')
    GROUP BY division
),
levels AS (SELECT level, points FROM ${level_points} WHERE reached),
set_targets AS (
    SELECT division, figure, level, points, target
    FROM (UNPIVOT target_rows ON close_month, ao_month, ao_week INTO NAME figure VALUE target)
    JOIN levels ON level = expectation
),
problems AS (
    SELECT division, figure, 'no_' || level AS problem
    FROM (SELECT * FROM staffed, levels) ANTI JOIN set_targets USING (division, figure, level)
    UNION
    SELECT division, figure, if(a.level = b.level, 'conflicting_' || a.level, 'levels_out_of_order')
    FROM set_targets a JOIN set_targets b USING (division, figure)
    WHERE a.points >= b.points AND a.target < b.target
)
SELECT division, figure, problem, active_aes FROM problems JOIN staffed USING (division, figure)
