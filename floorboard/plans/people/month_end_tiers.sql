WITH assignments AS (
    SELECT employee_code, month_start, division, active_cd
    FROM (SELECT make_date(2023, unnest(range(7, 13)), 1) AS month_start)
    JOIN move_rows ON effective_date <= last_day(month_start)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY employee_code, month_start ORDER BY effective_date DESC, move_id DESC
    )
),
counted AS (
    SELECT a.employee_code, month_start, division, count(DISTINCT loan_num) AS funded
    FROM assignments a
    LEFT JOIN loan_rows l
        ON l.employee_code = a.employee_code AND is_refi
       AND date_trunc('month', funded_date) = month_start
    WHERE active_cd = 'y' AND contains(division, 'plus')
    GROUP BY ALL
),
scored AS (
    SELECT employee_code, month_start, division, funded, max(points) AS points
    FROM counted
    LEFT JOIN target_rows USING (division)
    LEFT JOIN ${level_points} ON level = expectation AND reached = (funded >= close_month)
    GROUP BY ALL
)
SELECT s.*, earlier.points AS previous_points
FROM scored s
LEFT JOIN scored earlier
    ON earlier.employee_code = s.employee_code
   AND earlier.month_start = s.month_start - INTERVAL 1 MONTH
