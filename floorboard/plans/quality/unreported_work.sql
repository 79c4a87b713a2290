WITH refi_plus AS (
    SELECT * FROM roster_rows WHERE active_cd = 'y' AND starts_with(division, 'refi plus')
)
SELECT employee_code,
       CASE WHEN employee_code IN (SELECT employee_code FROM refi_plus)
                THEN if(employee_code = 'a27x', 'excluded_code', 'manager_or_trainee')
            WHEN employee_code IN (SELECT employee_code FROM roster_rows WHERE active_cd = 'y')
                THEN 'other_division'
            WHEN employee_code IN (SELECT employee_code FROM roster_rows) THEN 'inactive'
            ELSE 'not_on_roster' END AS reason,
       event_count, aos
FROM (
    SELECT employee_code, count(*) AS event_count, count(*) FILTER (is_order) AS aos
    FROM event_rows, ${report_periods}
    WHERE activity_date BETWEEN week_start AND week_end
    GROUP BY ALL
)
ANTI JOIN ${scorecard} USING (employee_code)
