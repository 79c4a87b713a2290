-- Each active Refi Plus AE's leads and orders in each finished week of the event log.
SELECT ae.employee_code, week_start,
       count(*) FILTER (is_lead) AS leads, count(*) FILTER (is_order) AS aos
FROM (
    SELECT DISTINCT employee_code, DATE '2023-10-02' + CAST(unnest(range(0, 112, 7)) AS INT)
               AS week_start
    FROM roster_rows
    WHERE employee_code IS NOT NULL AND active_cd = 'y' AND starts_with(division, 'refi plus')
) ae
LEFT JOIN event_rows e
    ON e.employee_code = ae.employee_code AND activity_date BETWEEN week_start AND week_start + 6
GROUP BY ALL
