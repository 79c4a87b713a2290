WITH mornings AS (
    SELECT employee_code, month_start, division, points AS settled,
           month_start + CAST(unnest(range(day(last_day(month_start)))) AS INT) AS report_date
    FROM ${month_end_tiers}
),
counted AS (
    SELECT m.*, count(DISTINCT loan_num) AS funded,
           CAST((day(report_date) - 1) / day(last_day(report_date)) AS DECIMAL(3, 2)) AS factor
    FROM mornings m
    LEFT JOIN (SELECT * FROM loan_rows WHERE is_refi) l
        ON l.employee_code = m.employee_code
       AND funded_date >= month_start AND funded_date < report_date
    GROUP BY ALL
),
paced AS (
    SELECT employee_code, division, report_date, settled, max(points) AS paced_points
    FROM counted
    LEFT JOIN target_rows USING (division)
    LEFT JOIN ${level_points} ON level = expectation AND reached = (funded >= close_month * factor)
    GROUP BY ALL
)
SELECT division, report_date, paced_points, count(*) AS aes,
       count(*) FILTER (coalesce(settled, -9) < coalesce(paced_points, -9)) AS ended_lower,
       count(*) FILTER (coalesce(settled, -9) > coalesce(paced_points, -9)) AS ended_higher,
       count(*) FILTER (settled IS NOT DISTINCT FROM paced_points) / count(*) AS held_share
FROM paced
GROUP BY ALL
