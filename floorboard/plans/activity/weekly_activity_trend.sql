SELECT *, aos - lag(aos) OVER weeks AS aos_change,
       avg(aos) OVER (weeks ROWS 3 PRECEDING) AS aos_4w_mean
FROM ${weekly_counts}
WINDOW weeks AS (PARTITION BY employee_code ORDER BY week_start)
