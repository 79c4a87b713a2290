SELECT DATE '2024-01-22' AS report_date, *
FROM (WITH report_day AS (SELECT DATE '2024-01-22' AS report_date) SELECT * FROM ${scorecard})
UNION ALL
SELECT DATE '2024-01-25', * FROM ${scorecard}
