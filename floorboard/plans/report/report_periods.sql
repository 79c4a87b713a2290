-- The windows and factors of each date in report_day.
SELECT report_date,
       report_date - CAST(if(isodow(report_date) = 1, 7, isodow(report_date) - 1) AS INT)
           AS week_start,
       report_date - 1 AS week_end,
       CAST(date_trunc('month', report_date) AS DATE) AS month_start,
       report_date - 60 AS window_start,
       report_date - 30 AS window_end,
       CAST((day(report_date) - 1) / day(last_day(report_date)) AS DECIMAL(3, 2)) AS month_factor,
       CAST([1, 0.285714, 0.428571, 0.571428, 0.714285, 0.857142, 1][isodow(report_date)]
            AS DECIMAL(18, 6)) AS week_factor
FROM report_day
