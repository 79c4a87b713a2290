SELECT division, expectation,
       CAST(close_month * month_factor AS DECIMAL(14, 2)) AS fund_target,
       CAST(ao_month * month_factor AS DECIMAL(14, 2)) AS ao_month_target,
       CAST(ao_week * week_factor AS DECIMAL(29, 6)) AS ao_week_target
FROM target_rows, ${report_periods}
