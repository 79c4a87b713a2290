SELECT employee_code, count(*) AS voo
FROM (SELECT *, coalesce(rescinded_dtm, withdrawn_dt) AS left_at FROM loan_rows), ${report_periods}
WHERE is_refi AND left_at > approved_date AND left_at BETWEEN week_start AND week_end
GROUP BY ALL
