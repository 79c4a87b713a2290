WITH of_events AS (
    SELECT e.* EXCLUDE (activity_date) FROM ${event_amounts} e, ${report_periods}
    WHERE activity_date BETWEEN week_start AND week_end
),
of_loans AS (
    SELECT employee_code, loan_num,
           if(funded_date >= month_start, 1, 0) AS funded_mo,
           if(appr_ord_date >= month_start, 1, 0) AS ao_mo,
           if(left_at > approved_date AND left_at BETWEEN week_start AND week_end, 1, 0) AS voo
    FROM (SELECT *, coalesce(rescinded_dtm, withdrawn_dt) AS left_at FROM loan_rows),
         ${report_periods}
    WHERE is_refi
),
of_twins AS (
    SELECT w.employee_code, w.loan_num,
           if(w.is_refi, 1, 0) AS preip,
           if(w.is_refi AND twin.funded_date IS NOT NULL, 1, 0) AS funded_since,
           if(NOT w.is_refi, 1, 0) AS preip_other,
           if(NOT w.is_refi AND twin.funded_date IS NOT NULL, 1, 0) AS funded_since_other
    FROM (
        SELECT * FROM loan_rows, ${report_periods}
        WHERE pre_in_process_dtm BETWEEN window_start AND window_end
    ) w
    LEFT JOIN loan_rows twin ON twin.employee_code = w.employee_code AND twin.loan_num = w.loan_num
),
amounts AS (
    FROM (UNPIVOT of_events ON * EXCLUDE (employee_code, event_id))
    UNION ALL BY NAME FROM (UNPIVOT of_loans ON * EXCLUDE (employee_code, loan_num))
    UNION ALL BY NAME FROM (UNPIVOT of_twins ON * EXCLUDE (employee_code, loan_num))
    UNION ALL BY NAME
    SELECT DISTINCT employee_code, application_dtm, 'current_pipe' AS name, 1 AS value
    FROM loan_rows
    WHERE is_refi AND in_process_date IS NOT NULL AND application_dtm IS NOT NULL
      AND coalesce(funded_date, denied_date, withdrawn_dt, rescinded_dtm) IS NULL
)
SELECT employee_code, name AS figure, event_id, loan_num, application_dtm,
       CAST(sum(value) AS BIGINT) AS amount
FROM amounts SEMI JOIN ${scorecard} USING (employee_code)
GROUP BY ALL
HAVING amount <> 0
