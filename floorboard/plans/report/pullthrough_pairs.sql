-- Each loan row of the pull-through window with each of its twins and Plus-division roster rows.
SELECT w.employee_code, w.is_refi, twin.funded_date
FROM (
    SELECT * FROM loan_rows, ${report_periods}
    WHERE pre_in_process_dtm BETWEEN window_start AND window_end
) w
JOIN roster_rows r ON r.employee_code = w.employee_code AND contains(r.division, 'plus')
LEFT JOIN loan_rows twin ON twin.employee_code = w.employee_code AND twin.loan_num = w.loan_num
