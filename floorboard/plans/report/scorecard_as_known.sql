-- The scorecard for each date in past_days, over the tables as they were when that day began.
WITH all_loans AS (SELECT * FROM loan_rows),
all_events AS (SELECT * FROM event_rows),
all_snapshots AS (SELECT * FROM snapshot_rows)
SELECT past_days.past_day AS report_date, report.*
FROM past_days, LATERAL (
    WITH report_day AS NOT MATERIALIZED (SELECT past_day AS report_date),
    loan_rows AS NOT MATERIALIZED (
        SELECT loan_num, employee_code, is_refi, application_dtm,
               if(pre_in_process_dtm < past_day, pre_in_process_dtm, NULL) AS pre_in_process_dtm,
               if(in_process_date < past_day, in_process_date, NULL) AS in_process_date,
               if(appr_ord_date < past_day, appr_ord_date, NULL) AS appr_ord_date,
               if(approved_date < past_day, approved_date, NULL) AS approved_date,
               if(funded_date < past_day, funded_date, NULL) AS funded_date,
               if(denied_date < past_day, denied_date, NULL) AS denied_date,
               if(withdrawn_dt < past_day, withdrawn_dt, NULL) AS withdrawn_dt,
               if(rescinded_dtm < past_day, rescinded_dtm, NULL) AS rescinded_dtm
        FROM all_loans
        WHERE application_dtm IS NULL OR application_dtm < past_day
    ),
    event_rows AS NOT MATERIALIZED (SELECT * FROM all_events WHERE loaded_at < past_day),
    snapshot_rows AS NOT MATERIALIZED (SELECT * FROM all_snapshots WHERE captured_at < past_day)
    SELECT * FROM ${scorecard}
) report
