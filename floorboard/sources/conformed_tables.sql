-- The relations that every job's SQL statement starts from: the source tables with folded text
-- and common key names, and the default report date.
WITH report_day AS (SELECT DATE '2024-01-25' AS report_date),
roster_rows AS (
    SELECT lower(rtrim(employee_code, ' ')) AS employee_code, lower(rtrim(user_id, ' ')) AS user_id,
           lower(rtrim(fst_nm, ' ')) AS fst_nm, lower(rtrim(lst_nm, ' ')) AS lst_nm,
           lower(rtrim(agent_name, ' ')) AS agent_name,
           lower(rtrim(waterfall_division, ' ')) AS division,
           lower(rtrim(team_desc, ' ')) AS team_desc, lower(rtrim(active_cd, ' ')) AS active_cd,
           lower(rtrim(phone_extension, ' ')) AS extension,
           lower(rtrim(manager_code, ' ')) AS manager_code
    FROM ae_roster
),
target_rows AS (
    SELECT lower(rtrim(division, ' ')) AS division, lower(rtrim(expectation, ' ')) AS expectation,
           close_month, ao_month, ao_week
    FROM division_targets
),
loan_rows AS (
    SELECT lower(rtrim(loan_num, ' ')) AS loan_num, lower(rtrim(ae_emp_id, ' ')) AS employee_code,
           lower(rtrim(uw_program_nm, ' ')) AS uw_program_nm,
           regexp_matches(lower(uw_program_nm), 'yr (co|rt)') AS is_refi,
           * EXCLUDE (loan_num, ae_emp_id, uw_program_nm)
    FROM loans
),
event_rows AS (
    SELECT event_id, lower(rtrim(employee_code, ' ')) AS employee_code,
           lower(rtrim(user_id, ' ')) AS user_id, lower(rtrim(event_name, ' ')) AS event_name,
           lower(rtrim(marketing_channel, ' ')) AS marketing_channel,
           lower(rtrim(product_cat, ' ')) AS product_cat, lower(rtrim(va_fha, ' ')) AS va_fha,
           lower(rtrim(event_name, ' ')) IN ('web lead', 'router call') AS is_lead,
           lower(rtrim(event_name, ' ')) IN ('credit pull', 'pitch', 'follow up', 'voicemail')
               AS is_work,
           lower(rtrim(event_name, ' ')) IN ('appraisal order', 'initial scrub cleared')
               AS is_order,
           activity_date, event_dtm, lead_id, loaded_at
    FROM ae_events
),
snapshot_rows AS (
    SELECT lower(rtrim(agent_reporting, ' ')) AS extension, midnight_start_date AS call_date,
           outbound_count, captured_at
    FROM phone_snapshots
),
talk_rows AS (
    SELECT lower(rtrim(reporting, ' ')) AS extension, talk_date AS call_date,
           total_talk_sec, total_idle_sec
    FROM talk_time
),
state_rows AS (
    SELECT lower(rtrim(reporting, ' ')) AS extension, lower(rtrim(agent_state, ' ')) AS agent_state,
           started_at, ended_at
    FROM phone_states
),
move_rows AS (
    SELECT move_id, lower(rtrim(employee_code, ' ')) AS employee_code, effective_date,
           lower(rtrim(waterfall_division, ' ')) AS division,
           lower(rtrim(team_desc, ' ')) AS team_desc, lower(rtrim(active_cd, ' ')) AS active_cd
    FROM roster_moves
)
