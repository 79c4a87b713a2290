WITH findings AS (
    SELECT 'ae_roster' AS source_table, employee_code <> '' AS has_key, true AS has_date,
           coalesce(active_cd, '') NOT IN ('y', 'n') AS is_bad
    FROM roster_rows
    UNION ALL
    SELECT 'loans', loan_num <> '' AND employee_code <> '', application_dtm IS NOT NULL,
           CAST(funded_date AS DATE) < CAST(application_dtm AS DATE)
    FROM loan_rows
    UNION ALL
    SELECT 'ae_events', employee_code <> '', activity_date IS NOT NULL, event_name IS NULL
    FROM event_rows
    UNION ALL
    SELECT 'phone_snapshots', extension <> '', call_date IS NOT NULL, outbound_count < 0
    FROM snapshot_rows
    UNION ALL
    SELECT 'talk_time', extension <> '', call_date IS NOT NULL,
           total_talk_sec < 0 OR total_talk_sec > 86400
    FROM talk_rows
    UNION ALL
    SELECT 'division_targets', division <> '', true,
           coalesce(expectation, '') NOT IN ('minimum', 'expectation', 'goal')
    FROM target_rows
)
SELECT source_table,
       CASE WHEN has_key IS NOT TRUE THEN 'missing_key' WHEN NOT has_date THEN 'missing_date'
            WHEN is_bad THEN 'bad_value' ELSE 'ok' END AS verdict,
       count(*) AS row_count
FROM findings
GROUP BY ALL
