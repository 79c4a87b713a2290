SELECT source_column, key_value, count(*) AS row_count
FROM (
    SELECT 'loans.ae_emp_id' AS source_column, employee_code AS key_value
    FROM loan_rows ANTI JOIN roster_rows USING (employee_code)
    UNION ALL
    SELECT 'ae_events.employee_code', employee_code
    FROM event_rows ANTI JOIN roster_rows USING (employee_code)
    UNION ALL
    SELECT 'ae_events.user_id', user_id FROM event_rows ANTI JOIN roster_rows USING (user_id)
    UNION ALL
    SELECT 'phone_snapshots.agent_reporting', extension
    FROM snapshot_rows ANTI JOIN roster_rows USING (extension)
    UNION ALL
    SELECT 'talk_time.reporting', extension FROM talk_rows ANTI JOIN roster_rows USING (extension)
)
GROUP BY ALL
