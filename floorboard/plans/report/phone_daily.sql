SELECT agent_name, s.extension, s.call_date, employee_code,
       coalesce(outbound_count, 0) AS outbounds, coalesce(total_talk_sec, 0) AS talk_sec
FROM roster_rows r
LEFT JOIN (
    SELECT * FROM snapshot_rows, ${report_periods} WHERE call_date BETWEEN week_start AND week_end
) s ON s.extension = r.extension
LEFT JOIN talk_rows t ON t.extension = s.extension AND t.call_date = s.call_date
WHERE active_cd = 'y' AND starts_with(division, 'refi plus')
QUALIFY 1 = row_number() OVER (
    PARTITION BY agent_name, s.extension, s.call_date
    ORDER BY outbounds DESC, talk_sec DESC, employee_code NULLS FIRST
)
