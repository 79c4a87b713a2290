SELECT fst_nm || ' ' || lst_nm AS ae_name, r.employee_code, division, team_desc,
       CAST(coalesce(sum(net_web_leads), 0) AS BIGINT) AS net_web_leads,
       CAST(coalesce(sum(net_router_leads), 0) AS BIGINT) AS net_router_leads,
       CAST(coalesce(sum(opens), 0) AS BIGINT) AS opens,
       CAST(coalesce(sum(pitches), 0) AS BIGINT) AS pitches,
       CAST(coalesce(sum(aos), 0) AS BIGINT) AS aos
FROM roster_rows r
LEFT JOIN (
    SELECT * FROM ${event_amounts}, ${report_periods}
    WHERE activity_date BETWEEN week_start AND week_end
) e ON e.employee_code = r.employee_code
WHERE active_cd = 'y' AND starts_with(division, 'refi plus')
GROUP BY ALL
