WITH keyed AS (
    SELECT unnest(['employee_code', 'user_id', 'phone_extension', 'agent_name']) AS key_kind,
           unnest([employee_code, user_id, extension, agent_name]) AS key_value,
           active_cd, r AS whole_row
    FROM roster_rows r
)
SELECT key_kind, key_value, count(*) AS row_count, count(DISTINCT whole_row) AS variants,
       count(*) FILTER (active_cd = 'y') AS active_rows
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
