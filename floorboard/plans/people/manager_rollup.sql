WITH RECURSIVE people AS MATERIALIZED (
    SELECT employee_code,
           (SELECT count(*) FROM loan_rows l WHERE l.employee_code = r.employee_code AND is_refi
            AND funded_date >= TIMESTAMP '2024-01-01') AS funded
    FROM (SELECT DISTINCT employee_code FROM roster_rows WHERE employee_code IS NOT NULL) r
),
lines AS MATERIALIZED (
    SELECT DISTINCT employee_code, manager_code FROM roster_rows
    WHERE manager_code IN (SELECT employee_code FROM people)
),
climbs AS (
    SELECT employee_code AS person, 0 AS steps,
           [employee_code] AS reached, [employee_code] AS seen
    FROM people
    UNION ALL
    SELECT person, steps + 1, list(DISTINCT manager_code), seen || list(DISTINCT manager_code)
    FROM (SELECT person, steps, seen, unnest(reached) AS employee_code FROM climbs)
    JOIN lines USING (employee_code)
    WHERE NOT list_contains(seen, manager_code)
    GROUP BY person, steps, seen
)
SELECT manager AS employee_code, count(*) - 1 AS reports, max(steps) AS depth,
       max(funded) FILTER (steps = 0) AS own_funded, CAST(sum(funded) AS BIGINT) AS total_funded
FROM (SELECT person, steps, unnest(reached) AS manager FROM climbs)
JOIN people ON people.employee_code = person
GROUP BY manager
