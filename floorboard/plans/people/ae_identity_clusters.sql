WITH RECURSIVE staff AS (SELECT * FROM roster_rows WHERE employee_code IS NOT NULL),
links AS MATERIALIZED (
    SELECT a.employee_code AS one, b.employee_code AS other
    FROM staff a JOIN staff b USING (user_id) WHERE user_id <> ''
    UNION
    SELECT a.employee_code, b.employee_code
    FROM staff a JOIN staff b USING (extension) WHERE extension <> ''
),
connected AS (
    SELECT employee_code, employee_code AS relative FROM staff
    UNION
    SELECT employee_code, other FROM connected JOIN links ON one = relative
)
SELECT employee_code, min(relative) AS cluster_code, count(DISTINCT relative) AS cluster_size
FROM connected
GROUP BY ALL
