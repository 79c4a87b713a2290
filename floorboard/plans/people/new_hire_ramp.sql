WITH holding AS (
    SELECT * FROM move_rows
    QUALIFY move_id = max(move_id) OVER (PARTITION BY employee_code, effective_date)
),
hires AS (
    SELECT employee_code, min(effective_date) AS hired_on FROM holding
    WHERE active_cd = 'y'
    GROUP BY ALL
),
weeks AS (
    SELECT *, hired_on + 7 * service_week AS first_day, first_day + 6 AS last_day
    FROM (
        SELECT *, CAST(unnest(range((report_date - hired_on) // 7)) AS INT) AS service_week
        FROM hires, report_day
    )
),
observed AS (
    SELECT service_week,
           (SELECT count(DISTINCT event_id) FROM event_rows
            WHERE employee_code = w.employee_code AND is_order
              AND activity_date BETWEEN first_day AND last_day) AS aos,
           (SELECT count(DISTINCT loan_num) FROM loan_rows
            WHERE employee_code = w.employee_code
              AND CAST(funded_date AS DATE) BETWEEN first_day AND last_day) AS funded
    FROM weeks w
    WHERE first_day >= DATE '2023-10-02' AND NOT EXISTS (
        SELECT 1 FROM holding
        WHERE employee_code = w.employee_code AND active_cd IS DISTINCT FROM 'y'
          AND effective_date BETWEEN hired_on AND last_day
    )
)
SELECT service_week, count(*) AS aes,
       CAST(sum(aos) AS BIGINT) AS aos, CAST(sum(funded) AS BIGINT) AS funded,
       avg(aos) AS aos_per_ae, avg(funded) AS funded_per_ae
FROM observed
GROUP BY ALL
