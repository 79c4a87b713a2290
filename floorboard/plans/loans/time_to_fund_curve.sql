WITH fates AS (
    SELECT program_class,
           CAST(least(TIMESTAMP '2024-01-25', funded_date, denied_date, withdrawn_dt, rescinded_dtm)
                AS DATE) AS last_seen,
           CASE WHEN CAST(funded_date AS DATE) = last_seen THEN 'funded'
                WHEN last_seen IN (CAST(denied_date AS DATE), CAST(withdrawn_dt AS DATE),
                                   CAST(rescinded_dtm AS DATE)) THEN 'lost' END AS fate,
           CAST(last_seen - CAST(pre_in_process_dtm AS DATE) AS INT) AS age_days
    FROM ${classified_loans}
),
ages AS (
    SELECT program_class, age_days,
           CAST(sum(count(*)) OVER (PARTITION BY program_class ORDER BY age_days DESC) AS BIGINT)
               AS at_risk,
           count(*) FILTER (fate = 'funded') AS funded, count(*) FILTER (fate = 'lost') AS lost
    FROM fates
    WHERE age_days >= 0
    GROUP BY program_class, age_days
),
survival AS (
    SELECT *, product(1 - (funded + lost) / at_risk) OVER by_age AS still_open,
           coalesce(product(1 - (funded + lost) / at_risk)
                    OVER (by_age ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1)
               AS open_before
    FROM ages
    WINDOW by_age AS (PARTITION BY program_class ORDER BY age_days)
)
SELECT * EXCLUDE (open_before),
       sum(funded / at_risk * open_before) OVER (PARTITION BY program_class ORDER BY age_days)
           AS funded_share
FROM survival
