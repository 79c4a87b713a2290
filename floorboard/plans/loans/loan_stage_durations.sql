WITH moves AS (
    SELECT program_class,
           unnest(['pre_in_process_dtm', 'in_process_date', 'appr_ord_date', 'approved_date',
                   'funded_date']) AS to_step,
           unnest([application_dtm, pre_in_process_dtm, in_process_date, appr_ord_date,
                   approved_date]) AS earlier,
           unnest([pre_in_process_dtm, in_process_date, appr_ord_date, approved_date,
                   funded_date]) AS later
    FROM ${classified_loans}
),
durations AS (SELECT *, CAST(CAST(later AS DATE) - CAST(earlier AS DATE) AS INT) AS days FROM moves)
SELECT program_class, to_step, CAST(date_trunc('month', later) AS DATE) AS month_start,
       count(*) FILTER (days >= 0) AS measured,
       count(*) FILTER (days < 0) AS out_of_order,
       avg(days) FILTER (days >= 0) AS mean_days,
       quantile_disc(days, 0.5) FILTER (days >= 0) AS p50_days,
       quantile_disc(days, 0.9) FILTER (days >= 0) AS p90_days
FROM durations
WHERE days IS NOT NULL
GROUP BY ALL
