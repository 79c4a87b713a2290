WITH sound AS (
    SELECT DISTINCT l.* FROM loan_rows l, ${report_periods}
    WHERE is_refi AND CAST(funded_date AS DATE) BETWEEN month_start AND report_date
      AND (application_dtm IS NULL OR CAST(funded_date AS DATE) >= CAST(application_dtm AS DATE))
),
recounted AS (
    SELECT employee_code, funded_mo, fund_points,
           (SELECT count(DISTINCT loan_num) FROM sound WHERE employee_code = s.employee_code)
           + (SELECT count(*) FROM sound WHERE employee_code = s.employee_code AND loan_num IS NULL)
               AS true_funded
    FROM ${fund_scores} s
),
rescored AS (
    SELECT recounted.*, max(points) AS true_points
    FROM recounted
    JOIN ${month_counts} USING (employee_code)
    JOIN ${prorated_targets} USING (division)
    LEFT JOIN ${level_points} ON level = expectation AND reached = (true_funded >= fund_target)
    WHERE recounted.funded_mo > true_funded
    GROUP BY ALL
)
SELECT *, fund_points IS DISTINCT FROM true_points AS points_changed FROM rescored
