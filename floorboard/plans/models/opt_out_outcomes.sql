-- The loans that get a risk of opting out, and how they turned out.
SELECT loan_num,
       CASE WHEN coalesce(rescinded_dtm, withdrawn_dt) > approved_date THEN 1
            WHEN funded_date IS NOT NULL THEN 0
       END AS outcome
FROM ${single_loans}
WHERE is_refi AND approved_date >= TIMESTAMP '2023-11-01'
