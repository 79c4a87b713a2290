-- The loans that get a chance of funding, and how they turned out.
SELECT loan_num,
       CASE WHEN funded_date IS NOT NULL THEN 1
            WHEN coalesce(denied_date, withdrawn_dt, rescinded_dtm) IS NOT NULL THEN 0
       END AS outcome
FROM ${single_loans}
WHERE application_dtm >= TIMESTAMP '2023-11-01' AND pre_in_process_dtm IS NOT NULL
