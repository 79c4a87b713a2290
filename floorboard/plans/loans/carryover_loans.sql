WITH placed AS (
    SELECT employee_code, loan_num, is_refi,
           (SELECT division FROM move_rows m
            WHERE m.employee_code = l.employee_code AND effective_date <= application_dtm
            ORDER BY effective_date DESC, move_id DESC LIMIT 1) AS from_division,
           (SELECT division FROM move_rows m
            WHERE m.employee_code = l.employee_code AND effective_date <= funded_date
            ORDER BY effective_date DESC, move_id DESC LIMIT 1) AS to_division
    FROM loan_rows l
    WHERE loan_num IS NOT NULL
)
SELECT employee_code, from_division, to_division, count(DISTINCT loan_num) AS funded,
       count(DISTINCT loan_num) FILTER (NOT is_refi) AS funded_other
FROM placed
WHERE from_division <> to_division
GROUP BY ALL
