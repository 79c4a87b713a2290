WITH deciding AS (
    SELECT * FROM loan_updates
    WHERE loan_num IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY lower(rtrim(loan_num, ' ')) ORDER BY changed_at DESC, update_id DESC
    )
)
SELECT l.* FROM loans l
ANTI JOIN deciding d ON lower(rtrim(d.loan_num, ' ')) = lower(rtrim(l.loan_num, ' '))
UNION ALL
SELECT * EXCLUDE (update_id, change_kind, changed_at) FROM deciding
WHERE lower(rtrim(change_kind, ' ')) <> 'delete'
