-- The loans that are stored exactly once.
SELECT * FROM loan_rows WHERE loan_num IS NOT NULL QUALIFY count(*) OVER (PARTITION BY loan_num) = 1
