-- The loan rows that have a program, with its class.
SELECT *, if(is_refi, 'refi', 'other') AS program_class FROM loan_rows WHERE is_refi IS NOT NULL
