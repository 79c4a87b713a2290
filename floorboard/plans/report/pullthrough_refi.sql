SELECT employee_code, count(*) AS preip, count(funded_date) AS funded_since
FROM ${pullthrough_pairs}
WHERE is_refi
GROUP BY ALL
