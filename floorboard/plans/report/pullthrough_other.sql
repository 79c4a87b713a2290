SELECT employee_code, count(*) AS preip_other, count(funded_date) AS funded_since_other
FROM ${pullthrough_pairs}
WHERE NOT is_refi
GROUP BY ALL
