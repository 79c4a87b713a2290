WITH days AS ${daily_calls},
levels AS (
    SELECT extension, median(CAST(outbounds AS DOUBLE)) AS usual,
           mad(CAST(outbounds AS DOUBLE)) AS spread
    FROM days
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT extension, call_date, outbounds, usual, spread
FROM days JOIN levels USING (extension)
WHERE abs(outbounds - usual) > 6 * greatest(spread, 1)
