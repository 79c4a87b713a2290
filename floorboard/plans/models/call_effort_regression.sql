WITH weeks AS (
    SELECT employee_code, extension, division,
           CAST(date_trunc('week', call_date) AS DATE) AS week_start, sum(outbounds) AS x
    FROM (SELECT DISTINCT employee_code, extension, division FROM roster_rows WHERE active_cd = 'y')
    JOIN ${daily_calls} USING (extension)
    WHERE employee_code IS NOT NULL AND division IS NOT NULL
    GROUP BY ALL
),
observed AS (
    SELECT *, (SELECT count(*) FROM event_rows e
               WHERE e.employee_code = w.employee_code AND event_name = 'pitch'
                 AND activity_date BETWEEN week_start AND week_start + 6) AS y
    FROM weeks w
)
SELECT division, count(*) AS observations,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation
FROM observed
GROUP BY ALL
