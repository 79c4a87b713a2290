SELECT division, CAST(date_trunc('month', call_date) AS DATE) AS month_start, count(*) AS row_count,
       quantile_disc(total_talk_sec, 0.1) AS p10_sec, quantile_disc(total_talk_sec, 0.5) AS p50_sec,
       quantile_disc(total_talk_sec, 0.9) AS p90_sec, quantile_disc(total_talk_sec, 0.99) AS p99_sec
FROM talk_rows JOIN (SELECT DISTINCT extension, division FROM roster_rows) USING (extension)
WHERE division IS NOT NULL AND call_date IS NOT NULL AND total_talk_sec BETWEEN 0 AND 86400
GROUP BY ALL
