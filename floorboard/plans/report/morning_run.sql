WITH fed AS (
    SELECT 'ae_events' AS table_name, activity_date AS day FROM ae_events
    UNION ALL SELECT 'phone_snapshots', midnight_start_date FROM phone_snapshots
    UNION ALL SELECT 'talk_time', talk_date FROM talk_time
    UNION ALL SELECT 'loans', CAST(application_dtm AS DATE) FROM loans
),
calendar AS (
    SELECT table_name,
           CAST(unnest(range(min(day), report_date, INTERVAL 1 DAY)) AS DATE) AS log_date
    FROM fed, report_day
    GROUP BY table_name, report_date
),
counted AS (
    SELECT c.table_name, log_date, count(day) AS row_count
    FROM calendar c LEFT JOIN fed ON fed.table_name = c.table_name AND day = log_date
    GROUP BY ALL
),
judged AS (
    SELECT c.*, avg(earlier.row_count) AS usual_rows,
           if(c.row_count < usual_rows / 2, 'short', 'ok') AS status
    FROM counted c
    LEFT JOIN counted earlier
        ON earlier.table_name = c.table_name AND earlier.log_date < c.log_date
       AND isodow(earlier.log_date) = isodow(c.log_date)
    GROUP BY c.table_name, c.log_date, c.row_count
)
SELECT * FROM judged
UNION ALL
SELECT 'scorecard', report_date, (SELECT count(*) FROM ${scorecard}), NULL,
       if((SELECT count(*) FROM judged
           WHERE status = 'ok' AND log_date BETWEEN week_start AND week_end)
          = 4 * (report_date - week_start), 'complete', 'provisional')
FROM ${report_periods}
