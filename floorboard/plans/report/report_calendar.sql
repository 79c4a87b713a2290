WITH report_day AS (
    SELECT DISTINCT activity_date AS report_date FROM event_rows WHERE activity_date IS NOT NULL
)
SELECT * FROM ${report_periods}
