WITH past_days AS (
    SELECT CAST(unnest(generate_series(DATE '2023-10-03', DATE '2024-01-25', INTERVAL 1 DAY))
                AS DATE) AS past_day
)
SELECT * FROM ${scorecard_as_known}
