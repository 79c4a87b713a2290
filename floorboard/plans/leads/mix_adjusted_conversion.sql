WITH usable AS (
    SELECT * FROM event_rows
    WHERE lead_id IS NOT NULL AND employee_code IS NOT NULL AND event_dtm IS NOT NULL
),
arrivals AS (
    SELECT * FROM usable
    WHERE is_lead
    QUALIFY 1 = row_number() OVER (PARTITION BY lead_id ORDER BY event_dtm, event_id)
),
owned AS (
    SELECT marketing_channel, date_trunc('week', event_dtm) AS week_start,
           coalesce((
               SELECT employee_code FROM usable
               WHERE lead_id = a.lead_id AND event_name = 'transfer in' AND event_dtm >= a.event_dtm
               ORDER BY event_dtm DESC, event_id DESC LIMIT 1
           ), a.employee_code) AS owner,
           if(EXISTS (
               SELECT 1 FROM loan_rows WHERE lead_id = a.lead_id AND funded_date IS NOT NULL
           ), 1, 0) AS is_funded
    FROM arrivals a
)
SELECT owner AS employee_code, count(*) AS leads, CAST(sum(is_funded) AS BIGINT) AS funded,
       sum(share) AS expected_funded, sum(is_funded) / nullif(sum(share), 0) AS conversion_index
FROM (
    SELECT *, avg(is_funded) OVER (PARTITION BY marketing_channel, week_start) AS share FROM owned
)
GROUP BY ALL
