SELECT agent_name, employee_code,
       CAST(sum(outbounds) AS BIGINT) AS outbounds,
       CAST(sum(talk_sec) AS BIGINT) AS talk_sec,
       CAST(CAST(sign(sum(talk_sec)) * ((abs(sum(talk_sec)) + 180) // 360) AS BIGINT) * 0.1
            AS DECIMAL(10, 1)) AS talk_hours
FROM ${phone_daily}
GROUP BY ALL
