SELECT division, count(*) AS ae_months,
       quantile_disc(funded, 0.25) AS funded_p25,
       quantile_disc(funded, 0.5) AS funded_p50,
       quantile_disc(funded, 0.75) AS funded_p75,
       avg(CAST(points = 2 AS INT)) AS goal_share,
       avg(CAST(points = -1 AS INT)) AS below_minimum_share
FROM ${month_end_tiers}
GROUP BY ALL
