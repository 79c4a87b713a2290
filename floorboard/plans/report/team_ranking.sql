WITH members AS (
    SELECT DISTINCT team_desc, employee_code, headcount,
           coalesce(fund_points, 0) + coalesce(ao_month_points, 0) + coalesce(ao_week_points, 0)
               AS ae_points
    FROM ${scorecard}
    WHERE team_desc IS NOT NULL
),
teams AS (
    SELECT team_desc, count(*) AS aes, headcount, CAST(sum(ae_points) AS BIGINT) AS points,
           sum(ae_points) / nullif(headcount, 0) AS points_per_head
    FROM members
    GROUP BY team_desc, headcount
)
SELECT *,
       if(headcount > 0, rank() OVER (ORDER BY points_per_head DESC NULLS LAST), NULL) AS team_rank
FROM teams
