WITH spellings AS (
    SELECT rtrim(fst_nm, ' ') || ' ' || rtrim(lst_nm, ' ') AS shown_name,
           rtrim(employee_code, ' ') AS shown_code,
           rtrim(waterfall_division, ' ') AS shown_division,
           rtrim(team_desc, ' ') AS shown_team
    FROM ae_roster
    QUALIFY 1 = row_number() OVER (
        PARTITION BY lower(shown_name), lower(shown_code), lower(shown_division), lower(shown_team)
        ORDER BY shown_name, shown_code, shown_division, shown_team
    )
)
SELECT shown_name AS "AE Name",
       shown_code AS "Employee_Code",
       shown_division AS "WaterFallDivision",
       shown_team AS "Team_Desc",
       net_web_leads AS "Net Web Leads",
       net_router_leads AS "Net Router Leads",
       opens AS "Open",
       pitches AS "Pitches",
       aos AS "AOs",
       outbounds AS "Outbounds",
       talk_hours AS "TalkTime",
       voo AS "VOO",
       current_pipe AS "Current Pipe",
       ao_mo AS "AOmo",
       funded_mo AS "FundedMo",
       headcount AS "Headcount",
       preip AS "PreIP2mo",
       funded_since AS "FundedSince",
       preip_other AS "PreIP2moOther",
       funded_since_other AS "FundedSinceOther",
       fund_target AS "CurrentFundExpMonth",
       fund_points AS "FundExpectationPoints",
       upper(fund_level[1]) || fund_level[2:] AS "FundExpReached",
       ao_month_target AS "CurrentAOExpMonth",
       ao_month_points AS "AOMonthExpectationPoints",
       upper(ao_month_level[1]) || ao_month_level[2:] AS "AOMoExpReached",
       ao_week_target AS "CurrentAOExpWeek",
       ao_week_points AS "AOWeekExpectationPoints",
       upper(ao_week_level[1]) || ao_week_level[2:] AS "AOWeekExpReached"
FROM ${scorecard} line
JOIN spellings
    ON lower(shown_code) = employee_code AND lower(shown_division) = division
   AND lower(shown_name) IS NOT DISTINCT FROM ae_name
   AND lower(shown_team) IS NOT DISTINCT FROM team_desc
