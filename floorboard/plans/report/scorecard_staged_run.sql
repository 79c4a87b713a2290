SELECT 'month_counts' AS stage, count(*) AS row_count FROM ${month_counts}
UNION ALL SELECT 'month_counts_other', count(*) FROM ${month_counts_other}
UNION ALL SELECT 'pullthrough_refi', count(*) FROM ${pullthrough_refi}
UNION ALL SELECT 'pullthrough_other', count(*) FROM ${pullthrough_other}
UNION ALL SELECT 'open_loans', count(*) FROM ${open_loans}
UNION ALL SELECT 'weekly_activity', count(*) FROM ${weekly_activity}
UNION ALL SELECT 'phone_daily', count(*) FROM ${phone_daily}
UNION ALL SELECT 'phone_totals', count(*) FROM ${phone_totals}
UNION ALL SELECT 'opt_outs', count(*) FROM ${opt_outs}
UNION ALL SELECT 'team_headcount', count(*) FROM ${team_headcount}
UNION ALL SELECT 'prorated_targets', count(*) FROM ${prorated_targets}
UNION ALL SELECT 'fund_scores', count(*) FROM ${fund_scores}
UNION ALL SELECT 'ao_month_scores', count(*) FROM ${ao_month_scores}
UNION ALL SELECT 'ao_week_scores', count(*) FROM ${ao_week_scores}
UNION ALL SELECT 'scorecard', count(*) FROM ${scorecard}
