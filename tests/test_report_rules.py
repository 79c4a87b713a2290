"""Tests for the report's business rules, using small inputs and hand-computed expected results."""

import calendar
from datetime import date, timedelta
from decimal import ROUND_DOWN, Decimal

import pytest

from floorboard.functions.clock import date_range
from floorboard.plans.report.activity import run_team_headcount, run_weekly_activity
from floorboard.plans.report.export import EXPORT_HEADERS, run_scorecard_export
from floorboard.plans.report.loan_counts import (
    run_month_counts,
    run_month_counts_other,
    run_open_loans,
    run_opt_outs,
)
from floorboard.plans.report.phone import run_phone_daily, run_phone_totals
from floorboard.plans.report.pullthrough import run_pullthrough_refi
from floorboard.plans.report.scorecard import run_scorecard
from floorboard.plans.report.scores import run_ao_week_scores, run_fund_scores
from floorboard.plans.report.targets import run_report_calendar
from tests.comparing import assert_same_rows
from tests.rows import make_ae, make_event, make_loan, make_snapshot, target

EAST = "refi plus east"


def test_calendar_across_common_and_leap_years(spark, tables):
    days = date_range(date(2023, 1, 1), date(2024, 12, 31))

    def build_expected_row(day):
        elapsed_days = {"Tue": 2, "Wed": 3, "Thu": 4, "Fri": 5, "Sat": 6}.get(
            f"{day:%a}", 7
        )
        days_in_month = calendar.monthrange(day.year, day.month)[1]
        return (
            day,
            day - timedelta(days=day.weekday() or 7),
            day - timedelta(days=1),
            day.replace(day=1),
            day - timedelta(days=60),
            day - timedelta(days=30),
            (Decimal(day.day - 1) / days_in_month).quantize(Decimal("0.01")),
            (Decimal(elapsed_days) / 7).quantize(Decimal("0.000001"), ROUND_DOWN),
        )

    data_dir = tables(
        ae_events=[make_event("Pitch", activity_date=day) for day in [*days, None]]
    )
    assert_same_rows(
        run_report_calendar(spark, data_dir).collect(),
        list(map(build_expected_row, days)),
    )


def test_month_counts_normalize_strings_and_exclude_null_programs(spark, tables):
    data_dir = tables(
        ae_roster=[make_ae("E1", waterfall_division="REFI Plus East  ")],
        loans=[
            make_loan(
                ae_emp_id="e1 ", uw_program_nm="30 YR CO", funded_date="2024-01-01"
            ),
            make_loan(ae_emp_id=" e1", funded_date="2024-01-02"),
            make_loan(funded_date="2023-12-31 23:59:59", appr_ord_date="2025-01-01"),
            make_loan(uw_program_nm="Purchase", funded_date="2024-01-03"),
            make_loan(uw_program_nm=None, funded_date="2024-01-03"),
        ],
    )
    assert run_month_counts(spark, data_dir).collect() == [
        ("e1", "ana berg", EAST, 1, 1)
    ]
    assert run_month_counts_other(spark, data_dir).collect() == [
        ("e1", "ana berg", 1, 0)
    ]


@pytest.mark.parametrize(
    ("loans", "preip", "funded_since"),
    [
        ([("1", "2023-11-25 23:59:59", None), ("2", "2023-11-26", None)], 1, 0),
        ([("1", "2023-12-26", None), ("2", "2023-12-26 00:00:01", None)], 1, 0),
        ([("1", "2023-12-01", "2024-01-02"), ("1", "2023-12-01", None)], 4, 2),
        ([(None, "2023-12-01", "2024-01-02")] * 2, 2, 0),
    ],
    ids=[
        "opens at midnight",
        "closes at midnight",
        "twins multiply",
        "no number, no twins",
    ],
)
def test_pullthrough_window_boundaries_and_duplicate_keys(
    spark, tables, loans, preip, funded_since
):
    rows = [
        make_loan(loan_num=num, pre_in_process_dtm=ts, funded_date=funded)
        for num, ts, funded in loans
    ]
    result_df = run_pullthrough_refi(spark, tables(ae_roster=[make_ae()], loans=rows))
    assert result_df.collect() == [("e1", preip, funded_since)]


def test_opt_outs(spark, tables):
    def make_opt_out(code, approved="2024-01-10", **end_dates):
        return make_loan(ae_emp_id=code, approved_date=approved, **end_dates)

    loans = [
        make_opt_out("at midnight", withdrawn_dt="2024-01-24"),
        make_opt_out("later that day", withdrawn_dt="2024-01-24 09:00"),
        make_opt_out(
            "rescinded before", withdrawn_dt="2024-01-23", rescinded_dtm="2024-01-15"
        ),
        make_opt_out("never approved", approved=None, withdrawn_dt="2024-01-23"),
        make_opt_out("on approval", approved="2024-01-23", withdrawn_dt="2024-01-23"),
        make_opt_out(None, rescinded_dtm="2024-01-22"),
    ]
    result_df = run_opt_outs(spark, tables(loans=loans))
    assert_same_rows(result_df.collect(), [("at midnight", 1), (None, 1)])


def test_open_loans_count_distinct_application_timestamps(spark, tables):
    timestamps = ["2024-01-05 10:00", "2024-01-05 10:00", None]
    loans = [
        make_loan(application_dtm=ts, in_process_date="2024-01-08") for ts in timestamps
    ]
    result_df = run_open_loans(
        spark, tables(ae_roster=[make_ae(lst_nm=None)], loans=loans)
    )
    assert result_df.collect() == [("e1", None, 1)]


def test_same_day_lead_affects_only_headcount_and_monday_reports_prior_week(
    spark, tables
):
    data_dir = tables(
        ae_roster=[make_ae()],
        ae_events=[
            make_event("Web Lead", "2024-01-25 08:00"),
            make_event("Transfer Out", marketing_channel=None),
            make_event("Transfer Out", "2024-01-21 12:00"),
        ],
    )
    ae_fields = ("ana berg", "e1", EAST, "team 1")
    assert run_weekly_activity(spark, data_dir).collect() == [
        (*ae_fields, 0, 0, 0, 0, 0)
    ]
    assert run_team_headcount(spark, data_dir).collect() == [("team 1", 1)]
    monday_df = run_weekly_activity(spark, data_dir, date(2024, 1, 22))
    assert monday_df.collect() == [(*ae_fields, -1, 0, 0, 0, 0)]


def test_phone_daily_uses_max_reading_and_groups_idle_aes_by_name(spark, tables):
    data_dir = tables(
        ae_roster=[
            make_ae(),
            make_ae("e3", agent_name="Twin"),
            make_ae("e2", agent_name="Twin"),
        ],
        phone_snapshots=[make_snapshot(9), make_snapshot(None), make_snapshot(5)],
    )
    assert_same_rows(
        run_phone_daily(spark, data_dir).collect(),
        [
            ("agent e1", "xe1", date(2024, 1, 23), "e1", 9, 0),
            ("twin", None, None, "e2", 0, 0),
        ],
    )


def test_talk_hours_round_half_away_from_zero(spark, tables):
    seconds_by_ae = {"e1": 179, "e2": 180, "e3": -180}
    data_dir = tables(
        ae_roster=[make_ae(code) for code in seconds_by_ae],
        phone_snapshots=[
            make_snapshot(1, agent_reporting=f"x{code}") for code in seconds_by_ae
        ],
        talk_time=[
            {
                "reporting": f"x{code}",
                "talk_date": "2024-01-23",
                "total_talk_sec": seconds,
            }
            for code, seconds in seconds_by_ae.items()
        ],
    )
    hours_by_ae = dict(
        run_phone_totals(spark, data_dir)
        .select("employee_code", "talk_hours")
        .collect()
    )
    assert hours_by_ae == {
        "e1": Decimal("0.0"),
        "e2": Decimal("0.1"),
        "e3": Decimal("-0.1"),
    }


def test_zero_fundings_score_below_minimum_and_aes_without_loans_are_excluded(
    spark, tables
):
    data_dir = tables(
        ae_roster=[
            make_ae(),
            make_ae("e2"),
            make_ae("e3", waterfall_division="Refi Plus Untargeted"),
        ],
        loans=[make_loan(), make_loan(ae_emp_id="e3")],
        division_targets=[target("Minimum", 10), target("Goal", 20)],
    )
    assert run_fund_scores(spark, data_dir).collect() == [
        ("e1", 0, Decimal("7.70"), -1, "minimum")
    ]
    month_start_df = run_fund_scores(spark, data_dir, date(2024, 2, 1))
    assert month_start_df.collect() == [("e1", 0, Decimal("0.00"), 2, "goal")]


def test_prorated_weekly_goal_takes_precedence_over_higher_minimum(spark, tables):
    data_dir = tables(
        ae_roster=[make_ae()],
        ae_events=[make_event("Appraisal Order")] * 3
        + [make_event("Initial Scrub Cleared")],
        division_targets=[target("Goal", 7), target("Minimum", 9)],
    )
    result_df = run_ao_week_scores(spark, data_dir)
    assert result_df.collect() == [("e1", 4, Decimal("3.999996"), 2, "goal")]


def test_scorecard_row_selection_and_sort_order(spark, tables):
    data_dir = tables(
        ae_roster=[
            make_ae("a27x", team_desc="Team 2"),
            make_ae("twice"),
            make_ae("twice", waterfall_division="Retention Plus"),
            make_ae("nameless", fst_nm=None),
            make_ae("teamless", team_desc=None),
            make_ae("excluded"),
            make_ae("trainee", waterfall_division="Refi Plus Rookie"),
            make_ae("gone", active_cd="N"),
            make_ae(None),
        ],
        loans=[make_loan(ae_emp_id="twice")],
    )
    rows = run_scorecard(spark, data_dir, excluded_codes=["EXCLUDED "]).collect()
    codes = [row.employee_code for row in rows]
    assert codes == ["teamless", "nameless", "twice", "twice", "a27x"]
    idle_ae = rows[0]
    assert (idle_ae.voo, idle_ae.headcount, idle_ae.preip, idle_ae.fund_points) == (
        0,
        0,
        None,
        None,
    )


def test_export_uses_headers_and_preserves_source_casing(spark, tables, tmp_path):
    export_dir = str(tmp_path / "export")
    run_scorecard_export(
        spark, tables(ae_roster=[make_ae("E1  ")]), export_dir=export_dir
    )
    exported_df = spark.read.parquet(export_dir)
    assert exported_df.columns == list(EXPORT_HEADERS.values())
    assert exported_df.first()[:4] == ("Ana Berg", "E1", "Refi Plus East", "Team 1")
