from datetime import date, datetime
from decimal import Decimal

from tests.rows import (
    EAST,
    make_ae,
    make_event,
    funded,
    make_loan,
    make_snapshot,
    target,
    update,
)

WEEK = date(2024, 1, 22)
WEEK_BEFORE = date(2024, 1, 15)


def test_ao_month_scores(expect):
    expect(
        "ao_month_scores",
        [
            ("e1", 2, Decimal("1.54"), 1, "expectation"),
            ("e2", 0, Decimal("0.77"), -1, "minimum"),
        ],
        ae_roster=[make_ae(), make_ae("e2"), make_ae("no loans")],
        loans=[
            *[
                make_loan(appr_ord_date=day)
                for day in ("2024-01-01", "2024-01-01", "2023-12-31 23:59")
            ],
            make_loan(ae_emp_id="e2"),
        ],
        division_targets=[
            *[target("Minimum", 1), target("Goal", 3), target("Goal", None)],
            *[target("Expectation", 1), target("Expectation", 2)],
        ],
    )


def test_fund_tier_detail(expect):
    row_prefix = ("e1", "ana berg", EAST, 1)
    expect(
        "fund_tier_detail",
        [(*row_prefix, "goal", Decimal("77.00"), None, 76)] * 2
        + [
            (*row_prefix, "minimum", Decimal("0.77"), 0, 0),
            (*row_prefix, "minimum", None, None, None),
        ],
        ae_roster=[make_ae()],
        loans=[funded("01", "2024-01-01")],
        division_targets=[
            *[target("Goal", 100)] * 2,
            target("Minimum", 1),
            target("Minimum", None),
        ],
    )


def test_ao_week_tier_detail(expect):
    row_prefix = ("e1", "ana berg", EAST, "team 1", 4)
    expect(
        "ao_week_tier_detail",
        [
            (*row_prefix, "minimum", Decimal("3.999996"), 0, 0),
            (*row_prefix, "goal", Decimal("4.571424"), None, 1),
            (*row_prefix, "goal", None, None, None),
        ],
        ae_roster=[make_ae()],
        ae_events=[
            *[make_event("Appraisal Order")] * 4,
            make_event("Appraisal Order", "2024-01-25"),
        ],
        division_targets=[
            target("Minimum", 7),
            target("Goal", 8),
            target("Goal", None),
        ],
    )


def test_pullthrough_other(expect):
    other_program = {"uw_program_nm": "Purchase"}
    expect(
        "pullthrough_other",
        [("e1", 6, 2)],
        ae_roster=[make_ae(), make_ae(active_cd="N")],
        loans=[
            make_loan(pre_in_process_dtm="2023-12-26 00:00", **other_program),
            funded("01", "2024-01-05"),
            funded(
                None,
                "2024-01-05",
                pre_in_process_dtm="2023-11-26 00:00",
                **other_program,
            ),
            make_loan(
                loan_num="02", pre_in_process_dtm="2023-12-26 00:00:01", **other_program
            ),
            make_loan(
                loan_num="03", pre_in_process_dtm="2023-12-01", uw_program_nm=None
            ),
        ],
    )


def test_team_ranking(expect):
    teams = {"e1": "A", "e2": "B", "e3": "C", "e4": "D", "e5": None}
    expect(
        "team_ranking",
        [("a", 1, 1, 0, 0.0, 1), ("b", 1, 1, 0, 0.0, 1), ("c", 1, 1, -1, -1.0, 3)]
        + [("d", 1, 0, -1, None, None)],
        ae_roster=[make_ae(code, team_desc=team) for code, team in teams.items()],
        ae_events=[
            *[
                make_event("Web Lead", user_id=f"u{code}")
                for code in ("e1", "e2", "e3")
            ],
            *[
                make_event("Appraisal Order", employee_code=code)
                for code in ("e1", "e2")
            ],
        ],
        division_targets=[target("Minimum", 1)],
    )


def test_figure_audit_trail(expect):
    transfer_out = make_event("Transfer Out", event_id=7)
    open_loan_dates = {"application_dtm": "2023-11-20", "in_process_date": "2023-12-02"}
    expect(
        "figure_audit_trail",
        [
            ("e1", "net_web_leads", 7, None, None, -2),
            ("e1", "funded_mo", None, None, None, 2),
            ("e1", "preip", None, "01", None, 2),
            ("e1", "funded_since", None, "01", None, 1),
            ("e1", "current_pipe", None, None, datetime(2023, 11, 20), 1),
        ],
        ae_roster=[make_ae(), make_ae(), make_ae("a27x")],
        ae_events=[
            transfer_out,
            transfer_out,
            make_event("Pitch", employee_code="a27x"),
        ],
        loans=[
            make_loan(pre_in_process_dtm="2023-12-01", **open_loan_dates),
            funded("01", "2023-12-31 23:59"),
            *[funded(None, day) for day in ("2024-01-01", "2024-01-02")],
        ],
    )


def test_morning_run(expect):
    counts = {15: 4, 16: 3, 22: 2, 23: 1, 25: 9}
    expect(
        "morning_run",
        [
            ("ae_events", date(2024, 1, 21), 0, None, "ok"),
            ("ae_events", date(2024, 1, 22), 2, 4.0, "ok"),
            ("ae_events", date(2024, 1, 23), 1, 3.0, "short"),
            ("ae_events", date(2024, 1, 24), 0, 0.0, "ok"),
            ("scorecard", date(2024, 1, 25), 1, None, "provisional"),
        ],
        where="day(log_date) > 20",
        ae_roster=[make_ae()],
        ae_events=[
            row
            for day, n in counts.items()
            for row in [make_event("Pitch", f"2024-01-{day}")] * n
        ],
        loans=[make_loan()],
    )


def test_stream_goal_reached(expect):
    week_start_order = make_event("Appraisal Order", "2024-01-22 00:00")
    other_orders = [
        make_event("Appraisal Order", ts)
        for ts in ("2024-01-21 23:59", "2024-01-24", "2024-01-23")
    ]
    expect(
        "stream_goal_reached",
        [("e1", WEEK, 2, datetime(2024, 1, 23))],
        ae_roster=[make_ae()],
        division_targets=[target("Goal", value) for value in (0, 2, 3, None)],
        ae_events=[week_start_order, week_start_order, *other_orders],
    )


def test_stream_open_loans(expect):
    def make_open_loan_fields(loan_num, day, **overrides):
        dates = {"application_dtm": f"2024-01-0{day}", "in_process_date": "2024-01-09"}
        return {"loan_num": loan_num, **dates, **overrides}

    existing_loans = [
        make_open_loan_fields("01", 1),
        make_open_loan_fields("02", 1),
        make_open_loan_fields("03", 2),
        make_open_loan_fields(None, 3),
    ]
    expect(
        "stream_open_loans",
        [("e1", 2), ("e2", 1)],
        loans=[
            make_loan(**row)
            for row in (*existing_loans, make_open_loan_fields("04", 4, ae_emp_id="e3"))
        ],
        loan_updates=[
            *[update(n, "2024-01-26", "delete", loan_num=f"0{n}") for n in (1, 3, 4)],
            *[update(5, "2024-01-26", **make_open_loan_fields("03", 2, ae_emp_id="e2"))]
            * 2,
            update(6, "2024-01-26", "delete", loan_num=None),
        ],
    )


def test_stream_phone_totals(expect):
    readings = [
        (-1, "2024-01-21"),
        (5, "2024-01-22"),
        (3, "2024-01-22"),
        (None, "2024-01-28"),
    ]
    expect(
        "stream_phone_totals",
        [("xe1", WEEK_BEFORE, 1, -1), ("xe1", WEEK, 2, 5)],
        phone_snapshots=[make_snapshot(*reading) for reading in readings * 2],
    )


def test_stream_team_headcount(expect):
    expect(
        "stream_team_headcount",
        [("team 1", WEEK, 1), (None, WEEK, 1), ("team 1", WEEK_BEFORE, 1)],
        ae_roster=[make_ae(), make_ae(), make_ae(team_desc=None), make_ae("e2")],
        ae_events=[
            *[make_event("Web Lead")] * 2,
            make_event("Router Call", "2024-01-21 23:59", user_id="ue2"),
        ],
    )


def test_stream_weekly_activity(expect):
    expect(
        "stream_weekly_activity",
        [("e1", WEEK, 2, -1, 0, 0, 0), ("e1", WEEK_BEFORE, 0, 0, 0, 0, 0)],
        ae_roster=[make_ae(), make_ae()],
        ae_events=[
            *[make_event("Web Lead", "2024-01-22")] * 2,
            make_event("Transfer Out", marketing_channel="TV"),
            make_event("Router Call", "2024-01-21", marketing_channel=None),
        ],
    )
