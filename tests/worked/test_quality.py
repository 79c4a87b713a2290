from datetime import date, datetime

from tests.rows import (
    EAST,
    make_ae,
    make_event,
    funded,
    make_loan,
    move,
    make_snapshot,
    talk,
    target,
)


def test_inflated_fund_scores(expect):
    second_loan_by_ae = {
        "numberless": funded(None, "2024-01-05"),
        "repeated": funded("01", "2024-01-06"),
        "future": funded("02", "2024-01-26"),
        "today": funded("02", "2024-01-25 23:00"),
        "backdated": funded("02", "2024-01-05", application_dtm="2024-01-06"),
        "same day": funded("02", "2024-01-05", application_dtm="2024-01-05 15:00"),
    }
    loans = [
        {**row, "ae_emp_id": code}
        for code, second_loan in second_loan_by_ae.items()
        for row in (funded("01", "2024-01-05"), second_loan)
    ]
    loans += [funded("01", "2024-01-05", ae_emp_id="listed twice")]
    loans += [
        funded(None, f"2024-01-0{day}", ae_emp_id="unharmed") for day in (5, 5, 6)
    ]
    downgraded_codes = ("repeated", "future", "backdated", "listed twice")
    expect(
        "inflated_fund_scores",
        [
            *[(code, 2, 0, 1, -1, True) for code in downgraded_codes],
            ("unharmed", 3, 0, 2, 0, False),
        ],
        loans=loans,
        ae_roster=[
            make_ae(code)
            for code in (*second_loan_by_ae, "listed twice", "listed twice", "unharmed")
        ],
        division_targets=[target("Minimum", 2)],
    )


def test_login_mismatches(expect):
    mismatched_event = make_event("Web Lead", user_id="UE2 ")
    expect(
        "login_mismatches",
        [("e1", "ue2", 2, 2, date(2024, 1, 23))],
        ae_roster=[make_ae("e1"), make_ae("e2"), make_ae("e3", user_id="ue1")],
        ae_events=[
            mismatched_event,
            mismatched_event,
            *[make_event("Pitch", user_id=u) for u in ("ue1", "nobody", None)],
        ],
    )


def test_unreported_work(expect):
    roster = [
        make_ae(),
        make_ae(active_cd="N"),
        make_ae("gone", active_cd=None),
        make_ae("A27X"),
    ]
    roster += [
        make_ae("buy", waterfall_division="Purchase"),
        make_ae("new", waterfall_division="Refi Plus Rookie"),
    ]
    reasons = {"gone": "inactive", "a27x": "excluded_code", "buy": "other_division"}
    reasons |= {"new": "manager_or_trainee", None: "not_on_roster"}
    days = ("2024-01-21", "2024-01-22", "2024-01-24", "2024-01-25")
    expect(
        "unreported_work",
        [(code, reason, 2, 2) for code, reason in reasons.items()],
        ae_roster=roster,
        ae_events=[
            make_event("Appraisal Order", d, employee_code=c)
            for c in ("e1", *reasons)
            for d in days
        ],
    )


def test_roster_drift(expect):
    move_date = date(2024, 1, 25)
    expect(
        "roster_drift",
        [
            ("e1", "division", EAST, "west", move_date),
            ("e1", "team_desc", "team 1", None, move_date),
        ],
        ae_roster=[make_ae(), make_ae(), make_ae("unmoved")],
        roster_moves=[
            move(1, "2024-01-25"),
            move(2, "2024-01-25", "West"),
            move(3, "2024-01-26"),
        ],
    )


def test_target_gaps(expect):
    expect(
        "target_gaps",
        [
            (EAST, "ao_week", "no_expectation", 2),
            (EAST, "ao_month", "conflicting_goal", 2),
            (EAST, "ao_month", "levels_out_of_order", 2),
        ],
        ae_roster=[
            make_ae(),
            make_ae(),
            make_ae("e2"),
            make_ae("e3", waterfall_division="Purchase"),
        ],
        division_targets=[
            target("Minimum", 2),
            target("Expectation", 2) | {"ao_week": None},
            target("Goal", 3),
            target("Goal", 3) | {"ao_month": 1},
        ],
    )


def test_ao_reconciliation(expect):
    event_orders = [
        (1, "2023-10-02"),
        (1, "2023-10-09"),
        (2, "2023-10-03"),
        (3, "2023-10-03"),
    ]
    loan_orders = [
        (1, "2023-10-02 17:00"),
        (2, "2023-10-04"),
        (3, "2023-10-01"),
        (4, "2023-10-05"),
    ]
    expect(
        "ao_reconciliation",
        [("e1", 1, 1, 1, 1)],
        ae_events=[
            make_event("Appraisal Order", day, lead_id=lead_id)
            for lead_id, day in event_orders
        ],
        loans=[
            make_loan(lead_id=lead_id, appr_ord_date=day)
            for lead_id, day in [*loan_orders, (None, "2023-10-05")] * 2
        ],
    )


def test_duplicate_loans(expect):
    expect(
        "duplicate_loans",
        [("01", 3, 2, 1, 1, True), ("0a", 2, 1, 1, 0, False)],
        loans=[
            *[
                make_loan(loan_num=loan_num)
                for loan_num in ("01", "01", "1", "0A", "0a ", None, None)
            ],
            funded("01", "2024-01-05", ae_emp_id=None),
        ],
    )


def test_late_event_restatement(expect):
    late_event = make_event(
        "Appraisal Order", "2024-01-21", loaded_at="2024-01-22 00:00"
    )
    on_time_event = make_event(
        "Appraisal Order", "2024-01-15", loaded_at="2024-01-21 23:59:59"
    )
    expect(
        "late_event_restatement",
        [("e1", date(2024, 1, 15), 1, 3, datetime(2024, 1, 22))],
        ae_events=[
            on_time_event,
            late_event,
            late_event,
            late_event | {"event_id": -1, "employee_code": None},
        ],
    )


def test_orphan_keys(expect):
    expect(
        "orphan_keys",
        [
            ("loans.ae_emp_id", None, 2),
            ("ae_events.user_id", "e1", 1),
            ("talk_time.reporting", " xe1", 1),
        ],
        ae_roster=[make_ae(active_cd="N"), make_ae(None)],
        loans=[make_loan(ae_emp_id=code) for code in ("E1 ", None, None)],
        ae_events=[make_event("Pitch", user_id="e1")],
        phone_snapshots=[make_snapshot(1)],
        talk_time=[talk(1, reporting=" xe1")],
    )


def test_phone_reconciliation(expect):
    talk_records = [(1, 5), (1, 6), (3, 5), (3, 6), (4, 5), (4, 5), (4, None)]
    expect(
        "phone_reconciliation",
        [
            ("xe1", date(2024, 1, 1), "no_snapshot", 0, 2),
            ("xe1", date(2024, 1, 2), "no_talk_row", 2, 0),
            ("xe1", date(2024, 1, 3), "conflicting_talk", 1, 2),
        ],
        phone_snapshots=[
            make_snapshot(None, f"2024-01-0{day}") for day in (2, 2, 3, 4)
        ],
        talk_time=[
            talk(1, None),
            *[talk(seconds, f"2024-01-0{day}") for day, seconds in talk_records],
        ],
    )


def test_roster_key_conflicts(expect):
    blank_keys = {"user_id": None, "agent_name": None, "phone_extension": ""}
    expect(
        "roster_key_conflicts",
        [("employee_code", "e1", 2, 1, 2), ("phone_extension", "", 3, 2, 2)],
        ae_roster=[
            make_ae("e1", **blank_keys),
            make_ae("E1 ", **blank_keys),
            make_ae("e2", active_cd=None, **blank_keys),
        ],
    )
