from datetime import date

from tests.rows import EAST, make_ae, make_event, funded, move, target, update

NOVEMBER = date(2023, 11, 1)
DECEMBER = date(2023, 12, 1)
TWO_MONTH_TABLES = {
    "roster_moves": [
        move(1, "2023-11-30", "Purchase"),
        move(2, "2023-11-30"),
        move(3, "2023-12-31", "Retention Plus", employee_code="e2"),
    ],
    "loans": [
        *[funded(loan_num, "2023-12-01") for loan_num in ("01", "01", None)],
        funded("02", "2023-12-31 23:59"),
        funded("03", "2024-01-01"),
    ],
    "division_targets": [
        target("Minimum", 1),
        target("Goal", 2),
        target("Expectation", None),
    ],
}


def test_month_end_tiers(expect):
    expected = [
        ("e1", NOVEMBER, EAST, 0, -1, None),
        ("e1", DECEMBER, EAST, 2, 2, -1),
        ("e2", DECEMBER, "retention plus", 0, None, None),
    ]
    expect("month_end_tiers", expected, **TWO_MONTH_TABLES)


def test_target_calibration(expect):
    expected = [
        (EAST, 2, 0, 0, 2, 0.5, 0.5),
        ("retention plus", 1, 0, 0, 0, None, None),
    ]
    expect("target_calibration", expected, **TWO_MONTH_TABLES)


def test_pay_tier_adjustments(expect):
    expect(
        "pay_tier_adjustments",
        [
            ("e1", NOVEMBER, EAST, 1, 0, 0, 1, -1, 0),
            ("e1", DECEMBER, EAST, 1, 1, 2, 2, 2, 2),
        ],
        loan_updates=[
            update(1, "2024-01-26", "delete", loan_num="01"),
            update(2, "2024-01-26", loan_num="01", funded_date="2023-11-30"),
            update(3, "2024-01-26", loan_num="03", funded_date="2023-12-30"),
            update(4, "2024-01-26", loan_num=None, funded_date="2023-12-30"),
        ],
        **TWO_MONTH_TABLES,
    )


def test_proration_backtest(expect):
    # One loan meets a monthly goal of two at a proration factor of 0.48, but not at 0.52.
    expect(
        "proration_backtest",
        [
            (EAST, NOVEMBER, 2, 1, 1, 0, 0.0),
            (EAST, date(2023, 11, 2), -1, 1, 0, 0, 1.0),
            (EAST, date(2023, 12, 16), 2, 1, 0, 0, 1.0),
            (EAST, date(2023, 12, 17), 0, 1, 0, 1, 0.0),
            *[
                ("retention plus", date(2023, 12, day), None, 1, 0, 0, 1.0)
                for day in (16, 17)
            ],
        ],
        where="string(report_date) IN ('2023-11-01', '2023-11-02', '2023-12-16', '2023-12-17')",
        **TWO_MONTH_TABLES,
    )


def test_new_hire_ramp(expect):
    orders = [
        make_event("Appraisal Order", f"2024-01-{day}") for day in (10, 17, 18, 24, 25)
    ]
    expect(
        "new_hire_ramp",
        [(0, 1, 1, 1, 1.0, 1.0), (1, 2, 2, 0, 1.0, 0.0)],
        roster_moves=[
            move(1, "2024-01-11"),
            move(2, "2023-10-01", employee_code="e2"),
            move(3, "2023-10-21", employee_code="e2", active_cd=None),
            move(4, "2023-11-01", employee_code="e2"),
        ],
        ae_events=orders * 2,
        loans=[
            funded("01", "2024-01-11"),
            funded("01", "2024-01-12"),
            funded(None, "2024-01-19"),
        ],
    )


def test_ae_identity_clusters(expect):
    blank_keys = {"user_id": None, "phone_extension": ""}
    expect(
        "ae_identity_clusters",
        [
            ("a", "a", 3),
            ("b", "a", 3),
            ("c", "a", 3),
            ("d", "d", 1),
            ("e", "e", 1),
            ("f", "f", 1),
        ],
        ae_roster=[
            *[
                make_ae("a"),
                make_ae("a"),
                make_ae("b", user_id="UA"),
                make_ae("c", phone_extension="xb"),
            ],
            *[
                make_ae("d", user_id="xa"),
                make_ae("e", **blank_keys),
                make_ae("f", **blank_keys),
            ],
        ],
    )


def test_ae_leaderboard(expect):
    loan_counts = {f"top{n}": 3 for n in range(9)} | {"tied1": 2, "tied2": 2, "last": 1}
    expect(
        "ae_leaderboard",
        [
            (EAST, DECEMBER, c, n, 1 if n == 3 else 10, n / 32)
            for c, n in loan_counts.items()
            if n > 1
        ],
        ae_roster=[make_ae(code) for code in loan_counts] * 2,
        loans=[
            funded(loan_num, "2023-12-31", ae_emp_id=code)
            for code, count in loan_counts.items()
            for loan_num in (None, "0", *map(str, range(count)))
        ],
    )


def test_manager_rollup(expect):
    reporting_lines = [
        ("e1", "lead"),
        ("e1", "head"),
        ("lead", "head"),
        ("head", "chief"),
        ("chief", "head"),
    ]
    reporting_lines += [("solo", "solo"), ("solo", "unknown"), (None, "solo")]
    expect(
        "manager_rollup",
        [
            ("e1", 0, 0, 2, 2),
            ("lead", 1, 1, 0, 2),
            ("head", 3, 1, 0, 2),
            ("chief", 3, 2, 0, 2),
        ]
        + [("solo", 0, 0, 0, 0)],
        ae_roster=[
            make_ae(code, manager_code=manager) for code, manager in reporting_lines
        ],
        loans=[
            funded("01", day)
            for day in ("2024-01-01", "2024-01-01", "2023-12-31 23:59")
        ],
    )
