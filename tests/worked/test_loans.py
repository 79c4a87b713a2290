from datetime import date, timedelta

from tests.rows import funded, make_loan, move


def test_carryover_loans(expect):
    applied_nov_30 = {"application_dtm": "2023-11-30 23:59"}
    expect(
        "carryover_loans",
        [("e1", "east", "west", 2, 1)],
        roster_moves=[
            move(1, "2023-11-01", "East"),
            move(2, "2023-12-01"),
            move(3, "2023-12-01", "West"),
        ],
        loans=[
            *[funded("01", "2023-12-01", uw_program_nm="Purchase", **applied_nov_30)]
            * 2,
            funded("02", "2023-12-09", uw_program_nm=None, **applied_nov_30),
            funded("03", "2023-12-09", application_dtm="2023-12-01"),
            funded("04", "2023-12-09", application_dtm="2023-10-31"),
        ],
    )


def test_loan_stage_durations(expect):
    approval_dates = [
        "2024-01-10 15:00",
        "2024-01-07",
        "2024-01-07",
        "2024-01-11",
        None,
    ]
    expect(
        "loan_stage_durations",
        [
            ("refi", "funded_date", date(2024, 1, 1), 3, 1, 2.0, 3, 3),
            ("other", "funded_date", date(2023, 12, 1), 0, 1, None, None, None),
        ],
        loans=[
            *[funded("01", "2024-01-10", approved_date=day) for day in approval_dates],
            funded(
                "02", "2023-12-31", approved_date="2024-01-01", uw_program_nm="Purchase"
            ),
            funded("03", "2024-01-10", approved_date="2024-01-01", uw_program_nm=None),
        ],
    )


def test_open_loan_aging(expect):
    application_dates = [
        str(date(2024, 1, 25) - timedelta(age))
        for age in (-1, 30, 30, 31, 60, 61, 90, 91)
    ]
    expect(
        "open_loan_aging",
        [("e1", 2, 2, 2, 1, 91)],
        loans=[
            make_loan(application_dtm=day, in_process_date="2024-01-24")
            for day in (*application_dates, None)
        ],
    )


def test_open_loans_daily(expect):
    applied_jan_1 = {"application_dtm": "2024-01-01"}
    applied_jan_2 = {"application_dtm": "2024-01-02"}
    expect(
        "open_loans_daily",
        [
            ("e1", date(2024, 1, day), count)
            for day, count in ((22, 1), (23, 2), (24, 1))
        ],
        loans=[
            make_loan(in_process_date="2024-01-22 16:00", **applied_jan_1),
            make_loan(in_process_date="2024-01-23", **applied_jan_1),
            make_loan(
                in_process_date="2024-01-23",
                denied_date="2024-01-24 09:00",
                **applied_jan_2,
            ),
            make_loan(
                in_process_date="2024-01-10",
                funded_date="2024-01-10 09:00",
                **applied_jan_2,
            ),
            make_loan(in_process_date="2024-01-10"),
        ],
    )


def test_pullthrough_cohorts(expect):
    funded_dates = [
        "2023-10-31",
        "2023-11-01",
        "2023-11-30",
        "2023-12-01",
        "2023-09-30",
        None,
    ]
    loans = [
        funded(f"0{n}", d, pre_in_process_dtm="2023-10-01 12:00")
        for n, d in enumerate(funded_dates)
    ]
    expect(
        "pullthrough_cohorts",
        [("e1", "refi", date(2023, 10, 1), 6, 5, 1, 3, 5 / 6)],
        loans=loans * 2,
    )


def test_time_to_fund_curve(expect):
    started_jan_20 = {"pre_in_process_dtm": "2024-01-20 12:00"}
    expect(
        "time_to_fund_curve",
        [("refi", 0, 4, 1, 1, 0.5, 0.25), ("refi", 5, 2, 1, 0, 0.25, 0.5)],
        loans=[
            funded("01", "2024-01-20", denied_date="2024-01-20", **started_jan_20),
            funded("02", "2024-01-22", withdrawn_dt="2024-01-20", **started_jan_20),
            *[
                funded("03", day, **started_jan_20)
                for day in ("2024-01-25", "2024-01-26", "2024-01-19")
            ],
            funded("04", "2024-01-22", uw_program_nm=None, **started_jan_20),
        ],
    )
