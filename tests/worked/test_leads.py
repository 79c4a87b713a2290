from datetime import date

from tests.rows import make_event, funded, make_loan


def at(time, name, lead_id=1, code="e1", **overrides):
    return make_event(
        name, f"2024-01-23 {time}", lead_id=lead_id, employee_code=code, **overrides
    )


def test_channel_attribution(expect):
    expect(
        "channel_attribution",
        [
            ("web", date(2023, 12, 1), 1, 1, 1, 300),
            (None, date(2024, 1, 1), 2, 1, 0, 0),
        ],
        ae_events=[
            make_event("Web Lead", "2023-12-31 23:59"),
            make_event("Router Call", "2023-12-31 23:59", marketing_channel="TV"),
            *[
                at("09:00", "Web Lead", lead_id, marketing_channel=None)
                for lead_id in (2, 3, None)
            ],
        ],
        loans=[
            *[
                funded("01", "2024-01-20", lead_id=1, loan_amount=amount)
                for amount in (100, 300, None)
            ],
            funded(None, "2024-01-20", lead_id=2, loan_amount=50),
        ],
    )


def test_lead_funnel(expect):
    steps = ("Web Lead", "Credit Pull", "Pitch", "Appraisal Order")
    tied_events = [at("09:00", step) for step in steps]
    early_pitch_events = [
        at(t, step, 2) for t, step in zip(("09:00", "11:00", "10:00", "12:00"), steps)
    ]
    expect(
        "lead_funnel",
        [("e1", 2, 2, 1, 1), (None, 1, 0, 0, 0)],
        ae_events=[
            *tied_events,
            *tied_events,
            *early_pitch_events,
            at("09:00", "Router Call", 3, None),
        ],
    )


def test_lead_response_time(expect):
    responses = [("09:00", 1), ("10:00:00.9", 2), ("10:00:01", 3), ("08:59", 4)]
    expect(
        "lead_response_time",
        [("e1", 4, 3, 2, 3600, 3601), (None, 1, 0, 0, None, None)],
        ae_events=[
            *[at("09:00", "Web Lead", lead_id) for lead_id in (1, 1, 2, 3, 4)],
            *[at(time, "Voicemail", lead_id, "e2") for time, lead_id in responses],
            at("09:00", "Web Lead", 5, None),
        ],
    )


def test_lead_stage_outlook(expect):
    paths = [
        ["Web Lead", "Pitch", "Appraisal Order", "Voicemail"],
        ["Web Lead", None],
        ["Pitch"],
    ]
    events = [
        at("09:00", name, lead_id)
        for lead_id, path in enumerate(paths)
        for name in path
    ]
    expect(
        "lead_stage_outlook",
        [("e1", "web lead", 2, 0.25), ("e1", "pitch", 2, 0.5)],
        ae_events=events * 2,
    )


def test_transfer_flows(expect):
    transfer_in = at("09:01:30.9", "Transfer In", code="e3")
    expect(
        "transfer_flows",
        [("e2", "e3", 2, 90), (None, "e3", 1, None)],
        ae_events=[
            at("08:59", "Transfer In", code="e3"),
            at("09:00", "Transfer In", code="e3"),
            *[at("09:00", "Transfer Out", code=code) for code in ("e1", "e2", None)],
            transfer_in,
            transfer_in,
        ],
    )


def test_transfer_rank(expect):
    transfers = [("e1", "e2"), ("e1", "e2"), ("e2", "e1"), ("e3", "e3"), (None, "e4")]
    events = [
        at("09:00", name, lead_id, code)
        for lead_id, codes in enumerate(transfers)
        for name, code in zip(("Transfer Out", "Transfer In"), codes)
    ]
    expect(
        "transfer_rank", [("e1", 2, 1, 0.5), ("e2", 1, 2, 0.5)], ae_events=events * 2
    )


def test_mix_adjusted_conversion(expect):
    expect(
        "mix_adjusted_conversion",
        [("e1", 3, 0, 0.75, 0.0), ("e2", 1, 1, 0.25, 4.0), ("e4", 2, 0, 0.0, None)],
        ae_events=[
            *[at("09:00", "Transfer In", 1, code) for code in ("e3", "e2", None)],
            at("08:59", "Transfer In", 2, "e3"),
            *[at("09:00", "Web Lead", lead_id) for lead_id in (1, 2, 3, 4)],
            at("09:00", "Web Lead", 5, "e4", marketing_channel=None),
            make_event("Web Lead", "2024-01-21 23:59", lead_id=6, employee_code="e4"),
        ],
        loans=[
            *[funded("01", "2024-01-24", lead_id=1, ae_emp_id="e9")] * 2,
            make_loan(lead_id=2),
        ],
    )
