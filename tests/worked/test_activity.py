from datetime import date

from tests.rows import EAST, make_ae, make_event, make_snapshot, talk, target

WEEK_START = date(2024, 1, 22)


def test_approx_heavy_accounts(expect):
    event_counts = {"desk": 195, "two percent": 4, "rare": 1, None: 50}
    expect(
        "approx_heavy_accounts",
        [(WEEK_START, "desk", 195, 200), (WEEK_START, "two percent", 4, 200)],
        ae_events=[
            row
            for c, n in event_counts.items()
            for row in [make_event("Pitch", employee_code=c)] * n
        ],
    )


def test_below_minimum_streaks(expect):
    days = ["2023-10-22", "2023-10-23", "2023-10-29", "2023-11-13", "2023-11-13"]
    expect(
        "below_minimum_streaks",
        [
            ("e1", date(2023, 10, 2), date(2023, 10, 16), 3, 1),
            ("e1", date(2023, 11, 20), date(2024, 1, 15), 9, 0),
        ],
        ae_roster=[make_ae(), make_ae()],
        division_targets=[target("Minimum", threshold) for threshold in (2, 5, None)],
        ae_events=[make_event("Appraisal Order", day) for day in days],
    )


def test_division_rollup(expect):
    groups = [("team", EAST, "team 1"), ("team", None, None), ("division", EAST, None)]
    groups += [("division", None, None), ("floor", None, None)]
    lead = make_event("Web Lead", "2024-01-22")
    expect(
        "division_rollup",
        [(WEEK_START, *group, 1, 1, 1) for group in groups],
        ae_roster=[
            make_ae(),
            make_ae(),
            make_ae(waterfall_division=None, team_desc=None),
        ],
        ae_events=[lead, lead, make_event("Appraisal Order", "2024-01-28")],
    )


def test_product_mix_cube(expect):
    pitch = make_event("Pitch", product_cat="Cash Out")
    expect(
        "product_mix_cube",
        [(3, "cash out", None, None, 2, 0, 0.0), (3, None, None, None, 0, 1, None)]
        + [(6, None, None, "web", 2, 1, 0.5), (7, None, None, None, 2, 1, 0.5)],
        where="rolled_up IN (3, 6, 7)",
        ae_events=[
            pitch,
            pitch,
            make_event("Initial Scrub Cleared"),
            make_event("Voicemail"),
        ],
    )


def test_weekly_activity_trend(expect):
    order = make_event("Appraisal Order", "2023-10-08")
    weekly_metrics = [
        (0, 2, None, 2.0),
        (1, 0, -2, 1.0),
        (0, 0, 0, 2 / 3),
        (0, 0, 0, 0.5),
        (0, 0, 0, 0.0),
    ]
    expect(
        "weekly_activity_trend",
        [
            ("e1", date(2023, 10, 2 + 7 * n), *metrics)
            for n, metrics in enumerate(weekly_metrics)
        ],
        where="month(week_start) = 10",
        ae_roster=[make_ae(), make_ae(), make_ae(None)],
        ae_events=[
            order,
            order,
            make_event("Web Lead", "2023-10-09"),
            make_event("Web Lead", "2023-10-01"),
        ],
    )


def test_approx_talk_quantiles(expect):
    talk_seconds = [0] * 20 + [600] * 60 + [86_400] * 20 + [-1, 86_401, None]
    expect(
        "approx_talk_quantiles",
        [(EAST, date(2024, 1, 1), 100, 0, 600, 86_400, 86_400)],
        ae_roster=[make_ae(), make_ae()],
        talk_time=list(map(talk, talk_seconds)),
    )


def test_outbound_counter_resets(expect):
    readings = [
        (9, "09"),
        (5, "09"),
        (9, "10"),
        (None, "11"),
        (-1, "11"),
        (2, "12"),
        (6, "13"),
    ]
    expect(
        "outbound_counter_resets",
        [("xe1", date(2024, 1, 23), 1, 9, 6, 15)],
        phone_snapshots=[
            make_snapshot(calls, f"2024-01-23 {hour}:00")
            for calls, hour in readings * 2
        ],
    )


def test_phone_outliers(expect):
    call_counts = [20] * 7 + [26, 27, None]
    snapshots = [
        make_snapshot(count, f"2024-01-{10 + n}") for n, count in enumerate(call_counts)
    ]
    expect(
        "phone_outliers",
        [
            ("xe1", date(2024, 1, 18), 27, 20.0, 0.0),
            ("xe1", date(2024, 1, 19), 0, 20.0, 0.0),
        ],
        phone_snapshots=[
            *snapshots,
            *[row | {"agent_reporting": "nine days"} for row in snapshots[1:]],
        ]
        * 2,
    )


def test_call_effort_regression(expect):
    readings = [
        (None, "2024-01-21"),
        (3, "2024-01-22"),
        (6, "2024-01-22"),
        (4, "2024-01-23"),
    ]
    expect(
        "call_effort_regression",
        [(EAST, 2, 0.2, 1.0, 1.0), ("purchase", 1, None, None, None)],
        ae_roster=[make_ae(), make_ae(), make_ae("e2", waterfall_division="Purchase")],
        phone_snapshots=[
            *[make_snapshot(*reading) for reading in readings],
            make_snapshot(1, agent_reporting="xe2"),
        ],
        ae_events=[make_event("Pitch", "2024-01-15"), *[make_event("Pitch")] * 3],
    )
