"""Incremental tables reach the same state regardless of input order, replays or interruptions."""

from datetime import date, datetime

import pytest

from floorboard.plans.upkeep.daily_activity import (
    get_daily_activity_table,
    refresh_activity,
)
from floorboard.plans.upkeep.dashboard_facts import FactTable
from floorboard.plans.upkeep.loan_merge import LoanTable
from floorboard.plans.upkeep.phone_days import get_phone_day_table, upsert_readings
from floorboard.plans.upkeep.roster_history import RosterHistory
from floorboard.plans.upkeep.talk_time import TalkTimeTable
from floorboard.sources.tables import Sources
from tests.comparing import assert_same_rows
from tests.conftest import Stopped
from tests.rows import make_ae, make_event, make_loan, move, make_snapshot, span, update


@pytest.fixture
def sources(spark, tables):
    return lambda **rows_by_table: Sources(spark, tables(**rows_by_table))


def test_loan_merge_handles_interruption_replay_and_late_update(
    spark, sources, tmp_path, stop_at_commit
):
    extract = sources(
        loans=[
            make_loan(loan_num="0A"),
            make_loan(loan_num="0a "),
            make_loan(loan_num="A"),
        ]
    )
    deletion = update(1, "2024-01-28", "Delete", loan_num="0a")
    null_key_update = update(2, "2024-01-28", loan_num=None)
    newer_updates_df = sources(loan_updates=[deletion, null_key_update]).raw(
        "loan_updates"
    )
    older_updates_df = sources(
        loan_updates=[update(3, "2024-01-27", loan_num="0A")]
    ).raw("loan_updates")
    table = LoanTable(spark, str(tmp_path))
    table.start_from(extract.raw("loans"))

    stop_at_commit(2)
    with pytest.raises(Stopped):
        table.merge(newer_updates_df)
    assert table.loans().count() == 3

    table.merge(newer_updates_df)
    version = table.rows.version()
    table.start_from(extract.raw("loans"))
    table.merge(older_updates_df)
    table.merge(newer_updates_df)
    assert table.rows.version() == version
    assert table.loans().select("loan_num").collect() == [("A",)]
    assert table.quarantine.read().select("update_id").collect() == [(2,)]

    stop_at_commit(2)
    with pytest.raises(Stopped):
        table.fold_in()
    table.fold_in()
    assert table.changes.read().isEmpty()
    table.merge(older_updates_df)
    assert table.loans().select("loan_num").collect() == [("A",)]


def test_loan_merge_writes_changes_without_reading_base_table(
    spark, sources, tmp_path, traffic
):
    inputs = sources(
        loans=[make_loan(loan_num=f"0{n}") for n in range(500)],
        loan_updates=[update(1, "2024-01-26")],
    )
    table = LoanTable(spark, str(tmp_path))
    table.start_from(inputs.raw("loans"))
    traffic.clear()
    table.merge(inputs.raw("loan_updates"))
    assert (traffic["read"], traffic["written"]) == (0, 1)


def test_load_split_across_refreshes_is_fully_counted(spark, sources, tmp_path):
    table = get_daily_activity_table(spark, str(tmp_path))
    batch = [
        make_event("Pitch", day, loaded_at="2024-01-20")
        for day in ("2024-01-02", "2024-01-19")
    ]
    events = [
        make_event("Pitch", "2024-01-02"),
        *batch,
        *batch,
        make_event("Pitch", "2024-01-21"),
    ]
    for visible_count in (2, 4, 6, 6):
        refresh_activity(table, sources(ae_events=events[:visible_count]).events)
    assert table.version() == 3
    assert [row.pitches for row in table.read().orderBy("activity_date").collect()] == [
        3,
        2,
        1,
    ]


def test_phone_upsert_rewrites_only_changed_partitions(spark, sources, tmp_path):
    table = get_phone_day_table(spark, str(tmp_path))
    initial_snapshots = [
        make_snapshot(5, "2024-01-22 10:00"),
        make_snapshot(7, "2024-01-23 10:00"),
    ]
    upsert_readings(table, sources(phone_snapshots=initial_snapshots).snapshots)
    unaffected_files = table.read(["2024-01-23"]).inputFiles()

    late_snapshot = make_snapshot(
        6, "2024-01-24 08:00", midnight_start_date="2024-01-22"
    )
    batch_df = sources(
        phone_snapshots=[late_snapshot, make_snapshot(2, "2024-01-23 18:00")]
    ).snapshots
    upsert_readings(table, batch_df)
    upsert_readings(table, batch_df)
    assert (table.version(), table.read(["2024-01-23"]).inputFiles()) == (
        2,
        unaffected_files,
    )
    assert_same_rows(
        table.read().select("outbounds", "captured_at").collect(),
        [(6, datetime(2024, 1, 24, 8)), (7, datetime(2024, 1, 23, 10))],
    )


@pytest.mark.parametrize("after_commit", [False, True])
def test_restarted_activity_refresh_does_not_double_count(
    spark, sources, tmp_path, stop_at_commit, after_commit
):
    table = get_daily_activity_table(spark, str(tmp_path))
    on_time_event = make_event("Pitch", "2024-01-02 09:00")
    late_event = make_event("Pitch", "2024-01-02 09:30", loaded_at="2024-01-20")
    refresh_activity(table, sources(ae_events=[on_time_event]).events)

    events_df = sources(ae_events=[on_time_event, late_event, late_event]).events
    stop_at_commit(after=after_commit)
    with pytest.raises(Stopped):
        refresh_activity(table, events_df)
    refresh_activity(table, events_df)
    assert table.read().select("activity_date", "pitches").collect() == [
        (date(2024, 1, 2), 3)
    ]


def test_repeated_talk_time_refresh_is_noop(spark, sources, tmp_path):
    invalid_spans = [
        span("2024-01-25 09:00", None),
        *[span("2024-01-25 09:00", "2024-01-25 09:00")] * 2,
    ]
    inputs = sources(
        talk_time=[
            {"reporting": "XE1", "talk_date": "2024-01-25", "total_talk_sec": 1}
        ],
        phone_states=[span("2024-01-25 23:59", "2024-01-26 00:02"), *invalid_spans],
    )
    table = TalkTimeTable(spark, str(tmp_path))
    for _ in range(2):
        table.start_from(inputs.talk_time)
        table.refresh(inputs.raw("phone_states"))
        assert (table.rows.version(), table.quarantine.version()) == (2, 1)
    assert table.quarantine.read().select("agent_state").collect() == [("Talk",)] * 3
    assert_same_rows(
        table.talk_time().collect(),
        [
            ("xe1", date(2024, 1, 25), 60, 0, True),
            ("xe1", date(2024, 1, 26), 120, 0, True),
        ],
    )


def test_backdated_move_makes_previous_noop_move_effective(spark, sources, tmp_path):
    history = RosterHistory(spark, str(tmp_path))
    initial_moves = [move(1, "2023-01-01", "East"), move(2, "2023-06-01", "EAST")]
    history.merge(sources(roster_moves=initial_moves).moves)
    assert history.periods().count() == 1

    history.merge(sources(roster_moves=[move(3, "2023-03-01", "West")]).moves)
    history.merge(sources(roster_moves=initial_moves).moves)
    assert history.rows.version() == 2
    january, march, june = (date(2023, month, 1) for month in (1, 3, 6))
    assert_same_rows(
        history.periods().select("valid_from", "valid_to", "division").collect(),
        [(january, march, "east"), (march, june, "west"), (june, None, "east")],
    )


def test_fact_table_supports_rebuild_and_date_range_reads(spark, sources, tmp_path):
    days = ["2023-11-30", "2023-12-30", "2023-12-31", "2024-01-01", "2024-01-02"]
    inputs = sources(
        ae_roster=[make_ae()], ae_events=[make_event("Web Lead", day) for day in days]
    )
    table = FactTable(spark, str(tmp_path))
    table.rebuild(inputs)
    table.rebuild(inputs)
    start_date = date(2023, 12, 31)
    end_date = date(2024, 1, 1)
    facts_df = table.between(start_date, end_date).select("fact_date", "leads")
    assert_same_rows(facts_df.collect(), [(start_date, 1), (end_date, 1)])
