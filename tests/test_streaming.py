"""Streaming jobs match the batch results regardless of arrival order or interruptions."""

import random
import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from floorboard.sources.arrivals import read_feed
from floorboard.sources.scratch import Scratch
from floorboard.sources.stored import StoredTable
from floorboard.sources.tables import Sources
from floorboard.streaming.goals import GoalNotices
from floorboard.streaming.intake import EventIntake
from floorboard.streaming.job import deduplicate_new_events
from floorboard.streaming.live_scorecard import LiveScorecard, run_stream_scorecard
from floorboard.streaming.open_loans import OpenLoans
from floorboard.streaming.sessions import WorkSessions
from floorboard.streaming.transfer_match import TransferMatch
from floorboard.streaming.unworked_leads import UnworkedLeads
from floorboard.streaming.weekly_totals import (
    PhoneTotals,
    TeamHeadcount,
    WeeklyActivity,
)
from tests.comparing import assert_matches_statement, assert_same_rows
from tests.rows import make_ae, make_event, make_loan, make_snapshot, update
from tests.tables import build_arrow_table

JOBS = {
    "stream_event_intake": EventIntake,
    "stream_goal_reached": GoalNotices,
    "stream_open_loans": OpenLoans,
    "stream_phone_totals": PhoneTotals,
    "stream_scorecard": LiveScorecard,
    "stream_team_headcount": TeamHeadcount,
    "stream_transfer_match": TransferMatch,
    "stream_unworked_leads": UnworkedLeads,
    "stream_weekly_activity": WeeklyActivity,
    "stream_work_sessions": WorkSessions,
}


class StreamingJobHarness:
    """Writes input files to a job's feeds and runs new job instances from the same directory."""

    def __init__(self, job_class, sources: Sources, base_dir: Path):
        self.job = lambda: job_class(sources, str(base_dir / "job"))
        self._inbox = Sources(sources.spark, str(base_dir))
        self._folder = base_dir
        self._feeds = job_class.feeds

    def drop(self, feed, arrow_table):
        feed_dir = self._folder / f"{feed}.parquet"
        feed_dir.mkdir(exist_ok=True)
        pq.write_table(
            arrow_table, feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet"
        )

    def run(self):
        streams = [read_feed(self._inbox, feed) for feed in self._feeds]
        job = self.job()
        job.start(*streams).awaitTermination()
        return job.result()

    def after(self, *events):
        self.drop("ae_events", build_arrow_table("ae_events", list(events)))
        return self.run().collect()


@pytest.mark.parametrize("name", JOBS)
def test_matches_batch_after_out_of_order_input_and_crash(
    spark, awkward_dir, tmp_path, stop_at_commit, name
):
    harness = StreamingJobHarness(JOBS[name], Sources(spark, awkward_dir), tmp_path)

    def write_half(half_index):
        for feed in JOBS[name].feeds:
            arrow_table = pq.read_table(f"{awkward_dir}/{feed}.parquet")
            shuffled_indices = random.Random(1).sample(
                range(len(arrow_table)), len(arrow_table)
            )
            harness.drop(feed, arrow_table.take(shuffled_indices[half_index::2]))

    write_half(0)
    harness.run()
    write_half(1)
    stop_at_commit(after=True)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        harness.run()
    assert_matches_statement(harness.run(), name, awkward_dir)


def test_unworked_lead_alert_is_raised_retracted_and_backdated(spark, tables, tmp_path):
    harness = StreamingJobHarness(UnworkedLeads, Sources(spark, tables()), tmp_path)
    other_lead = {"name": "Pitch", "lead_id": 2}
    arrival = make_event("Web Lead", "2024-01-21 10:00")
    assert harness.after(arrival, make_event(at="2024-01-22 10:00", **other_lead)) == []
    assert harness.after(make_event(at="2024-02-20 10:00", **other_lead)) == [
        (1, "e1", datetime(2024, 1, 21, 10))
    ]
    repeat_arrival = make_event("Router Call", "2024-02-19 08:00")
    assert harness.after(repeat_arrival) == [(1, "e1", datetime(2024, 1, 21, 10))]
    assert harness.after(make_event("Voicemail", "2024-01-22 10:00")) == []
    earlier_arrival = make_event("Router Call", "2024-01-03 08:00", employee_code=None)
    assert harness.after(earlier_arrival) == [(1, None, datetime(2024, 1, 3, 8))]


def test_late_event_merges_sessions_across_week_boundary(spark, tables, tmp_path):
    harness = StreamingJobHarness(WorkSessions, Sources(spark, tables()), tmp_path)
    sunday = make_event("Pitch", "2024-01-21 23:30")
    monday = make_event("Follow Up", "2024-01-22 01:30")
    assert len(harness.after(sunday, monday)) == 2
    assert harness.after(make_event("Pitch", "2024-01-22 00:30"), monday) == [
        ("e1", datetime(2024, 1, 21, 23, 30), datetime(2024, 1, 22, 1, 30), 3, 2)
    ]


def test_late_transfer_in_matches_previous_week_transfer_out(spark, tables, tmp_path):
    harness = StreamingJobHarness(TransferMatch, Sources(spark, tables()), tmp_path)
    transfer_out = make_event("Transfer Out", "2024-01-21 23:55", event_id=1)
    transfer_in = make_event(
        "Transfer In", "2024-01-22 00:10", event_id=2, employee_code="e2"
    )
    assert harness.after(transfer_out) == [(1, None, 1, "e1", None, None)]
    assert harness.after(transfer_in) == [(1, 2, 1, "e1", "e2", 900)]


def test_intake_streams_directly_from_source_directory(spark, tmp_path):
    valid_event = make_event("Pitch", remark="Call BACK ")
    feed_dir = tmp_path / "ae_events.parquet"
    feed_dir.mkdir()
    for index, row in enumerate([valid_event, make_event(None), valid_event]):
        pq.write_table(
            build_arrow_table("ae_events", [row]), feed_dir / f"{index}.parquet"
        )
    job = EventIntake(Sources(spark, str(tmp_path)), str(tmp_path / "job"))
    job.catch_up(batch_bytes=1)
    assert job.events.progress() == {"batch_id": 2}
    assert job.events.read().select("event_name", "remark").collect() == [
        ("pitch", "Call BACK ")
    ]
    assert job.quarantine.read().select("reason").collect() == [("missing_event_name",)]

    pq.write_table(
        build_arrow_table("ae_events", [valid_event, make_event("Voicemail")]),
        feed_dir / "3.parquet",
    )
    job.follow().awaitTermination()
    assert job.result().count() == 2


def test_deduplication_pushes_down_event_id_range_filter(spark, tmp_path, capsys):
    table = StoredTable(spark, str(tmp_path), "event_id bigint, day int", "day")
    events_df = spark.range(30).selectExpr(
        "id AS event_id", "CAST(id % 2 AS INT) AS day"
    )
    table.append(events_df.filter("event_id < 20"))
    new_events_df = deduplicate_new_events(table, events_df.filter("event_id >= 19"))
    new_events_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(event_id,19)" in plan
        and "LessThanOrEqual(event_id,29)" in plan
    )
    assert sorted(row.event_id for row in new_events_df.collect()) == list(
        range(20, 30)
    )


@pytest.mark.parametrize("partition_by", ["day", None])
def test_deduplication_handles_duplicate_unordered_and_null_ids(
    spark, tmp_path, partition_by
):
    schema = "event_id bigint, day int"
    table = StoredTable(spark, str(tmp_path), schema, partition_by)
    table.append(spark.createDataFrame([(-5, 1), (0, None), (9, 2), (None, 1)], schema))
    for batch, expected in (
        ([(9, 2), (3, 1), (3, 1), (-5, 1), (0, None)], [(3, 1)]),
        ([(0, None), (None, 1)], [(None, 1)]),
        ([(None, 1), (None, 1)], [(None, 1)]),
        ([], []),
    ):
        assert (
            deduplicate_new_events(
                table, spark.createDataFrame(batch, schema)
            ).collect()
            == expected
        )


@pytest.mark.parametrize("files", [1, 2, 30])
def test_rerun_ingests_new_files_regardless_of_initial_file_count(
    spark, tmp_path, files
):
    harness = StreamingJobHarness(
        TeamHeadcount, Sources(spark, str(tmp_path)), tmp_path
    )
    roster = [make_ae(f"e{n}") for n in range(files + 1)]
    pq.write_table(
        build_arrow_table("ae_roster", roster), tmp_path / "ae_roster.parquet"
    )
    for roster_rows, headcount in ((roster[1:], files), (roster[:1], files + 1)):
        for row in roster_rows:
            lead = make_event("Web Lead", user_id=row["user_id"])
            harness.drop("ae_events", build_arrow_table("ae_events", [lead]))
        assert harness.job().catch_up(batch_bytes=50_000).first().headcount == headcount
    job_subdirs = {path.name for path in (tmp_path / "job").iterdir()}
    assert job_subdirs == {"checkpoint", "counts", "takers"}


def test_reads_feed_from_catalog_table(spark, tables):
    snapshots_df = Sources(spark, tables(phone_snapshots=[make_snapshot(4)])).raw(
        "phone_snapshots"
    )
    spark.sql("CREATE DATABASE feeds")
    snapshots_df.write.saveAsTable("feeds.phone_snapshots")
    assert (
        PhoneTotals(Sources(spark, "catalog:feeds")).catch_up().first().outbounds == 4
    )


def test_live_scorecard_updates_teammates_without_full_rewrite(
    spark, tables, tmp_path, traffic
):
    roster = [make_ae(f"e{n}", team_desc=f"Team {n // 2}") for n in range(200)]
    harness = StreamingJobHarness(
        LiveScorecard, Sources(spark, tables(ae_roster=roster)), tmp_path
    )
    harness.drop(
        "phone_snapshots", build_arrow_table("phone_snapshots", [make_snapshot(4)])
    )
    harness.after(make_event("Pitch", employee_code="e7"))
    traffic.clear()
    rows = harness.after(make_event("Web Lead"))
    assert traffic["written"] < len(roster) / 4
    assert_same_rows(
        [
            (r.employee_code, r.net_web_leads, r.pitches, r.outbounds, r.headcount)
            for r in rows
        ],
        [
            (f"e{n}", int(n == 1), int(n == 7), 4 * (n == 1), int(n < 2))
            for n in range(200)
        ],
    )


def test_live_scorecard_finds_changed_rows_once_and_only_for_relevant_events(
    spark, tables, tmp_path, monkeypatch, capsys
):
    harness = StreamingJobHarness(
        LiveScorecard, Sources(spark, tables(ae_roster=[make_ae()])), tmp_path
    )
    harness.drop("phone_snapshots", build_arrow_table("phone_snapshots", []))
    harness.after(make_event("Pitch"))
    original_save = Scratch.save

    def explain_and_save(scratch, df):
        df.explain("formatted")
        return original_save(scratch, df)

    monkeypatch.setattr(Scratch, "save", explain_and_save)
    assert [
        row.pitches for row in harness.after(make_event("Pitch", "2023-12-01"))
    ] == [1]
    assert "ae_roster" not in capsys.readouterr().out

    assert [row.pitches for row in harness.after(make_event("Pitch"))] == [2]
    plans = capsys.readouterr().out
    assert len(re.findall(r"Location: .*/ae_roster\.parquet", plans)) == 3
    assert len(re.findall(r"\) Scan ExistingRDD", plans)) == 1


def test_live_scorecard_updates_with_duplicate_and_null_join_keys(
    spark, tables, tmp_path
):
    roster = [
        *[make_ae(code, team_desc=None) for code in ("e1", "e2", "e2")],
        make_ae("e3", team_desc="Team 3", agent_name=None, phone_extension="xe4"),
        make_ae("e4", team_desc="Team 4", agent_name=None),
        make_ae("e5", team_desc="Team 5", user_id=None, phone_extension=None),
        make_ae(None, team_desc="Team 5", user_id="desk"),
    ]
    events = [
        make_event("Web Lead", user_id=user, employee_code=None)
        for user in ("ue1", "desk", None)
    ]
    snapshots = [
        make_snapshot(4, agent_reporting=extension)
        for extension in ("xe4", "xe4", None)
    ]
    data_dir = tables(ae_roster=roster, ae_events=events, phone_snapshots=snapshots)
    harness = StreamingJobHarness(LiveScorecard, Sources(spark, data_dir), tmp_path)
    harness.drop("phone_snapshots", build_arrow_table("phone_snapshots", []))
    harness.after()
    harness.drop("phone_snapshots", build_arrow_table("phone_snapshots", snapshots))
    harness.drop("ae_events", build_arrow_table("ae_events", events))
    assert_matches_statement(harness.run(), "stream_scorecard", data_dir)


@pytest.mark.parametrize(
    "job_class", [EventIntake, WorkSessions, UnworkedLeads, OpenLoans]
)
def test_late_row_is_processed_incrementally(
    spark, tables, tmp_path, traffic, job_class
):
    history = [
        (n, f"e{n % 150}", f"2023-{1 + n // 150:02}-10 09:00") for n in range(1800)
    ]
    loans = [
        make_loan(
            loan_num=f"{n * 100:07}",
            ae_emp_id=code,
            application_dtm=ts,
            in_process_date=ts,
        )
        for n, code, ts in history
    ]
    harness = StreamingJobHarness(
        job_class, Sources(spark, tables(loans=loans)), tmp_path
    )
    if job_class is OpenLoans:
        late_row = update(1, "2024-01-26", "delete", loan_num="0000100")
        harness.job().prepare()
    else:
        late_row = make_event("Pitch", "2023-01-10 09:30", lead_id=100)
        leads = [
            make_event("Web Lead", ts, employee_code=c, lead_id=n * 100)
            for n, c, ts in history
        ]
        harness.after(*leads)
    rows_before = harness.job().result().collect()
    traffic.clear()
    harness.drop(job_class.feeds[0], build_arrow_table(job_class.feeds[0], [late_row]))
    harness.job().start(
        read_feed(Sources(spark, str(tmp_path)), job_class.feeds[0])
    ).awaitTermination()
    assert traffic["read"] < len(history) / 3 and traffic["written"] < len(history) / 10
    assert set(harness.job().result().collect()) != set(rows_before)


def test_live_scorecard_lists_aes_when_feeds_are_empty(spark, tables):
    scorecard_df = run_stream_scorecard(spark, tables(ae_roster=[make_ae()]))
    assert scorecard_df.select("employee_code", "aos", "outbounds").collect() == [
        ("e1", 0, 0)
    ]
