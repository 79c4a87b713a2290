"""Tests for report publishing, backfills and staged runs, including interruptions and reruns."""

from datetime import date

import pytest

from floorboard.defaults import EXCLUDED_CODES, REPORT_DATE
from floorboard.plans.people.adjustments import PayTiers, run_pay_tier_adjustments
from floorboard.plans.report.audit_trail import (
    run_figure_audit_trail,
    get_audit_trail_table,
)
from floorboard.plans.report.export import EXPORT_HEADERS, run_scorecard_export
from floorboard.plans.report.history import backfill, build_historical_reports
from floorboard.plans.report.morning import MorningRun
from floorboard.plans.report.publish import publish, get_report_table
from floorboard.plans.report.scorecard import run_scorecard
from floorboard.plans.report.staged import StagedRun
from floorboard.sources.tables import Sources
from floorboard.statements import load_statement
from tests.comparing import assert_matches_statement, assert_same_rows, connect
from tests.conftest import Stopped
from tests.rows import make_ae, make_event, make_loan, move, make_snapshot, talk, update
from tests.stepwise_report import build_stepwise_report

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (22, 23, 24))


def test_publish_atomically_overwrites_only_its_date_partition(
    spark, tables, tmp_path, stop_at_commit
):
    table = get_report_table(spark, str(tmp_path))
    initial_sources, updated_sources = (
        Sources(spark, tables(ae_roster=[make_ae(code)])) for code in ("e1", "e2")
    )

    def read_published_rows():
        return sorted(table.read().select("report_date", "employee_code").collect())

    publish(initial_sources, table, MONDAY, [])
    publish(initial_sources, table, TUESDAY, [])
    stop_at_commit()
    with pytest.raises(Stopped):
        publish(updated_sources, table, TUESDAY, [])
    assert read_published_rows() == [(MONDAY, "e1"), (TUESDAY, "e1")]
    publish(updated_sources, table, TUESDAY, [])
    assert read_published_rows() == [(MONDAY, "e1"), (TUESDAY, "e2")]


def test_backfill_adds_only_missing_dates_and_respects_arrival_time(
    spark, tables, tmp_path
):
    pitches = [
        make_event("Pitch", "2024-01-22 09:00", loaded_at=f"2024-01-{day}")
        for day in (22, 24)
    ]
    sources = Sources(spark, tables(ae_roster=[make_ae()], ae_events=pitches))
    table = get_report_table(spark, str(tmp_path))
    assert backfill(sources, table, WEDNESDAY, WEDNESDAY) == [WEDNESDAY]
    existing_files = table.read().inputFiles()

    assert backfill(sources, table, MONDAY, REPORT_DATE) == [
        MONDAY,
        TUESDAY,
        REPORT_DATE,
    ]
    assert backfill(sources, table, MONDAY, REPORT_DATE) == []
    assert table.read([str(WEDNESDAY)]).inputFiles() == existing_files
    assert_same_rows(
        table.read().select("report_date", "pitches").collect(),
        [(MONDAY, 0), (TUESDAY, 1), (WEDNESDAY, 1), (REPORT_DATE, 2)],
    )


@pytest.mark.parametrize("days", [[TUESDAY], [date(2023, 12, 26), date(2024, 1, 2)]])
def test_reports_for_date_subset_match_full_history(spark, awkward_dir, days):
    with connect(awkward_dir) as conn:
        history = conn.sql(load_statement("scorecard_history")).fetchall()
    subset_df = build_historical_reports(
        Sources(spark, awkward_dir), days, EXCLUDED_CODES
    )
    assert_same_rows(subset_df.collect(), [row for row in history if row[0] in days])


def test_backfill_handles_shared_duplicate_and_null_keys(spark, tables, tmp_path):
    in_process_dates = {
        "application_dtm": "2024-01-02",
        "in_process_date": "2024-01-03",
    }
    data_dir = tables(
        ae_roster=[
            *[make_ae(code, agent_name="Namesake") for code in ("e1", "e2", "e2")],
            make_ae("e2", fst_nm="Eva", phone_extension="xe1"),
            make_ae("e3", agent_name=None, phone_extension=None),
            make_ae(None, agent_name=None, team_desc=None),
        ],
        phone_snapshots=[
            make_snapshot(-2, "2024-01-16 10:00"),
            make_snapshot(5, "2024-01-16 11:00", captured_at="2024-01-19"),
            *[
                make_snapshot(3, agent_reporting=extension)
                for extension in ("xe2", "xe2", None)
            ],
        ],
        talk_time=[talk(3600, "2024-01-16"), talk(7200, "2024-01-17")],
        ae_events=[
            make_event("Web Lead", "2024-01-17 09:00", loaded_at="2024-01-20"),
            *[
                make_event("Web Lead", ts)
                for ts in ("2024-01-18", "2024-01-22", "2024-01-23")
            ],
            make_event("Web Lead", user_id=None, employee_code=None),
            make_event("Voicemail", employee_code="e3"),
        ],
        loans=[
            *[
                make_loan(**in_process_dates, funded_date=day)
                for day in ("2024-01-17", "2024-01-17")
            ],
            make_loan(application_dtm="2024-01-02", in_process_date="2024-01-17"),
            make_loan(
                ae_emp_id="e2", in_process_date="2024-01-18", denied_date="2024-01-21"
            ),
        ],
    )
    table = get_report_table(spark, str(tmp_path))
    backfilled_dates = backfill(
        Sources(spark, data_dir), table, date(2024, 1, 15), REPORT_DATE
    )
    with connect(data_dir) as conn:
        history = conn.sql(load_statement("scorecard_history")).fetchall()
    assert_same_rows(
        table.read().collect(), [row for row in history if row[0] in backfilled_dates]
    )


def test_staged_run_resumes_and_cleans_up_only_its_own_stages(
    spark, awkward_dir, tmp_path, stop_at_commit
):
    def make_run(report_date=REPORT_DATE):
        return StagedRun(spark, awkward_dir, str(tmp_path), report_date)

    assert make_run(MONDAY).save_stages(stop_after="month_counts") == ["month_counts"]
    assert make_run().save_stages(stop_after="month_counts") == ["month_counts"]
    stop_at_commit(2)
    with pytest.raises(Stopped):
        make_run().save_stages()

    resumed_run = make_run()
    assert resumed_run.save_stages()[0] == "pullthrough_refi"
    for stage in ("pullthrough_refi", "phone_totals", "ao_week_scores"):
        assert_matches_statement(resumed_run.stage(stage), stage, awkward_dir)
    resumed_run.finish()
    assert_matches_statement(
        resumed_run.scorecard.read().drop("report_date"), "scorecard", awkward_dir
    )
    assert [path.name[:17] for path in tmp_path.glob("stages-*")] == [
        f"stages-{MONDAY}"
    ]


def test_staged_run_rejects_unknown_stage(spark, tables, tmp_path):
    with pytest.raises(ValueError, match="Unknown stage 'phones'"):
        StagedRun(spark, tables(), str(tmp_path)).save_stages(stop_after="phones")


def test_multi_file_export_preserves_row_order_and_headers(spark, tables, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", 3)
    teams = [None, *[f"{'team' if n % 2 else 'TEAM'} {n:02}" for n in range(35)]]
    roster = [make_ae(f"e{99 - n}", team_desc=team) for n, team in enumerate(teams)]
    exported_df = run_scorecard_export(
        session, tables(ae_roster=roster), export_dir=f"{tmp_path}/out"
    )
    assert len(exported_df.inputFiles()) >= 12
    assert exported_df.columns == list(EXPORT_HEADERS.values())
    assert [row["Team_Desc"] for row in exported_df.collect()] == teams


def test_morning_rerun_completes_only_its_own_provisional_report(
    spark, tables, tmp_path
):
    on_time_tables = {
        "ae_roster": [make_ae()],
        "ae_events": [make_event("Pitch", "2024-01-22")],
        "phone_snapshots": [make_snapshot(1, "2024-01-22")],
        "loans": [make_loan(application_dtm="2024-01-22")],
    }
    late_rows = [{"talk_date": "2024-01-22"}]
    morning_run = MorningRun(spark, str(tmp_path))
    for day, talk_time in ((WEDNESDAY, []), (TUESDAY, []), ("2024-01-23", late_rows)):
        morning_run.run(
            Sources(spark, tables(**on_time_tables, talk_time=talk_time)), day
        )
    expected = [(TUESDAY, "complete"), (WEDNESDAY, "provisional")]
    for stored_df in (
        morning_run.reports.read(),
        morning_run.log.read().filter("table_name = 'scorecard'"),
    ):
        assert_same_rows(stored_df.select("report_date", "status").collect(), expected)


def test_audit_trail_overwrites_only_its_date_partition(spark, tables, tmp_path):
    data_dir = tables(
        ae_roster=[make_ae()], ae_events=[make_event("Pitch", "2024-01-22")]
    )
    for day in (TUESDAY, WEDNESDAY, TUESDAY):
        run_figure_audit_trail(spark, data_dir, day, work_dir=str(tmp_path))
    stored_df = (
        get_audit_trail_table(spark, str(tmp_path))
        .read()
        .select("report_date", "amount")
    )
    assert_same_rows(stored_df.collect(), [(TUESDAY, 1), (WEDNESDAY, 1)])


def test_settled_tiers_are_unchanged_when_later_extract_includes_correction(
    spark, tables, tmp_path
):
    roster_moves = [move(1, "2023-12-01", "Refi Plus East")]
    funded_fields = {"funded_date": "2023-12-05"}
    correction = update(1, "2024-01-26", **funded_fields)
    for rows_by_table in (
        {"loan_updates": [correction]},
        {"loans": [make_loan(**funded_fields)]},
    ):
        data_dir = tables(roster_moves=roster_moves, **rows_by_table)
        adjustments_df = run_pay_tier_adjustments(
            spark, data_dir, work_dir=str(tmp_path)
        )
        assert adjustments_df.select("funded_before", "funded_after").collect() == [
            (0, 1)
        ]
    assert PayTiers(spark, str(tmp_path)).settled.read().select("funded").collect() == [
        (0,)
    ]


def test_scorecard_matches_stepwise_reference(spark, awkward_dir):
    expected_df = build_stepwise_report(Sources(spark, awkward_dir), REPORT_DATE)
    assert_same_rows(run_scorecard(spark, awkward_dir).collect(), expected_df.collect())
