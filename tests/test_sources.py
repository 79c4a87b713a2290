"""Tests for source discovery, schema checks, row validation and running jobs from the CLI."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from floorboard.catalog import jobs
from floorboard.cli import build_parser, main
from floorboard.plans.quality.validation import ValidatedSources
from floorboard.sources.scratch import (
    Scratch,
    new_work_dir,
    materialize,
    scratch_scope,
    get_shared_dir,
)
from floorboard.sources.tables import SchemaError, Sources
from tests.comparing import assert_matches_statement, assert_same_rows
from tests.rows import make_ae, make_event, move, make_snapshot, target, update
from tests.tables import build_arrow_table


@pytest.fixture
def misshapen_dir(tables):
    data_dir = tables()
    talk_time = pa.table(
        {"reporting": [41], "total_talk_sec": pa.array([1], pa.int32())}
    )
    pq.write_table(talk_time, f"{data_dir}/talk_time.parquet")
    return data_dir


def test_validation_preserves_raw_values(spark, tables, tmp_path):
    roster = [
        make_ae("E1 ", active_cd="y "),
        make_ae("  "),
        make_ae("E3", active_cd="Maybe"),
    ]
    validated = ValidatedSources(spark, str(tmp_path))
    validated.load(Sources(spark, tables(ae_roster=roster)))
    assert validated.accepted("ae_roster").select("employee_code").collect() == [
        ("E1 ",)
    ]
    assert_same_rows(
        validated.quarantined("ae_roster").select("employee_code", "verdict").collect(),
        [("  ", "missing_key"), ("E3", "bad_value")],
    )


def test_validation_partitions_rows_without_sorting(
    spark, tables, tmp_path, monkeypatch
):
    spark.sql(
        "CREATE TABLE by_verdict (id long) USING parquet PARTITIONED BY (verdict long)"
    )
    equivalent_write_sql = (
        "EXPLAIN INSERT INTO by_verdict SELECT id, id % 4 FROM range(9)"
    )
    plans = []
    original_write = DataFrameWriter.parquet
    original_conf = spark.conf.getAll

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(spark.sql(equivalent_write_sql).first()[0])
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    ValidatedSources(spark, str(tmp_path)).load(
        Sources(spark, tables(ae_roster=[make_ae(), make_ae("")]))
    )
    assert ["WriteFiles" in plan and "Sort " not in plan for plan in plans] == [
        True
    ] * 6
    assert spark.conf.getAll == original_conf


def test_schema_mismatch_is_reported_before_any_write(spark, misshapen_dir, tmp_path):
    message = "talk_time.reporting is bigint but must be string; talk_time.talk_date is missing"
    with pytest.raises(SchemaError, match=message):
        ValidatedSources(spark, str(tmp_path)).load(Sources(spark, misshapen_dir))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "column, kind, problem",
    [
        *[
            (name, None, "missing")
            for name in ("agent_reporting", "midnight_start_date")
        ],
        *[(name, None, "missing") for name in ("outbound_count", "captured_at")],
        ("outbound_count", pa.int64(), "bigint but must be int"),
    ],
)
def test_schema_error_identifies_single_invalid_file(
    spark, tmp_path, column, kind, problem
):
    table_dir = tmp_path / "with space" / "phone_snapshots.parquet"
    table_dir.mkdir(parents=True)
    valid = build_arrow_table("phone_snapshots", [make_snapshot(1), {}])
    sources = Sources(spark, table_dir.parent)
    for file_index in range(5):
        pq.write_table(valid, table_dir / f"{file_index}.parquet")
    sources.check("phone_snapshots")

    invalid = valid.drop_columns(column)
    invalid = (
        invalid.append_column(column, valid[column].cast(kind)) if kind else invalid
    )
    pq.write_table(invalid, table_dir / "3.parquet")
    with pytest.raises(SchemaError, match=f"{column} is {problem} in .*/3.parquet"):
        sources.check("phone_snapshots")


def test_reads_sources_from_catalog(spark, awkward_dir):
    Sources(spark, awkward_dir).raw("loans").createOrReplaceGlobalTempView("loans")
    assert Sources(spark, "catalog:global_temp").present() == ["loans"]
    result_df = jobs()["opt_outs"](spark, "catalog:global_temp")
    assert_matches_statement(result_df, "opt_outs", awkward_dir)


def test_scratch_retains_only_latest_state_in_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(new_work_dir(spark, "job")).parent == checkpoint_dir

    unrelated_df = Scratch("doubling").save(spark.range(1))
    scratch = Scratch("doubling")
    doubled_df = scratch.save(scratch.save(spark.range(3)).selectExpr("id * 2 AS id"))
    assert (sorted(doubled_df.collect()), unrelated_df.count()) == (
        [(0,), (2,), (4,)],
        1,
    )
    assert len(list(checkpoint_dir.glob("doubling-*"))) == 2


def test_scratch_scope_cleans_up_only_its_own_tables_on_failure(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_scratch = Scratch("outliving")
    with pytest.raises(ZeroDivisionError), scratch_scope():
        result_df = outer_scratch.save(materialize(spark.range(3), "scoped"))
        assert len(list(checkpoint_dir.glob("scoped-*"))) == 1
        raise ZeroDivisionError
    assert not list(checkpoint_dir.glob("scoped-*"))
    assert result_df.count() == 3


def test_checkpoint_dir_is_required_except_in_local_mode():
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
    session.sparkContext.master = "local[2]"
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_cli_exposes_every_job():
    assert set(jobs()) <= set(build_parser().format_help().split())


def test_cli_requires_report_date(capsys):
    with pytest.raises(SystemExit):
        main(["morning_run", "tables"])
    assert "required: --report-date" in capsys.readouterr().err
    date_before_parse = date.today()
    args = build_parser().parse_args(
        ["morning_run", "tables", "--report-date", "today"]
    )
    assert date_before_parse <= args.report_date <= date.today()


@pytest.mark.parametrize(
    "job, feed, row",
    [
        (
            "loan_merge",
            "loan_updates",
            lambda n: update(n, "2024-01-26", loan_num=f"0{n}"),
        ),
        (
            "roster_history",
            "roster_moves",
            lambda n: move(n, f"2024-01-0{n}", f"Division {n}"),
        ),
        (
            "phone_day_upsert",
            "phone_snapshots",
            lambda n: make_snapshot(1, f"2024-01-0{n}"),
        ),
        (
            "activity_incremental_refresh",
            "ae_events",
            lambda n: make_event("Pitch", f"2024-01-0{n}"),
        ),
    ],
)
def test_cli_new_only_applies_rows_incrementally(
    spark, tables, tmp_path, job, feed, row
):
    for run_number, row_ids in enumerate([[2], [1, 2, 3]], 1):
        options = [
            "--new-only",
            f"--work-dir={tmp_path}/kept",
            f"--output={tmp_path}/{run_number}",
        ]
        assert main([job, tables(**{feed: list(map(row, row_ids))}), *options]) == 0
        assert spark.read.parquet(f"{tmp_path}/{run_number}").count() == run_number


@pytest.mark.usefixtures("spark")
def test_cli_accepts_options_and_writes_output(tables, tmp_path):
    data_dir = tables(division_targets=[target("Goal", 10)])
    output_dir = tmp_path / "out"
    options = [
        "--report-date",
        "2024-01-22",
        "--output",
        str(output_dir),
        "--format",
        "csv",
    ]
    assert main(["prorated_targets", data_dir, *options]) == 0
    [csv_file] = output_dir.glob("*.csv")
    assert csv_file.read_text().splitlines() == [
        "division,expectation,fund_target,ao_month_target,ao_week_target",
        "refi plus east,goal,6.80,6.80,10.000000",
    ]


@pytest.mark.usefixtures("spark")
def test_cli_rejects_invalid_or_missing_sources(misshapen_dir, tmp_path, capsys):
    assert main(["scorecard", misshapen_dir, "--report-date=today"]) == 1
    assert "talk_time.talk_date is missing" in capsys.readouterr().err
    assert main(["scorecard", str(tmp_path), "--report-date=today"]) == 1
    assert "No source tables" in capsys.readouterr().err
