"""Tests for physical plan properties that determine whether jobs scale on a large cluster."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from floorboard.catalog import jobs
from floorboard.defaults import REPORT_DATE
from floorboard.functions.clock import date_range
from floorboard.operators.joins import null_safe_join
from floorboard.plans.report.history import (
    FIRST_REPORT_DATE,
    backfill,
    build_historical_reports,
)
from floorboard.plans.report.pullthrough import prefilter_window_loans
from floorboard.sources.tables import Sources


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def no_small_tables(spark):
    """Return a session with automatic broadcast joins disabled to simulate cluster-scale tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def count_table_scans(table, plan):
    return len(re.findall(rf"Location: .*/{table}\.parquet", plan))


def test_scorecard_pushes_down_date_filters(spark, awkward_dir, plan_of):
    plan = plan_of(jobs()["scorecard"](spark, awkward_dir))
    for column in ("activity_date", "event_dtm", "midnight_start_date", "talk_date"):
        assert f"GreaterThanOrEqual({column},2024-01-22" in plan
    assert "IsNull(funded_date)" in plan
    assert "remark" not in plan
    assert (
        count_table_scans("ae_events", plan),
        count_table_scans("phone_snapshots", plan),
    ) == (2, 1)


def test_pullthrough_filters_loans_to_window_before_shuffle(spark, sample_dir, plan_of):
    sources = Sources(spark, sample_dir("sf0.01"))
    filtered_df = prefilter_window_loans(sources.loans, REPORT_DATE, REPORT_DATE)
    assert "GreaterThanOrEqual(pre_in_process_dtm,2023-11-26" in plan_of(filtered_df)
    assert count_table_scans("loans", plan_of(filtered_df)) == 2
    assert filtered_df.count() < sources.loans.count() / 5


def test_backfill_scan_count_matches_single_report(spark, awkward_dir, plan_of):
    dates = date_range(FIRST_REPORT_DATE, REPORT_DATE)
    backfill_plan = plan_of(
        build_historical_reports(Sources(spark, awkward_dir), dates, [])
    )
    single_report_plan = plan_of(jobs()["scorecard"](spark, awkward_dir))
    for table in ("loans", "ae_events", "phone_snapshots"):
        assert count_table_scans(table, backfill_plan) == count_table_scans(
            table, single_report_plan
        )


def test_backfill_does_not_shuffle_scores_or_per_date_loan_metrics(
    spark, awkward_dir, plan_of
):
    plans, original_conf = [], spark.conf.getAll
    table = Mock(partitions=list, replace=lambda df, _: plans.append(plan_of(df)))
    backfill(Sources(spark, awkward_dir), table, FIRST_REPORT_DATE, REPORT_DATE)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*report_date.*)", plans[0]
    )
    assert shuffle_inputs
    metric_pattern = r"_rung|_points|pitches|funded_mo|current_pipe|preip"
    assert [
        columns for columns in shuffle_inputs if re.search(metric_pattern, columns)
    ] == []
    assert spark.conf.getAll == original_conf


def test_backfill_shuffles_colocate_report_dates_per_ae(spark, awkward_dir, plan_of):
    plans = []
    table = Mock(partitions=list, replace=lambda df, _: plans.append(plan_of(df)))
    backfill(Sources(spark, awkward_dir), table, FIRST_REPORT_DATE, REPORT_DATE)
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*report_date.*)\nArguments: (.*)", plans[0]
    )
    phone_shuffle_keys = [
        keys for columns, keys in exchanges if re.search("extension|outbounds", columns)
    ]
    assert len(phone_shuffle_keys) == 3
    assert [keys for keys in phone_shuffle_keys if "report_date" in keys] == []
    assert [columns for columns, _ in exchanges if "roster_rows" in columns] == []


@pytest.mark.parametrize(
    "name",
    [
        "scorecard",
        "ae_leaderboard",
        "below_minimum_streaks",
        "carryover_loans",
        "lead_response_time",
        "month_end_tiers",
        "open_loans_daily",
        "peak_concurrent_calls",
        "transfer_flows",
    ],
)
def test_plan_avoids_non_scalable_operators(
    no_small_tables, awkward_dir, plan_of, name
):
    plan = plan_of(jobs()[name](no_small_tables, awkward_dir))
    assert not re.search("NestedLoop|Cartesian|SinglePartition|EvalPython", plan)
    broadcast_inputs = re.findall(r"\) BroadcastExchange\nInput \[\d+\]: \[(\w+)", plan)
    assert broadcast_inputs == (
        ["_word"] if name == "scorecard" else []
    ), "only the bounded bit filter"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_key_is_split_when_joined_to_its_own_aggregate(
    no_small_tables, plan_of, how
):
    no_small_tables.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    no_small_tables.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    no_small_tables.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    skewed_df = no_small_tables.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 9 < 7, 0, id) AS key"
    )
    totals_df = (
        skewed_df.filter("key % 2 = 0").groupBy("key").agg(F.count("*").alias("total"))
    )
    joined_df = (
        null_safe_join(skewed_df, totals_df, ["key"], how)
        .groupBy("key")
        .agg(F.sum("id"))
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)
