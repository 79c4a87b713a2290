"""Tests that every job expressible in SQL returns the same rows as its reference statement."""

import pytest

from floorboard.catalog import jobs
from floorboard.statements import has_statement
from tests.comparing import assert_matches_statement

ESTIMATION_JOBS = {
    "ae_work_segments",
    "approx_distinct_leads",
    "funding_propensity",
    "month_end_fund_forecast",
    "opt_out_risk",
    "weekly_ao_forecast",
}


def test_only_estimation_jobs_lack_reference_sql():
    assert {name for name in jobs() if not has_statement(name)} == ESTIMATION_JOBS


@pytest.mark.parametrize(
    "name", [name for name in jobs() if name not in ESTIMATION_JOBS]
)
def test_job_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert (
        assert_matches_statement(jobs()[name](spark, awkward_dir), name, awkward_dir)
        > 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "lead_funnel",
        "lead_response_time",
        "lead_stage_outlook",
        "outbound_counter_resets",
        "peak_concurrent_calls",
        "transfer_flows",
    ],
)
def test_job_matches_sql_when_skewed_groups_are_split(
    spark, awkward_dir, low_crowding_bar, name
):
    assert_matches_statement(jobs()[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_scorecard_matches_sql_on_sample_data(spark, sample_dir, scale):
    data_dir = sample_dir(scale)
    assert (
        assert_matches_statement(
            jobs()["scorecard"](spark, data_dir), "scorecard", data_dir
        )
        > 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "ae_identity_clusters",
        "loan_merge",
        "product_mix_cube",
        "transfer_rank",
        *sorted(ESTIMATION_JOBS),
    ],
)
def test_job_returns_no_rows_for_empty_input(spark, tables, name):
    assert jobs()[name](spark, tables()).collect() == []
