"""Tests that evaluate models and sketches on held-out data or against exact results."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from floorboard.catalog import jobs
from floorboard.functions.loans import END_DATE_COLUMNS, LOSS_COLUMNS, STAGE_COLUMNS
from floorboard.plans.activity.lead_reach import (
    estimate_distinct_leads,
    run_approx_distinct_leads,
    get_sketch_table,
)
from floorboard.plans.models.fund_forecast import FORECAST_DATE, month_end_fund_forecast
from floorboard.plans.models.loan_outcomes import (
    funding_examples,
    opt_out_examples,
    run_funding_propensity,
    run_opt_out_risk,
    score,
    train,
)
from floorboard.plans.models.order_forecast import (
    FIRST_FORECAST_WEEK,
    weekly_ao_forecast,
)
from floorboard.plans.models.segments import FEATURE_COLUMNS, run_ae_work_segments
from floorboard.sources.tables import Sources
from floorboard.statements import load_statement
from tests.comparing import assert_matches_statement, assert_same_rows, connect
from tests.rows import make_ae, make_event, make_loan, make_snapshot


@pytest.mark.parametrize(
    ("name", "estimate", "facts"),
    [
        ("ae_work_segments", "segment", "work_profiles"),
        ("funding_propensity", "fund_chance", "funding_outcomes"),
        ("month_end_fund_forecast", "funded_forecast", "forecast_month_fundings"),
        ("opt_out_risk", "risk", "opt_out_outcomes"),
        ("weekly_ao_forecast", "forecast_aos", "forecast_week_orders"),
    ],
)
def test_exact_columns_match_sql_and_estimates_are_valid(
    spark, awkward_dir, name, estimate, facts
):
    result_df = jobs()[name](spark, awkward_dir)
    assert assert_matches_statement(result_df.drop(estimate), facts, awkward_dir) > 0
    assert all(0 <= row[estimate] < np.inf for row in result_df.collect())


@pytest.mark.parametrize("job", [run_funding_propensity, run_opt_out_risk])
def test_classifiers_meet_auc_threshold_on_held_out_loans(spark, sample_dir, job):
    scored_df = job(spark, sample_dir("sf0.1")).toDF(
        "loan_num", "label", "rawPrediction"
    )
    assert BinaryClassificationEvaluator().evaluate(scored_df.dropna()) >= 0.66


@pytest.mark.parametrize("examples", [funding_examples, opt_out_examples])
def test_scores_are_probabilities_without_label_leakage(
    spark, awkward_dir, tmp_path, examples
):
    loans_df = Sources(spark, awkward_dir).loans
    model_dir = str(tmp_path / "model")
    train(examples(loans_df), model_dir)

    def predict_probabilities(df):
        return dict(score(examples(df), model_dir, "chance").drop("outcome").collect())

    scores = predict_probabilities(loans_df)
    assert scores and all(0 <= probability <= 1 for probability in scores.values())
    null_end_dates = {
        column: F.lit(None).cast("timestamp_ntz") for column in END_DATE_COLUMNS
    }
    assert predict_probabilities(loans_df.withColumns(null_end_dates)) == scores


def test_scores_only_eligible_loans_with_expected_labels(spark, tables):
    def make_approved_loan(loan_num, on="2023-11-01", **overrides):
        stage_dates = dict.fromkeys(
            ["application_dtm", "pre_in_process_dtm", "approved_date"], on
        )
        return make_loan(loan_num=loan_num, **stage_dates, **overrides)

    data_dir = tables(
        loans=[
            make_approved_loan(
                "early", on="2023-10-31 23:59", funded_date="2023-12-01"
            ),
            make_approved_loan("twice"),
            make_loan(loan_num="TWICE "),
            make_approved_loan("open"),
            make_approved_loan("denied", denied_date="2023-11-05"),
            make_approved_loan(
                "rescinded", funded_date="2023-11-05", rescinded_dtm="2023-11-06"
            ),
            make_approved_loan(
                "purchase", uw_program_nm="Purchase", funded_date="2023-11-05"
            ),
        ]
    )
    funding_df = run_funding_propensity(spark, data_dir).drop("fund_chance")
    assert dict(funding_df.collect()) == {
        "open": None,
        "denied": 0,
        "rescinded": 1,
        "purchase": 1,
    }
    opt_out_df = run_opt_out_risk(spark, data_dir).drop("risk")
    assert dict(opt_out_df.collect()) == {"open": None, "denied": None, "rescinded": 1}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_fund_forecast_outperforms_linear_baseline(spark, sample_dir, scale):
    forecast_df = month_end_fund_forecast(
        Sources(spark, sample_dir(scale)).loans, FORECAST_DATE
    )
    forecast_mae, baseline_mae = forecast_df.selectExpr(
        "avg(abs(funded_forecast - funded_actual))",
        "avg(abs(funded_so_far / 0.45D - funded_actual))",
    ).first()
    assert forecast_mae <= 0.85 * baseline_mae


def test_fund_forecast_ignores_future_data(spark, awkward_dir):
    loans_df = Sources(spark, awkward_dir).loans
    masked_dates = {
        name: F.when(F.col(name) < FORECAST_DATE, F.col(name))
        for name in (*STAGE_COLUMNS, *LOSS_COLUMNS)
    }
    full_rows, past_only_rows = (
        month_end_fund_forecast(df, FORECAST_DATE).drop("funded_actual").collect()
        for df in (loans_df, loans_df.withColumns(masked_dates))
    )
    assert_same_rows(full_rows, past_only_rows)
    assert all(row.funded_forecast >= row.funded_so_far for row in full_rows)


def test_fund_forecast_counts_month_to_date_and_actual_fundings(spark, tables):
    funded_dates = [
        "2023-11-30",
        "2023-12-01",
        "2023-12-15",
        "2023-12-31 23:00",
        "2024-01-01",
    ]
    loans = [
        make_loan(application_dtm="2023-11-01", funded_date=day) for day in funded_dates
    ]
    loans.append(make_loan(application_dtm="2023-12-15", funded_date="2023-12-20"))
    forecast_df = month_end_fund_forecast(
        Sources(spark, tables(loans=loans)).loans, FORECAST_DATE
    )
    assert forecast_df.drop("funded_forecast").collect() == [("e1", 1, 3)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_order_forecast_outperforms_last_week_baseline(spark, sample_dir, scale):
    forecast_df = weekly_ao_forecast(
        Sources(spark, sample_dir(scale)).events, FIRST_FORECAST_WEEK, 3
    )
    forecast_mae, baseline_mae = forecast_df.selectExpr(
        "avg(abs(forecast_aos - actual_aos))", "avg(abs(baseline_aos - actual_aos))"
    ).first()
    assert forecast_mae <= 0.9 * baseline_mae


def test_order_forecast_ignores_future_data(spark, tables):
    past_events = [
        make_event("Appraisal Order", day)
        for day in ("2023-12-24", "2023-12-25", "2023-12-31")
    ]
    new_hire_event = make_event("Pitch", "2024-01-01", employee_code="e2")
    future_events = [make_event("Appraisal Order", "2024-01-14"), new_hire_event]
    full_df, past_only_df = (
        weekly_ao_forecast(
            Sources(spark, tables(ae_events=events)).events, FIRST_FORECAST_WEEK, 3
        )
        for events in (past_events + future_events, past_events)
    )
    assert_same_rows(
        full_df.drop("actual_aos").collect(), past_only_df.drop("actual_aos").collect()
    )
    assert_same_rows(
        full_df.drop("forecast_aos").collect(),
        [
            ("e1", date(2024, 1, day), orders, 2)
            for day, orders in ((1, 0), (8, 1), (15, 0))
        ],
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_ordered_by_call_volume(spark, sample_dir, scale):
    segments_df = run_ae_work_segments(spark, sample_dir(scale))
    assert_matches_statement(
        segments_df.drop("segment"), "work_profiles", sample_dir(scale)
    )
    rows = np.array(segments_df.select("segment", *FEATURE_COLUMNS).collect())
    labels = rows[:, 0].astype(int)
    features = rows[:, 1:]
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled_features[labels == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.6 * (
        scaled_features**2
    ).sum()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_identical_aes_share_one_segment(spark, tables):
    data_dir = tables(
        ae_roster=[make_ae(code, phone_extension="xe1") for code in ("e1", "e2")],
        ae_events=[make_event("Web Lead", employee_code=code) for code in ("e1", "e2")],
        phone_snapshots=[make_snapshot(None)],
        talk_time=[{"reporting": "xe1", "total_talk_sec": 7}],
    )
    assert run_ae_work_segments(spark, data_dir).select("segment").collect() == [
        (0,),
        (0,),
    ]


def test_lead_sketches_match_exact_counts_within_tolerance(spark, sample_dir, tmp_path):
    data_dir = sample_dir("sf0.1")
    with connect(data_dir) as conn:
        exact_counts = conn.sql(load_statement("exact_distinct_leads")).fetchall()
    expected = {
        row[:2]: pytest.approx(row[2:], rel=0.04, abs=1) for row in exact_counts
    }
    estimates = run_approx_distinct_leads(
        spark, data_dir, work_dir=str(tmp_path)
    ).collect()
    assert {row[:2]: row[2:] for row in estimates} == expected

    start, end = date(2023, 12, 1), date(2023, 12, 28)
    range_estimates = dict(
        estimate_distinct_leads(
            get_sketch_table(spark, str(tmp_path)).read(), start, end
        ).collect()
    )
    assert range_estimates["web"] == pytest.approx(
        expected["web", end].expected[1], rel=0.04
    )
