"""A mid-month forecast of each AE's refi fundings.

The report extrapolates the month-to-date run rate. Since loans that will fund soon are already open,
this forecast sums their funding probabilities instead. A loan's probability is the historical share
of loans with the same stage and wait time that funded within the same horizon.
"""

import calendar
import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorboard.functions.clock import days_between
from floorboard.functions.loans import STAGE_COLUMNS, earliest_end_date, is_refi
from floorboard.operators.day_ranges import expand_to_dates
from floorboard.sources.tables import Sources

FORECAST_DATE = date(2023, 12, 15)

TRAINING_WEEKS = 8
WAIT_BAND_DAYS = 4
NUM_WAIT_BANDS = 15
PRIOR_LOANS = 2

_OPEN_STAGE_COLUMNS = STAGE_COLUMNS[:-1]
_LOAN_STATE_KEYS = ["step", "wait_band"]


def _with_loan_stage(loans: DataFrame) -> DataFrame:
    """Add the furthest ``step`` before ``as_of`` (null unless open then) and its ``wait_band``."""
    reached_stages = [
        F.expr(
            f"if({stage} < as_of, struct('{stage}' AS step, {stage} AS since), NULL)"
        )
        for stage in reversed(_OPEN_STAGE_COLUMNS)
    ]
    has_ended = (earliest_end_date() < F.col("as_of")).eqNullSafe(True)
    wait_band = F.floor(days_between("furthest.since", "as_of") / WAIT_BAND_DAYS)
    return (
        loans.filter("application_dtm < as_of")
        .withColumn("furthest", F.when(~has_ended, F.coalesce(*reached_stages)))
        .select(
            "*",
            "furthest.step",
            F.least(wait_band, F.lit(NUM_WAIT_BANDS)).alias("wait_band"),
        )
    )


def estimate_funding_probabilities(
    loans: DataFrame, forecast_date: date, days_left: int, learning_weeks: int
) -> DataFrame:
    """Estimate the probability of funding within ``days_left`` days, per stage and wait band.

    Open loans are sampled on the same weekday of earlier weeks, far enough back that outcomes are
    known by the forecast date. Sparse bands are smoothed towards their stage's overall rate.
    """
    min_lag_weeks = math.ceil(days_left / 7)
    as_of_dates = [
        forecast_date - timedelta(weeks=min_lag_weeks + n)
        for n in range(learning_weeks)
    ]
    stage_window = Window.partitionBy("step")
    stage_rate = F.sum("funded").over(stage_window) / F.sum("loans").over(stage_window)
    return (
        _with_loan_stage(expand_to_dates(loans, as_of_dates, "as_of"))
        .filter("step IS NOT NULL")
        .groupBy(*_LOAN_STATE_KEYS)
        .agg(
            F.expr("count(*) AS loans"),
            F.expr(f"count_if(funded_date < date_add(as_of, {days_left})) AS funded"),
        )
        .withColumn("step_share", stage_rate)
        .selectExpr(
            *_LOAN_STATE_KEYS,
            f"(funded + {PRIOR_LOANS} * step_share) / (loans + {PRIOR_LOANS}) AS chance",
        )
    )


def month_end_fund_forecast(
    loans: DataFrame, forecast_date: date, learning_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Return each AE's month-to-date fundings with the forecast and actual month-end totals."""
    days_in_month = calendar.monthrange(forecast_date.year, forecast_date.month)[1]
    refi_loans = loans.filter(is_refi()).filter("employee_code IS NOT NULL")
    days_left = days_in_month - forecast_date.day + 1
    # Safe to broadcast: at most one row per stage and wait band, regardless of loan count.
    probabilities = F.broadcast(
        estimate_funding_probabilities(
            refi_loans, forecast_date, days_left, learning_weeks
        )
    )
    in_month = "trunc(to_date(funded_date), 'month') = trunc(as_of, 'month')"
    return (
        _with_loan_stage(refi_loans.withColumn("as_of", F.lit(forecast_date)))
        .join(probabilities, _LOAN_STATE_KEYS, "left")
        .groupBy("employee_code")
        .agg(
            F.expr(f"count_if({in_month} AND funded_date < as_of) AS funded_so_far"),
            F.expr(f"count_if({in_month}) AS funded_actual"),
            F.expr("zeroifnull(sum(chance)) AS to_come"),
        )
        .withColumn("funded_forecast", F.expr("funded_so_far + to_come"))
        .drop("to_come")
    )


def run_month_end_fund_forecast(
    spark: SparkSession,
    data_dir: str,
    forecast_date: date = FORECAST_DATE,
    learning_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Forecast each AE's month-end refi fundings from their open loans.

    Probabilities are estimated from loans open in the last ``learning_weeks`` weeks with known
    outcomes. More weeks give more stable estimates, while fewer adapt faster to market changes.
    """
    return month_end_fund_forecast(
        Sources(spark, data_dir).loans, forecast_date, learning_weeks
    )
