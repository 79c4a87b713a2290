"""Classifiers for loan funding propensity and customer opt-out risk.

Both are logistic regressions that train on loans before a cutoff date and score those on or after
it, so the outcomes returned with the scores are a true holdout.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.functions.clock import days_between, start_of_day
from floorboard.functions.loans import LOSS_COLUMNS, is_opt_out, is_refi
from floorboard.operators.joins import union_by_name
from floorboard.sources.scratch import new_work_dir, materialize
from floorboard.sources.tables import Sources

TRAINING_CUTOFF = date(2023, 11, 1)

# Imputation defaults for missing values, near the middle of each range.
TYPICAL_CREDIT_SCORE = 700
TYPICAL_AMOUNT = 250_000
TYPICAL_DAYS_UNTIL = {"pre_in_process_dtm": 1, "approved_date": 21}

_PROGRAM_HASH_BUCKETS = 256
_REGULARIZATION = 0.02


def _log_step_delay(stage: str) -> Column:
    """Return the log ratio of actual to typical days from application to the stage."""
    days = days_between("application_dtm", stage)
    return F.when(days >= 0, F.log((days + 1) / (TYPICAL_DAYS_UNTIL[stage] + 1)))


def _build_examples(loans: DataFrame, **columns: Column) -> DataFrame:
    """Return ``usable`` loans with raw features. Duplicated loans are dropped as ambiguous."""
    columns |= {
        name: F.col(name) for name in ("uw_program_nm", "loan_amount", "credit_score")
    }
    return (
        loans.filter("loan_num IS NOT NULL")
        .groupBy("loan_num")
        .agg(
            F.expr("count(*) AS copies"),
            *[F.max(col).alias(name) for name, col in columns.items()],
        )
        .filter("copies = 1 AND usable")
        .drop("copies", "usable")
    )


def funding_examples(loans: DataFrame) -> DataFrame:
    """Label loans that reached PreIP: 1 if funded, 0 if lost and null while open."""
    return _build_examples(
        loans,
        usable=F.expr("application_dtm IS NOT NULL AND pre_in_process_dtm IS NOT NULL"),
        outcome=F.when(F.isnotnull("funded_date"), 1).when(
            F.coalesce(*LOSS_COLUMNS).isNotNull(), 0
        ),
        dated=F.col("application_dtm"),
        wait=_log_step_delay("pre_in_process_dtm"),
    )


def opt_out_examples(loans: DataFrame) -> DataFrame:
    """Label approved refi loans: 1 if the customer opted out, 0 if funded and null otherwise."""
    return _build_examples(
        loans,
        usable=is_refi() & F.isnotnull("approved_date"),
        outcome=F.when(is_opt_out(), 1).when(F.isnotnull("funded_date"), 0),
        dated=F.col("approved_date"),
        wait=_log_step_delay("approved_date"),
    )


def _with_features(examples: DataFrame) -> DataFrame:
    """Add ``features``. Nothing is fitted, so unseen programs and nulls need no extra handling."""
    credit_expr = (
        f"if(credit_score > 0, credit_score - {TYPICAL_CREDIT_SCORE}, 0) / 100"
    )
    numeric_features = {
        "credit": F.expr(credit_expr),
        "poor_credit": F.expr(f"least({credit_expr}, 0)"),
        "amount": F.expr(f"if(loan_amount > 0, ln(loan_amount / {TYPICAL_AMOUNT}), 0)"),
        "wait": F.zeroifnull("wait"),
    }
    tokens = F.expr("split(coalesce(uw_program_nm, ''), ' ')")
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="program",
        numFeatures=_PROGRAM_HASH_BUCKETS,
        binary=True,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "program"], outputCol="features"
    )
    return assembler.transform(
        hashing_tf.transform(
            examples.withColumns({**numeric_features, "words": tokens})
        )
    )


def train(examples: DataFrame, model_dir: str) -> None:
    """Fit on the labeled examples and save the model to a new directory.

    One synthetic example is added per class, which keeps the fit defined when the training data
    is empty or contains only one class.
    """
    smoothing_rows = examples.sparkSession.sql("SELECT explode(array(0, 1)) AS outcome")
    estimator = LogisticRegression(
        labelCol="outcome", regParam=_REGULARIZATION, tol=1e-4
    )
    training_df = union_by_name(examples.filter("outcome IS NOT NULL"), smoothing_rows)
    estimator.fit(_with_features(training_df)).save(model_dir)


def score(examples: DataFrame, model_dir: str, output_col: str) -> DataFrame:
    """Return each loan's outcome and the saved model's class 1 probability as ``output_col``."""
    scored = LogisticRegressionModel.load(model_dir).transform(_with_features(examples))
    return scored.select(
        "loan_num", "outcome", vector_to_array("probability")[1].alias(output_col)
    )


def _train_and_score(
    examples: DataFrame, cutoff: date, model_dir: str | None, output_col: str
) -> DataFrame:
    model_dir = model_dir or new_work_dir(examples.sparkSession, "loan-model")
    examples = materialize(examples, "loan-examples")
    is_before_cutoff = F.col("dated") < start_of_day(cutoff)
    train(examples.filter(is_before_cutoff), model_dir)
    return score(examples.filter(~is_before_cutoff), model_dir, output_col)


def run_funding_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each holdout loan's funding probability from the features available at PreIP."""
    examples = funding_examples(Sources(spark, data_dir).loans)
    return _train_and_score(examples, cutoff, model_dir, "fund_chance")


def run_opt_out_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the opt-out risk of each newly approved refi loan so AEs can prioritize calls."""
    examples = opt_out_examples(Sources(spark, data_dir).loans)
    return _train_and_score(examples, cutoff, model_dir, "risk")
