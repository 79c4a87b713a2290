"""Allow or block URLs using rules and a classifier trained on rule matches, all in Spark SQL.

Two character-level Markov models are trained, one on URLs that the rules allow and one on URLs that
they block. Each interpolates its orders with Witten-Bell smoothing, so longer contexts get more
weight the more often they occur. A URL that matches no rule is scored by its per-character
log-likelihood ratio, which is calibrated to a probability on held-out, rule-labelled URLs.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorboard.llm.frames import digest, text_or_empty
from floorboard.operators.joins import null_safe_join
from floorboard.sources.scratch import materialize

ALLOW, BLOCK = VERDICTS = ("allow", "block")
CALIBRATION_FOLDS = 5
# Unseen characters back off to a uniform distribution over this many symbols.
ALPHABET_SIZE = 256
# Keeps the calibration finite when each verdict's held-out scores have zero variance.
MIN_VARIANCE = 1e-3

_START, _END = "\x02", "\x03"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Matches URLs by lowercase host, including subdomains, and path prefix."""

    verdict: str
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    max_order: int = 5,
    block_above: float = 0.5,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matching ``rule``, ``verdict``,
    ``log_ratio`` and ``block_probability``.

    The longest matching rule takes precedence, with ties going to the first listed. An unmatched
    URL is blocked if its probability is strictly greater than ``block_above``. The models use up to
    ``max_order`` characters of context. If either model has no training URLs, they cannot be
    compared and every probability is 0.

    Null URLs are treated as empty, and long URLs are not truncated. Without ``://`` the host and
    path are empty. Duplicate URLs are preserved in the output but deduplicated for training. Other
    columns are ignored.
    """
    if any(rule.verdict not in VERDICTS for rule in rules):
        raise ValueError(f"A rule's verdict must be one of {VERDICTS}")
    parsed = pages.select("page_id", text_or_empty("url").alias("url")).withColumns(
        {
            "url_key": digest("url"),
            "host": F.translate(
                F.regexp_extract("url", _HOST_AND_PATH, 1), _UPPER, _UPPER.lower()
            ),
            "path": F.regexp_extract("url", _HOST_AND_PATH, 2),
        }
    )
    pages_with_rules = parsed.withColumn("fitting", _match_rule(rules))
    urls = materialize(
        pages_with_rules.select("url_key", "url", "fitting.verdict")
        .distinct()
        .withColumn("held_out", F.pmod(F.xxhash64("url"), CALIBRATION_FOLDS) == 0),
        "urls",
    )
    scores = materialize(_compute_log_ratios(urls, max_order), "url-scores")
    predictions = scores.select(
        "url_key",
        "log_ratio",
        _calibrated_probability(scores).alias("block_probability"),
    )
    model_verdict = F.when(F.col("block_probability") > block_above, BLOCK).otherwise(
        ALLOW
    )
    return null_safe_join(pages_with_rules, predictions, ["url_key"]).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        F.coalesce("fitting.verdict", model_verdict).alias("verdict"),
        "log_ratio",
        "block_probability",
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<rule:string, verdict:string>")
    )
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        host_matches = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        rule_struct = F.struct(
            F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(
            host_matches & F.col("path").startswith(path), rule_struct
        )
    return matched_rule


def _compute_log_ratios(urls: DataFrame, max_order: int) -> DataFrame:
    """Average log P(block) - log P(allow) over each URL's characters and end marker."""
    padded = F.concat(F.lit(_START * max_order), "url", F.lit(_END))
    ngram_array = F.regexp_extract_all(
        padded, F.lit(f"(?s)(?=(.{{{max_order + 1}}}))."), 1
    )
    ngrams = (
        _repartition_by_key(urls, "url_key")
        .withColumn("gram", F.explode(ngram_array))
        .drop("url")
    )
    counts = materialize(
        ngrams.groupBy("gram").agg(
            *[
                F.count_if(~F.col("held_out") & (F.col("verdict") == v)).alias(v)
                for v in VERDICTS
            ]
        ),
        "url-grams",
    )
    ngram_log_ratios = _compute_ngram_log_ratios(
        _repartition_by_key(counts, "gram"), max_order
    )
    # Decimal sums are order-independent, so verdicts do not depend on the partitioning.
    mean = F.sum(F.col("log_ratio").cast("decimal(18, 12)")).cast("double") / F.count(
        "*"
    )
    return (
        null_safe_join(ngrams, ngram_log_ratios, ["gram"])
        .groupBy("url_key", "verdict", "held_out")
        .agg(mean.alias("log_ratio"))
    )


def _repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Use all shuffle partitions, since AQE would size tasks by the data before it is exploded."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def _compute_ngram_log_ratios(counts: DataFrame, max_order: int) -> DataFrame:
    """Compute the log-likelihood ratio of each n-gram's last character given its context."""
    suffixes = counts.withColumn(
        "order", F.explode(F.lit(list(range(max_order + 1))))
    ).withColumns(
        {
            "context": F.expr(f"substring(gram, {max_order} - order + 1, order)"),
            "symbol": F.expr("right(gram, 1)"),
        }
    )
    transition_counts = suffixes.groupBy("context", "symbol").agg(
        *[F.sum(v).alias(v) for v in VERDICTS]
    )
    context_counts = transition_counts.groupBy("context").agg(
        *[F.sum(v).alias(f"{v}_total") for v in VERDICTS],
        *[F.count_if(F.col(v) > 0).alias(f"{v}_kinds") for v in VERDICTS],
    )
    model = null_safe_join(transition_counts, context_counts, ["context"])
    order_stats = F.struct("order", *model.drop("context", "symbol").columns)
    return (
        null_safe_join(suffixes.drop(*VERDICTS), model, ["context", "symbol"])
        .groupBy("gram")
        .agg(F.sort_array(F.collect_list(order_stats)).alias("levels"))
        .select(
            "gram",
            F.log(_smoothed_probability(BLOCK) / _smoothed_probability(ALLOW)).alias(
                "log_ratio"
            ),
        )
    )


def _smoothed_probability(verdict: str) -> Column:
    """Apply Witten-Bell smoothing, weighting the backoff by the count of distinct next symbols."""

    def interpolate(backoff: Column, stats: Column) -> Column:
        total = stats[f"{verdict}_total"]
        n_distinct = stats[f"{verdict}_kinds"]
        return F.coalesce(
            F.try_divide(stats[verdict] + n_distinct * backoff, total + n_distinct),
            backoff,
        )

    return F.aggregate("levels", F.lit(1 / ALPHABET_SIZE), interpolate)


def _calibrated_probability(scores: DataFrame) -> Column:
    """Estimate P(block), modelling each verdict's held-out scores as normal with pooled variance.

    If there are too few held-out URLs to show that blocked ones score higher, the raw log ratio is
    used as the log odds.
    """
    summary = (
        scores.dropna(subset="verdict")
        .groupBy("held_out", "verdict")
        .agg(
            F.count("*").alias("n"),
            F.round(F.avg("log_ratio"), 9).alias("mean"),
            F.round(F.var_pop("log_ratio"), 9).alias("variance"),
        )
    )
    group_stats = {(row.held_out, row.verdict): row for row in summary.collect()}
    if any((False, verdict) not in group_stats for verdict in VERDICTS):
        return F.lit(0.0)
    log_odds = F.col("log_ratio")
    allowed, blocked = (group_stats.get((True, verdict)) for verdict in VERDICTS)
    if allowed and blocked and blocked.mean > allowed.mean:
        variance = (allowed.n * allowed.variance + blocked.n * blocked.variance) / (
            allowed.n + blocked.n
        )
        slope = (blocked.mean - allowed.mean) / max(variance, MIN_VARIANCE)
        log_odds = slope * (log_odds - (blocked.mean + allowed.mean) / 2) + math.log(
            blocked.n / allowed.n
        )
    return 1 / (1 + F.exp(-log_odds))
