"""Remove boilerplate lines that appear across many sites.

A line repeated within one site may be real content, whereas a line shared by many sites is a
license, notice or slogan. Distinct sites per line are estimated with a fixed-size HyperLogLog
sketch that is merged map-side, so very common lines and very large sites do not cause skew. Exact
counts are computed only for lines whose estimate is too close to the threshold to be conclusive.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorboard.llm.frames import materialize_lookup_table
from floorboard.operators.joins import null_safe_join
from floorboard.sources.scratch import materialize

# Estimates more than this many standard errors from the threshold skip the exact count.
SKETCH_ERROR_MARGIN = 6


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = 5,
    keep_first: bool = False,
    sketch_bits: int = 9,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``, keeping every row.

    Adds ``n_lines`` (the original line count) and ``n_removed``, overwriting any columns with those
    names. Other columns pass through. With ``keep_first``, each line is kept in the lowest
    ``doc_id`` that contains it, which preserves one copy of a widely syndicated article.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    Blank lines are kept. Null texts stay null, null and empty texts have zero lines, and long texts
    are not truncated. Null or empty sites are not counted, but their documents are still cleaned.
    Duplicate rows don't inflate site counts and get identical results. ``doc_id`` may be null or
    non-unique.
    """
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.when(F.col(site_col).cast("string") != "", F.xxhash64(site_col)).alias(
            "site"
        ),
    )
    lines_df = materialize(_occurrences(keyed_df), "lines")
    boilerplate_df = materialize_lookup_table(
        _find_boilerplate_lines(lines_df, min_sites, sketch_bits), "boilerplate"
    )
    removals_df = null_safe_join(lines_df, boilerplate_df, ["line_hash"])
    if keep_first:
        removals_df = removals_df.filter("NOT doc_id <=> first_doc")
    removals_df = removals_df.groupBy("doc_id", "text_hash").agg(
        F.collect_set("line_no").alias("cut")
    )

    cleaned_row = (
        F.col("row")
        .withField(
            "text",
            F.coalesce(_join_remaining_lines(F.col("lines"), F.col("cut")), "row.text"),
        )
        .withField("n_lines", F.size("lines").cast("long"))
        .withField("n_removed", F.coalesce(F.array_size("cut"), F.lit(0)).cast("long"))
    )
    joined_df = null_safe_join(keyed_df, removals_df, ["doc_id", "text_hash"], "left")
    return _with_lines(joined_df).select(cleaned_row.alias("row")).select("row.*")


def _with_lines(df: DataFrame) -> DataFrame:
    lines = F.when(F.col("row.text") != "", F.split("row.text", "\n")).otherwise(
        F.array()
    )
    return df.withColumn("lines", lines)


def _occurrences(df: DataFrame) -> DataFrame:
    trimmed = F.btrim("line", F.lit(" \t\r"))
    return (
        _with_lines(df)
        .select(
            "doc_id",
            "text_hash",
            "site",
            F.posexplode("lines").alias("line_no", "line"),
        )
        .filter(trimmed != "")
        .select(
            "doc_id",
            "text_hash",
            "site",
            "line_no",
            F.xxhash64(trimmed).alias("line_hash"),
        )
    )


def _find_boilerplate_lines(
    lines_df: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return ``line_hash`` and ``first_doc`` for lines found on at least ``min_sites`` sites."""
    margin = SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    estimates_df = materialize(
        lines_df.groupBy("line_hash")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites"),
            F.min("doc_id").alias("first_doc"),
        )
        .filter(F.col("sites") >= min_sites - margin),
        "line-spread",
    )
    is_conclusive = F.col("sites") > min_sites + margin
    borderline_df = materialize_lookup_table(
        estimates_df.filter(~is_conclusive).drop("sites"), "doubtful-lines"
    )
    exact_counts_df = (
        null_safe_join(lines_df, borderline_df, ["line_hash"])
        .groupBy("line_hash", "first_doc")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return estimates_df.filter(is_conclusive).unionByName(exact_counts_df).drop("sites")


def _join_remaining_lines(lines: Column, removed_indices: Column) -> Column:
    def rebuild_text(line_array: Column) -> Column:
        indices = F.array_except(
            F.sequence(F.lit(0), F.size(line_array) - 1), removed_indices
        )
        return F.array_join(
            F.transform(indices, lambda line_no: F.get(line_array, line_no)), "\n"
        )

    # Spark inlines the split into any downstream filter, where it would be evaluated once per line.
    # Binding it to a lambda argument evaluates it once per text.
    return F.when(
        removed_indices.isNotNull(), F.transform(F.array(lines), rebuild_text)[0]
    )
