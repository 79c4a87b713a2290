"""Jobs that run each corpus operator on a full table and report one row per document or page.

The reports contain counts and digests in place of the texts, spans or ids the operators return.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.llm import byte_bpe
from floorboard.llm.boilerplate import remove_boilerplate
from floorboard.llm.contamination import detect_contamination
from floorboard.llm.frames import select_id_and_text
from floorboard.llm.main_text import extract_main_text, fit_extractor
from floorboard.llm.merge_replay import Vocabulary
from floorboard.llm.near_duplicates import find_near_duplicates
from floorboard.llm.neighbours import find_nearest_neighbours
from floorboard.llm.personal_data import PII_PATTERNS, sanitise
from floorboard.llm.subwords import SubwordModel
from floorboard.llm.toxicity import fit_toxicity, score_toxicity
from floorboard.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from floorboard.llm.warc_reader import read_warc, resolve_revisits
from floorboard.llm.warc_writer import write_warc
from floorboard.sources.scratch import new_work_dir, materialize
from floorboard.sources.tables import Sources

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored, from a Parquet directory or from ``catalog:<namespace>``."""
    sources = Sources(spark, data_dir)
    return (spark.table if sources.in_catalog else spark.read.parquet)(
        sources.address(name)
    )


def load_vocabulary(ranks_path: str | None = None) -> Vocabulary:
    """Load BPE ranks from ``ranks_path``, defaulting to ``RANKS_FILE`` in ``$TOKENIZER_DIR``."""
    if not ranks_path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a ranks file, or set TOKENIZER_DIR to the folder of {RANKS_FILE}"
        )
    return Vocabulary.from_file(
        ranks_path or Path(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> SubwordModel:
    """Train the toxicity classifier on the stored labels, holding out 20% as a test set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def run_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.8
) -> DataFrame:
    """Report each document's near-duplicate cluster and whether it is the one to keep."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words, threshold
    )


def run_warc_round_trip(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC to a new directory, read them back, and summarize each record."""
    archive_dir = work_dir or new_work_dir(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    summaries = read_warc(spark, archive_dir).select(
        "page_id",
        "record_id",
        "record_type",
        "refers_to",
        "status",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    records = materialize(summaries, "archived-records")
    return resolve_revisits(
        records, "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "if(record_type = 'revisit', original.page_id, NULL) AS refers_to",
        "status",
    )


def run_personal_data(
    spark: SparkSession,
    data_dir: str,
    max_disclosure: float = 0.9,
    protected: Sequence[str] = (),
) -> DataFrame:
    """Report the spans in each document that contain PII or terms that could disclose it."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    return sanitise(docs, max_disclosure, protected=protected).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_PATTERNS
        ],
        F.sha2(format_spans(filter_spans(*PII_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def run_url_filter(
    spark: SparkSession, data_dir: str, block_above: float = 0.5
) -> DataFrame:
    """Report whether each page's URL is allowed, by rule or by similarity to rule-matched URLs."""
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES, block_above=block_above
    )


def run_contamination(
    spark: SparkSession, data_dir: str, window: int = 13, slack: int = 0
) -> DataFrame:
    """Report each document's overlap with the benchmark and which items it matches."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return detect_contamination(docs, benchmark, window, slack=slack).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def run_bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, reporting digests of the token ids and decoded bytes."""
    texts = select_id_and_text(read_corpus_table(spark, data_dir, "documents"))
    return byte_bpe.round_trip(texts, load_vocabulary(ranks_path)).select(
        "doc_id",
        byte_bpe.token_count("token_ids").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Run a k-NN search over all embeddings for each id that is a multiple of ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % query_every == 0), embeddings, k
    )


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, dropping boilerplate such as menus, ads and comments."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_extractor(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def run_boilerplate_lines(
    spark: SparkSession, data_dir: str, min_sites: int = 5
) -> DataFrame:
    """Remove boilerplate lines shared by many sources from each document's text."""
    cleaned = remove_boilerplate(
        read_corpus_table(spark, data_dir, "documents"), min_sites=min_sites
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
