"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes a Spark session, the previous stage's output, and the location of the other
tables. Every stage except the last preserves its input columns.

All stages process texts without truncation, pass extra columns through regardless of name, treat
duplicate rows identically, and return empty output for empty input. Near-duplicate and contaminated
documents are dropped by ``doc_id``, so rows with a null ``doc_id`` pass through those two stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.llm import byte_bpe
from floorboard.llm.boilerplate import remove_boilerplate
from floorboard.llm.contamination import drop_contaminated
from floorboard.llm.jobs import read_corpus_table, load_vocabulary, train_toxicity_model
from floorboard.llm.near_duplicates import drop_near_duplicates
from floorboard.llm.toxicity import drop_toxic
from floorboard.sources.scratch import Scratch, scratch_scope


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the stored labels and drop the documents it flags.

    A score of exactly 0.5 counts as toxic. Null and empty texts score the same as a text with no
    informative subwords. Null labels are ignored, and nothing is dropped if there are no labels.
    """
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that contained only boilerplate.

    Each line is kept in its first document so that widely syndicated articles are not lost. Null
    and empty texts are kept, null sources are not counted, and ``n_chars`` is recomputed for
    modified texts.
    """
    has_removed_lines = F.col("n_removed") > 0
    doc_metadata = F.struct("*").withField("text", F.lit(""))
    nested_df = docs.select("doc_id", "source", "text", doc_metadata.alias("document"))
    cleaned_doc = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(
            has_removed_lines, F.length("text").cast(docs.schema["n_chars"].dataType)
        )
        cleaned_doc = cleaned_doc.withField(
            "n_chars", n_chars.otherwise(F.col("document.n_chars"))
        )
    return (
        remove_boilerplate(nested_df, keep_first=True)
        .filter(~has_removed_lines | F.col("text").rlike(r"\S"))
        .select(cleaned_doc.alias("document"))
        .select("document.*")
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates.

    The 0.8 similarity threshold is inclusive. Null texts and texts with no words never match.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def without_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Documents whose text is null or has no words are kept, and such benchmark items match nothing.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, and add a token count and a round-trip check.

    Null and empty texts produce no tokens. Existing columns with the same names as the added ones
    are overwritten, and a column named ``decoded`` is dropped.
    """
    hashed_df = docs.withColumn(
        "text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256)
    )
    return (
        byte_bpe.round_trip(hashed_df, load_vocabulary())
        .withColumn("n_tokens", byte_bpe.token_count("token_ids"))
        .withColumn("round_trips", F.sha2("decoded", 256) == F.col("text_sha256"))
        .drop("decoded")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_boilerplate),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_contaminated),
    ("byte_bpe", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet for the next.

    A stage's scratch tables are deleted once its output is written, so only the result stays on
    disk.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch = Scratch("corpus")
    for _, stage in STAGES:
        with scratch_scope():
            docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
