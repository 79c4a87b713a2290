"""Tests that each pipeline stage removes the content it targets and preserves the rest."""

from pathlib import Path
from random import Random

import pytest

import corpus_pipeline
from floorboard.llm import byte_bpe, jobs
from tests.llm.prose import replace_random_words, generate_text

SCHEMAS = {
    "documents": "doc_id long, text string, source string, n_chars long, kept int, n_removed int",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


def write_corpus(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"))


@pytest.mark.usefixtures("no_broadcasts")
def test_removes_injected_bad_content_and_keeps_clean_documents(spark, tmp_path):
    rng = Random(1)
    question = generate_text(rng, 20)
    notice = "All rights reserved."
    clean = {n: generate_text(rng, 120) for n in range(120)} | {
        120: None,
        121: "",
        122: "",
    }
    clean[123] = generate_text(rng, 40_000)
    texts = clean | {n: f"{clean[n]}\n{notice}" for n in range(10)}
    # The toxic documents use a synthetic insult.
    texts |= {
        n: f"{generate_text(rng, 60)} snarglewort snarglewort" for n in range(200, 240)
    }
    texts |= {300: clean[20], 301: replace_random_words(rng, clean[21], 1), 302: notice}
    texts[303] = f"{generate_text(rng, 100)} {question}"
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[
            (n, t, f"s{n}" if n else None, len(t or ""), 7, 7) for n, t in texts.items()
        ],
        labels=[(n, int(n >= 200)) for n in [*range(100), *range(200, 230)]],
        benchmark=[(1, question)],
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    rows = byte_bpe.decode(
        corpus_pipeline.run(spark, data_dir), jobs.load_vocabulary()
    ).collect()
    assert [
        path.name.split("-")[0] for path in set(checkpoint_dir.iterdir()) ^ paths_before
    ] == ["corpus"]
    expected = {n: text or "" for n, text in (clean | {0: texts[0]}).items()}
    assert {row.doc_id: row.decoded.decode() for row in rows} == expected
    assert all(
        row.round_trips and row.n_chars == len(expected[row.doc_id]) for row in rows
    )
    assert {(row.kept, row.n_removed) for row in rows} == {(7, 7)}


def test_removes_boilerplate_from_document_with_many_lines(spark):
    unique_text = "\n".join(f"line {n}" for n in range(100_000))
    texts = [*["notice"] * 5, f"{unique_text}\nnotice", None]
    docs = spark.createDataFrame(
        [(n, text, f"s{n}", -1, 7, 7) for n, text in enumerate(texts)],
        SCHEMAS["documents"],
    )
    cleaned = corpus_pipeline.without_boilerplate(spark, docs, "")
    assert cleaned.dtypes == docs.dtypes
    assert sorted(cleaned.select("doc_id", "text", "n_chars").collect()) == [
        (0, "notice", -1),
        (5, unique_text, len(unique_text)),
        (6, None, -1),
    ]


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.run_warc_round_trip,
        jobs.run_personal_data,
        jobs.run_url_filter,
        jobs.run_nearest_neighbours,
        jobs.run_main_text,
    ],
)
def test_empty_tables_produce_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []
