"""Tests that job output on the full sample tables matches reference SQL or another library."""

import hashlib
import html
import re

import duckdb
import numpy as np
import pytest

from floorboard.llm import jobs, statements
from floorboard.llm.__main__ import main
from tests.comparing import assert_same_rows
from tests.llm.test_byte_bpe import build_tiktoken_encoding
from tests.llm.test_personal_data import REFERENCE_DETECTORS, plain_spans


@pytest.fixture(scope="module")
def data_dir(sample_dir):
    return sample_dir("sf0.01")


@pytest.fixture
def database(data_dir):
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in ("documents", "pages", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        yield connection


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.run_near_duplicates, statements.NEAR_DUPLICATE_GROUPS_SQL),
        (jobs.run_warc_round_trip, statements.ARCHIVED_PAGES_SQL),
        (jobs.run_contamination, statements.BENCHMARK_HITS_SQL),
        (jobs.run_nearest_neighbours, statements.NEAREST_NEIGHBOURS_SQL),
        (jobs.run_boilerplate_lines, statements.BOILERPLATE_REMOVAL_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, data_dir, database, job, statement):
    result = job(spark, data_dir)
    expected = database.sql(statement)
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())


def test_personal_data_digests(spark, data_dir, database):
    def build_expected_row(doc_id, text):
        spans = plain_spans(text)
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        return (
            doc_id,
            *[serialised.count(kind) for kind in REFERENCE_DETECTORS],
            sha256(serialised.encode()),
        )

    expected = [
        build_expected_row(*row[:2])
        for row in database.sql("FROM documents").fetchall()
    ]
    assert_same_rows(
        jobs.run_personal_data(spark, data_dir).drop("spans").collect(), expected
    )


def test_main_text_matches_article_element(spark, data_dir, database):
    def build_expected_row(page_id, url, page_html):
        article = "".join(re.findall("(?s)<article>(.*)</article>", page_html or ""))
        blocks = (
            re.sub("<[^>]*>", " ", block) for block in re.split("</?p>|</?h1>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        return page_id, url, text, len(text)

    expected = [
        build_expected_row(*row) for row in database.sql("FROM pages").fetchall()
    ]
    assert_same_rows(jobs.run_main_text(spark, data_dir).collect(), expected)


def test_cli_token_digests_match_tiktoken(spark, data_dir, database, tmp_path):
    encoding = build_tiktoken_encoding(jobs.load_vocabulary())

    def build_expected_row(doc_id, text):
        ids = np.array(encoding.encode_ordinary(text or ""), "<u4")
        return doc_id, len(ids), sha256(ids.tobytes()), sha256((text or "").encode())

    main(["bpe_round_trip", data_dir, f"--output={tmp_path}/ids"])
    expected = [
        build_expected_row(*row[:2])
        for row in database.sql("FROM documents").fetchall()
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/ids").collect(), expected)
