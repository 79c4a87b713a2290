"""Tests for removing lines that appear on at least `min_sites` distinct sites."""

from floorboard.llm.boilerplate import remove_boilerplate
from tests.comparing import assert_same_rows

SCHEMA = "doc_id long, source string, text string"


def test_removes_only_lines_meeting_min_sites(spark):
    long_text = "\n".join(f"line {n}\nnotice" for n in range(20_000))
    rows = [
        (1, "a", "notice\nown\n\ntwo sites"),
        (2, "b", " notice\r\n\ntwo sites"),
        (3, "c", "notice\nnotice"),
        (3, "c", "notice\nnotice"),
        (3, "a", "Notice\ntwo sites\n"),
        (None, None, "two sites\nnotice"),
        (5, "", "two sites"),
        (6, "d", None),
        (7, "e", ""),
        (8, "a", long_text),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "0 row", "0 cut", "'old' n_lines"
    )
    cleaned = remove_boilerplate(docs, min_sites=3)
    assert cleaned.columns == [*docs.columns, "n_removed"]
    assert_same_rows(
        cleaned.select("doc_id", "text", "n_lines", "n_removed").collect(),
        [
            (1, "own\n\ntwo sites", 4, 1),
            (2, "\ntwo sites", 3, 1),
            (3, "", 2, 2),
            (3, "", 2, 2),
            (3, "Notice\ntwo sites\n", 3, 0),
            (None, "two sites", 2, 1),
            (5, "two sites", 1, 0),
            (6, None, 0, 0),
            (7, "", 0, 0),
            (8, long_text.replace("\nnotice", ""), 40_000, 20_000),
        ],
    )


def test_threshold_is_exact_despite_sketch_error(spark):
    site_counts = [1, 100, *range(380, 420), 900]
    rows = [
        (n, f"s{n}", "\n".join(f"on {s}" for s in site_counts if n < s))
        for n in range(900)
    ]
    cleaned = remove_boilerplate(
        spark.createDataFrame(rows, SCHEMA), min_sites=400, sketch_bits=7
    )
    assert cleaned.filter("doc_id = 0").first().text == "\n".join(
        f"on {site_count}" for site_count in site_counts if site_count < 400
    )


def test_keep_first_retains_line_in_first_document(spark):
    docs = spark.createDataFrame(
        [(n, f"s{n}", f"shared\nown {n}") for n in (4, 2)], SCHEMA
    )
    cleaned = remove_boilerplate(docs, min_sites=2, keep_first=True).select(
        "doc_id", "text"
    )
    assert_same_rows(cleaned.collect(), [(2, "shared\nown 2"), (4, "own 4")])
