"""Tests for rule-based URL filtering, with character n-gram models as the fallback."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from floorboard.llm.jobs import URL_RULES
from floorboard.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from tests.comparing import assert_same_rows

PAGES_SCHEMA = "page_id long, url string"


def extract_ngrams(url, order):
    padded = "\x02" * order + url + "\x03"
    return [
        (padded[pos - order : pos], padded[pos]) for pos in range(order, len(padded))
    ]


def build_likelihood_scorer(urls, order):
    counts_by_context = defaultdict(Counter)
    for context, symbol in (
        ngram for url in urls for ngram in extract_ngrams(url, order)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][symbol] += 1

    def probability(context, symbol):
        backoff_prob = probability(context[1:], symbol) if context else 1 / 256
        counts = counts_by_context[context]
        if not counts:
            return backoff_prob
        return (counts[symbol] + len(counts) * backoff_prob) / (
            counts.total() + len(counts)
        )

    return lambda url: sum(
        math.log(probability(*g)) for g in extract_ngrams(url, order)
    ) / (len(url) + 1)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/fr/" + "é😀" * 30_000
    cases = [
        (
            "https://A.Example.ORG/es/1?q=/x",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/12#top",
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
        (
            "http://É.org/ES/\n://x.com/de/",
            "É.org",
            "/ES/\n://x.com/de/",
            "org/",
            ALLOW,
        ),
        ("://com/de/", "com", "/de/", "com/de/", BLOCK),
        ("://com/de/", "com", "/de/", "com/de/", BLOCK),
        (f"http://x.com{long_path}", "x.com", long_path, "com/fr/", ALLOW),
        ("http://x.org?a=/b", "x.org", "", None, None),
        ("http://x.org:80/", "x.org:80", "/", None, None),
        ("x.org/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = spark.createDataFrame([(None, case[0]) for case in cases], PAGES_SCHEMA)
    rows = filter_urls(
        pages.selectExpr("*", "0 host", "0 verdict"), URL_RULES
    ).collect()
    assert {row.verdict for row in rows} == {ALLOW, BLOCK}
    assert_same_rows(
        [(row.host, row.path, row.rule, row.rule and row.verdict) for row in rows],
        [case[1:] for case in cases],
    )


def test_classifies_unmatched_urls_by_likelihood_ratio(spark, no_broadcasts):
    # All sites in this test are synthetic.
    rng = Random(1)
    topics = {
        ALLOW: ["news", "science", "library"],
        BLOCK: ["casino", "jackpot", "pills"],
    }
    labels = [rng.choice([ALLOW, BLOCK]) for _ in range(400)]
    hosts = ["new"] * 60 + labels[60:]
    paths = ["-".join(rng.choices(topics[verdict], k=3)) for verdict in labels]
    urls = [
        f"http://{host}.test/{path}/{n}"
        for n, (host, path) in enumerate(zip(hosts, paths))
    ]
    pages = spark.createDataFrame(enumerate(urls), PAGES_SCHEMA)
    rules = [Rule(verdict, f"{verdict}.test", "/") for verdict in topics]
    rows = filter_urls(pages, rules, max_order=3).orderBy("page_id").collect()
    assert [row.verdict for row in rows] == labels

    train_urls = [
        row.url for row in pages.filter("pmod(xxhash64(url), 5) != 0").collect()
    ]
    score_allow, score_block = (
        build_likelihood_scorer([u for u in train_urls if f"//{v}" in u], 3)
        for v in topics
    )
    assert [row.log_ratio for row in rows] == pytest.approx(
        [score_block(u) - score_allow(u) for u in urls]
    )


def test_allows_all_urls_without_rules(spark):
    [row] = filter_urls(
        spark.createDataFrame([(1, "http://a.test/")], PAGES_SCHEMA), []
    ).collect()
    assert (row.rule, row.verdict, row.block_probability) == (None, ALLOW, 0)
