"""Tests that the toxicity classifier generalises to unseen text, including misspellings."""

from random import Random

import pytest

from floorboard.llm.jobs import read_corpus_table, run_toxicity
from floorboard.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.comparing import assert_same_rows
from tests.llm.prose import generate_text

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults and their misspellings.
INSULTS = ["snarglewort", "blimbrain", "quonkhead"]
MISSPELT_INSULTS = ["snarglewart", "BLIMBRAAIN", "qonkhead"]


def test_handles_unseen_misspellings_and_edge_cases(spark, documents):
    rng = Random(1)

    def make_text(*insults):
        return " ".join([generate_text(rng, 30), *insults, generate_text(rng, 10)])

    train_texts = [
        make_text(*rng.sample(INSULTS, 2 * (n % 4 == 0))) for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = documents([*train_texts, (2, None)], "toxic label score")
    model = fit_toxicity(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=300
    )

    toxic = [make_text(*rng.sample(MISSPELT_INSULTS, 2)) for _ in range(20)]
    toxic.append(generate_text(rng, 50_000) + " blimbrain" * 5000)
    clean = [make_text() for _ in range(20)] + [
        generate_text(rng, 50_000),
        "?",
        None,
        "",
    ]
    scored = (
        score_toxicity(documents(toxic + clean, "score"), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in scored] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert scored[-1].score == scored[-2].score > 0

    clean_rows = [(1, clean[0]), (1, clean[0]), (None, clean[1]), (2, None)]
    filtered = drop_toxic(
        documents([*clean_rows, (1, toxic[0]), (None, toxic[1])], "score"), model
    )
    assert_same_rows(filtered.collect(), [(*row, "extra") for row in clean_rows])


@pytest.mark.parametrize(
    "labels, is_toxic", [([], False), ([0, 0], False), ([1, 1], True)]
)
def test_score_is_constant_when_a_class_is_missing(spark, documents, labels, is_toxic):
    docs = documents(["one text", "another"])
    model = fit_toxicity(docs, spark.createDataFrame(enumerate(labels), LABELS_SCHEMA))
    [score] = {row.score for row in score_toxicity(docs, model).collect()}
    assert (score >= 0.5) == is_toxic


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    predictions = run_toxicity(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out = predictions.filter("held_out").collect()
    assert (
        sum(row.predicted == row.toxic for row in held_out) >= 0.95 * len(held_out) > 50
    )
