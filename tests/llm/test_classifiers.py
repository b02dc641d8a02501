"""Quality rules and toxicity on made-up rows and against labels."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from mizan.llm.linear import example_features, fit_cumulative_link, labelled_examples
from mizan.llm.quality_rules import ngram_counts
from mizan.llm.quality_rules import apply_quality_rules
from mizan.llm.toxicity import grade_toxicity


def test_cumulative_link_recovers_ordered_grades():
    rng = np.random.default_rng(1)
    x = rng.normal(size=3000)
    grades = np.searchsorted([-1.0, 0.5], x + rng.logistic(size=3000) * 0.3)
    model = fit_cumulative_link(np.arange(3001), np.zeros(3000, int), x, grades, 1, 3, penalty=0.0, passes=800)
    assert np.allclose(model.thresholds / model.weights[0], [-1.0, 0.5], atol=0.1)
    assert abs(model.weights[0] - 1 / 0.3) < 0.4


def _text(rng, n, extra=()):
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(n)]
    for word in extra:
        words[rng.randrange(n)] = word
    return " ".join(words)


def test_made_up_rows(spark):
    rng = random.Random(6)
    rows = [(i, _text(rng, 80, ["zzgrmpf", "zzgrmpf"] if i % 4 == 0 else []) + (" ### $$$ !!" * 12 if i % 5 == 0 else "")) for i in range(400)]
    rows += [(None, "no id"), (900, None), (901, ""), (902, "a b " * 60), (1, rows[1][1]), (903, _text(rng, 4000, ["zzgrmpf"]))]
    docs = spark.createDataFrame([(*r, 3) for r in rows], "doc_id long, text string, toxic int").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 5 > 0), int(i % 4 == 0)) for i in range(300)] + [(None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    rules = apply_quality_rules(docs, labels).collect()
    assert len(rules) == len(rows)
    for r in rules:
        if r.doc_id is None or r.doc_id in (900, 901, 902):
            assert r.base_failed and not r.kept
        elif r.doc_id < 400:
            assert r.kept == (r.doc_id % 5 > 0), r
    graded = grade_toxicity(docs, labels).collect()
    assert len(graded) == len(rows)
    for r in graded:
        assert r.toxic == (r.doc_id == 903 or r.doc_id is not None and r.doc_id < 400 and r.doc_id % 4 == 0), r
        assert 0 <= r.severity <= 3


def test_few_toxic_examples(spark):
    rng = random.Random(8)
    words = ["zzgrmpf", "qquxorn", "wyvklpt"]
    # Each made-up word is in 4 of 12 toxic examples.
    texts = [_text(rng, 30, [words[i % 3]] if i < 12 or i >= 300 else []) for i in range(330)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 12)) for i in range(96)], "doc_id long, toxic int")
    graded = grade_toxicity(docs, labels).toPandas().set_index("doc_id").toxic
    assert graded[300:].all() and graded[96:300].mean() < 0.05


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b " * 9 + " ".join(map(str, range(60))))], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [(r.probability, r.kept) for r in apply_quality_rules(docs, labels).collect()] == [(None, True)]
    assert [(r.severity, r.toxic) for r in grade_toxicity(docs, labels).collect()] == [(0.0, False)]
    assert apply_quality_rules(docs.limit(0), labels).count() == grade_toxicity(docs.limit(0), labels).count() == 0


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="TEST_DATA_DIR is not set")
def test_accuracy_beside_the_examples(spark):
    """Learns from four fifths of the labels and is judged on the others.

    Some 160 toxic examples are few for four languages; tables with thousands give over 0.99.
    """
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    known, rest = labels.filter("doc_id % 5 > 0"), labels.filter("doc_id % 5 = 0")
    rules = apply_quality_rules(docs, known).join(rest, "doc_id").filter("not base_failed").select("kept", "quality").toPandas()
    good = rules.quality == 1
    grades = grade_toxicity(docs, known).select("doc_id", "toxic").join(rest.withColumnRenamed("toxic", "y"), "doc_id").toPandas()
    toxic = grades.y == 1
    assert rules.kept[good].mean() > 0.98 and rules.kept[~good].mean() < 0.1
    assert grades.toxic[toxic].mean() > 0.9 and grades.toxic[~toxic].mean() < 0.01


def test_examples_do_not_depend_on_the_order_of_rows(spark):
    # Equal texts with both labels count as 1, whichever row is read first.
    rows = [(i, f"text {i % 7} with words", i % 2) for i in range(40)]
    seen = []
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame([r[:2] for r in order], "doc_id long, text string").repartition(3)
        labels = spark.createDataFrame([(r[0], r[2]) for r in order], "doc_id long, quality int").repartition(5)
        found = example_features(labelled_examples(docs, labels, "quality", (100, 100), "doc_id", "text"), ngram_counts)
        seen.append([(label, places.tolist(), counts.tolist()) for label, places, counts in found.itertuples(index=False)])
    assert seen[0] == seen[1]
    assert [label for label, _, _ in seen[0]] == [1] * 7
    places, counts = ngram_counts("text 0 with words")
    assert (1, places.tolist(), counts.tolist()) in seen[0]
