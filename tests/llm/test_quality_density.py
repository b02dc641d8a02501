"""Counts against their definitions; quality scores on made-up rows and held-out labels."""

from __future__ import annotations

import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from mizan.llm.quality_density import score_quality
from mizan.llm.statistics import text_counts


def _plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = (text or "").split("\n")
    dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(hit)


def test_counts_follow_their_definitions():
    rng = random.Random(3)
    texts = [None, "", " \t", "a b c\x1cd", "a b c a b c", "x x x x", "\n\na\n a\na\n \n ", "é🙂 <b>&|#*$%</b> é🙂"]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "é* ", "\x85", " "]) for _ in range(rng.randint(1, 80))) for _ in range(200)]
    for t in texts:
        c = text_counts(t)
        assert (c.n_words, c.word_chars, c.n_symbols, c.n_dup_lines, c.n_repeat_words) == _plain(t), t


def _made_up(rng, good):
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(60, 300))]
    return " ".join(words) if good else " ".join(w.upper() + "***" for w in words[:40] * 3)


def test_scores_separate_made_up_rows(spark):
    rng = random.Random(5)
    rows = [(i, _made_up(rng, i % 3 > 0), 7) for i in range(400)] + [(None, "no id", 7), (500, None, 7), (501, "", 7), (3, "again", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (6, None)], "doc_id long, quality int")
    got = score_quality(docs, labels).collect()
    assert len(got) == len(rows)
    held = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 400 and r.doc_id != 3]
    assert len(held) > 40 and all((zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in held)
    assert sum(r.predicted == int(r.doc_id % 3 > 0) for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in got)


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, labels).collect()] == [0.5]
    assert score_quality(docs.limit(0), labels).count() == 0


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="TEST_DATA_DIR is not set")
def test_held_out_accuracy(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    got = score_quality(docs, labels).join(labels, "doc_id").filter("held_out").select("score", "predicted", F.col("quality").alias("y"))
    rows = got.collect()
    good, bad = [r.score for r in rows if r.y == 1], [r.score for r in rows if r.y == 0]
    ranked = sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))
    print("ranked", ranked, "kept good", sum(s >= 0.3 for s in good) / len(good), "kept bad", sum(s >= 0.3 for s in bad) / len(bad))
    assert ranked > 0.97
    assert sum(s >= 0.3 for s in good) / len(good) > 0.98
    assert sum(s >= 0.3 for s in bad) / len(bad) < 0.15
