"""Contamination reports against brute force over all windows."""

from __future__ import annotations

import random
import re

import pytest

from mizan.llm import joins
from mizan.llm.decontamination import contamination


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _plain(text, benchmark, size):
    words, hit, items = _words(text), set(), set()
    for item, passage in benchmark:
        own = _words(passage)
        n = min(size, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                items.add(item)
    return len(words), len(hit), sorted(str(i) for i in items if i is not None), bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
@pytest.mark.parametrize("size", [13, 4])
def test_reports_equal_brute_force(spark, monkeypatch, size, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(size)
    word = lambda: rng.choice(["the", "Of", "éa", "x", "42", "Über", "and", "q"])
    benchmark = [(i, " ".join(word() for _ in range(rng.choice([1, 2, 3, 5, 12, 14, 30])))) for i in range(2, 14)]
    benchmark += [(2, benchmark[0][1]), (40, None), (41, " .. "), (None, "no id but six words long"), (10, "É é É é é")]
    texts = [None, "", "...", "the", "no id, BUT six words-long"]
    for _ in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 60)))]
        parts += [rng.choice(benchmark)[1] or "" for _ in range(rng.randint(0, 2))]
        texts.append(rng.choice([", ", "\n", " "]).join(parts + [word()]))
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(7, texts[7], 0), (None, texts[5], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items int").repartition(3)
    table = spark.createDataFrame(benchmark, "item_id long, text string")
    got = contamination(docs, table, window_words=size).collect()
    shown = sorted(((r.doc_id is None, r.doc_id or 0, r.n_words, r.n_hit, r["items"], r.contaminated) for r in got))
    assert shown == sorted((i is None, i or 0, *_plain(t, benchmark, size)) for i, t, _ in rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r.contaminated) for r in contamination(docs, none).collect()] == [(3, 0, False)]
    assert contamination(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_a_long_document_is_looked_up_without_its_whole_text(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    rng = random.Random(5)
    words = [f"w{rng.randrange(10_000)}" for _ in range(60_000)]
    passages = [(i, " ".join(words[at : at + 20])) for i, at in enumerate((0, 31_007, 59_980))]
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    [row] = contamination(docs, spark.createDataFrame(passages, "item_id long, text string")).collect()
    assert (row.n_words, row.n_hit, row["items"]) == (60_000, 60, ["0", "1", "2"])
    assert [s["start"] for s in row.spans] == [at + k for at in (0, 31_007, 59_980) for k in range(8)]
