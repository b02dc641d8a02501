"""Runs of repeated words against a plain search over all lags."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from mizan.llm.periodic import collapse_runs, find_runs, run_digests
from mizan.llm.words import mixed


def _smallest_period(words):
    return next(p for p in range(1, len(words) + 1) if words[p:] == words[: len(words) - p])


def _plain_runs(words):
    runs = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            if j > i and length >= max(6, 4 * q) and _smallest_period(words[i : i + length]) == q:
                runs.append((i, length, q))
            i = j + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _row(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = _plain_runs(words)
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
    top = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else None
    longest = (*top, 1000 * top[1] // top[2]) if top else (None,) * 4
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return (doc_id, len(runs), *longest, digest("".join("%d,%d,%d\n" % r for r in runs)), digest(kept))


def _sequence(rng):
    """Made-up words in which stretches repeat, also within longer stretches that repeat."""
    size, words = rng.choice([1, 2, 2, 3, 5, 30]), []
    while len(words) < rng.choice([5, 40, 120, 250]):
        words += [rng.randrange(size) for _ in range(rng.randint(0, 12))]
        part = [rng.randrange(size) for _ in range(rng.randint(1, 9))]
        words += (part * 9)[: rng.randint(1, 9 * len(part))]
        if rng.random() < 0.2:
            words += words[-rng.randint(1, len(words)) :] * 3
    return words


def test_runs_equal_a_plain_search():
    rng, found = random.Random(5), 0
    for _ in range(300):
        words = _sequence(rng)
        runs = [tuple(r) for r in find_runs(mixed(np.array(words, dtype=np.uint64) + np.uint64(1)))]
        assert runs == _plain_runs(words)
        found += len(runs)
    assert found > 300


def test_digests_of_odd_rows(spark):
    rng = random.Random(6)
    texts = [None, "", " \t", "one", "a a a a a", "a a a a a a", "no no no no no no no end", "é b " * 8, "x y\n" * 3 + "x"]
    texts += [" ".join(f"w{w}" for w in _sequence(rng)) for _ in range(20)]
    rows = [*enumerate(texts), (6, texts[6]), (None, texts[7])]
    docs = spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, text string, runs string")
    key = lambda r: tuple((x is not None, x) for x in r)
    got = sorted((tuple(r) for r in run_digests(collapse_runs(docs)).collect()), key=key)
    assert got == sorted((_row(*r) for r in rows), key=key)


def test_very_long_text_of_one_word(spark):
    docs = spark.createDataFrame([(1, "la " * 200_000)], "doc_id long, text string")
    row = collapse_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, 200_000, 1)]
    assert row.collapsed == "la"


def test_empty_table(spark):
    assert run_digests(collapse_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
