"""Removal of repeated strings against brute force over all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from mizan.llm import joins, repeats
from mizan.llm.repeats import remove_repeats, repeat_digests


def _plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def _corpus(rng, length):
    """Made-up texts: shared passages, near copies with edits, repeats within a text and plain runs."""
    word = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    passages = [word(rng.randint(length - 3, 4 * length)) for _ in range(8)]
    texts = [None, "", "short", "z" * (5 * length), "xy" * (2 * length), "z" * length, word(length), word(length - 1)]
    for _ in range(60):
        parts = [word(rng.randint(0, 2 * length))]
        for _ in range(rng.randint(0, 3)):
            p = list(rng.choice(passages))
            for _ in range(rng.choice([0, 0, 1, 2])):
                p[rng.randrange(len(p))] = rng.choice("QRS")
            parts += ["".join(p[rng.choice([0, 0, 5]) :]), word(rng.randint(0, 9))]
        texts.append("".join(parts))
    return texts + texts[10:13]


@pytest.mark.parametrize(("length", "core", "broadcast_rows", "block"), [(40, 12, 1_000_000, 1 << 20), (40, 40, 0, 1 << 20), (60, 9, 0, 100)])
def test_equals_brute_force(spark, monkeypatch, length, core, broadcast_rows, block):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    texts = _corpus(random.Random(length + core), length)
    if block < 1 << 20:
        # Blocks only matter inside tasks, so this is checked without Spark.
        monkeypatch.setattr(repeats, "BLOCK", block)
        for t in texts:
            data = (t or "").encode()
            starts = [s for r in repeats.ranges_of(data, length, core) for a, b in zip(r[3], r[4]) for s in range(a, b + 1)]
            assert starts == list(range(max(0, len(data) - length + 1)))
        return
    ids = [*range(len(texts) - 2), 3, None]
    docs = spark.createDataFrame([(i, t, "k") for i, t in zip(ids, texts)], "doc_id long, text string, kept string").repartition(3)
    got = repeat_digests(remove_repeats(docs, length, core)).collect()
    want = [(-1 if i is None else i, *p) for i, p in zip(ids, _plain(texts, length))]
    assert sorted((-1 if r.doc_id is None else r.doc_id, *r[1:]) for r in got) == sorted(want)


def test_default_length_equals_brute_force(spark):
    """Made-up texts with shared passages just below, at and above the default 400 bytes."""
    rng = random.Random(9)
    words = lambda n: " ".join("".join(rng.choice("abcdefghé") for _ in range(rng.randint(2, 9))) for _ in range(n))
    passages = [words(200)[:size] for size in (398, 399, 400, 401, 640, 900)]
    texts = [f"{words(60)} {rng.choice(passages)} {words(rng.randint(0, 90))}" for _ in range(60)] + passages + [words(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = sorted(tuple(r) for r in repeat_digests(remove_repeats(docs)).collect())
    want = [(i, *p) for i, p in enumerate(_plain(texts, 400))]
    assert got == want
    assert 20 < sum(r[2] > 0 for r in want) < len(want)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
