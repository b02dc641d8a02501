"""Groups by shingle similarity against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from mizan.llm import joins, minmax
from mizan.llm.minmax import shingle_set, similar_groups


def _plain_set(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def _plain_groups(rows, percent=80):
    """Per row: set size, component id and whether the row is kept."""
    sets = [_plain_set(t) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and label[i] != label[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    lowest = {}
    for (i, _), x in zip(rows, label):
        if i is not None:
            lowest[x] = min(i, lowest.get(x, i))
    return [(i, len(s), lowest.get(x), lowest.get(x) in (i, None)) for (i, _), s, x in zip(rows, sets, label)]


def _edited(words, share, rng):
    return [rng.choice("uvwxyz") * 3 + str(rng.randrange(99)) if rng.random() < share else w for w in words]


def _corpus(rng):
    """Made-up texts: groups of near copies with few or many edits, and unrelated texts with a common passage."""
    texts = [None, "", " \n", "One", "one", "one two", "ONE\ttwo", "two one", "é É", "É é", "a b c d e f g h i j k", "a b c d e f g h i j k l"]
    common = [f"c{i}" for i in range(60)]
    for size in (90, 12, 5, 3, 2, 2, 2):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randint(15, 250))]
        texts += [" ".join(_edited(base, rng.choice([0, 0.01, 0.03, 0.06, 0.1]), rng)) for _ in range(size)]
    texts += [" ".join(common + [f"w{rng.randrange(400)}" for _ in range(40)]) for _ in range(40)]
    return texts


@pytest.mark.parametrize(("seed", "block_sets", "broadcast_rows"), [(1, 512, 1_000_000), (2, 4, 0)])
def test_groups_equal_all_pairs(spark, monkeypatch, seed, block_sets, broadcast_rows):
    monkeypatch.setattr(minmax, "BLOCK_SETS", block_sets)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(seed)
    texts = _corpus(rng)
    ids = rng.sample(range(1000), len(texts))
    rows = [*zip(ids, texts), (ids[20], texts[20]), (None, texts[25]), (None, "nothing like it here"), (None, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string").repartition(3)
    key = lambda r: tuple((x is not None, x) for x in r)
    got = sorted((tuple(r) for r in similar_groups(docs).collect()), key=key)
    want = _plain_groups(rows)
    assert got == sorted(want, key=key)
    assert 5 < len({r[2] for r in want}) < len(want) - 40


def test_set_of_a_very_long_text_in_blocks(monkeypatch):
    rng = random.Random(3)
    text = " ".join(rng.choice("abcdé") * rng.randint(1, 9) for _ in range(5000)) + " " + "x" * 3000 + "  end"
    whole = shingle_set(text)
    assert len(whole) == len(_plain_set(text))
    monkeypatch.setattr("mizan.llm.words._BLOCK", 100)
    assert np.array_equal(shingle_set(text), whole)


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
