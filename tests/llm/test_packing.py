"""Packing: exact round trip of every token id, gapless sequences, little padding."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from mizan.llm.packing import best_fit_decreasing, pack_documents
from mizan.llm.tokens import encoder

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no byte-level vocabulary")

ODD_TEXTS = [
    None, "", " ", "a", "a", "ß é 中文 🙂   x", "it's we'll I'D", "\n\n  \r\n tab\t\t end  ", "<|endoftext|> in text",
    "x" * 5000, " " * 3000 + "y", "word " * 9000, "1234567 89 &&& ***",
]


def test_ids_equal_the_tokenizers_library():
    reference = Tokenizer.from_file(VOCABULARY)
    for text in ODD_TEXTS[1:]:
        assert encoder(VOCABULARY).ids(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_best_fit_matches_a_plain_search():
    rng = random.Random(1)
    lengths = [rng.randint(1, 50) for _ in range(400)]
    windows, offsets, used = best_fit_decreasing(lengths, 50)
    rooms: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms[rooms.index(min(fits))] -= n
        else:
            rooms.append(50 - n)
    assert used == len(rooms)
    by_window: dict[int, list] = {}
    for n, w, o in zip(lengths, windows, offsets):
        by_window.setdefault(w, []).append((o, n))
    assert sorted(50 - sum(n for _, n in v) for v in by_window.values()) == sorted(rooms)
    for v in by_window.values():
        at = 0
        for o, n in sorted(v):
            assert o == at
            at += n


@pytest.mark.parametrize("pool", [4_000_000, 500])
def test_round_trip(spark, pool):
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "y"), (3, "a", "z"), (3, "a", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string").repartition(3)
    got = pack_documents(docs, VOCABULARY, sequence_length=256, pool_tokens=pool).toPandas()
    reference = Tokenizer.from_file(VOCABULARY)
    for doc_id, text, _ in rows[:3] + rows[5 : len(ODD_TEXTS)]:
        own = got[got.doc_id == doc_id].sort_values("start")
        ids = np.concatenate([np.frombuffer(b, "<u4") for b in own.token_ids])
        assert ids.tolist() == reference.encode(text or "", add_special_tokens=False).ids + [1]
        assert set(own.doc_tokens) == {len(ids)}
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    assert (got.doc_id == 3).sum() == 3 and got.doc_id.isna().sum() == 1
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= 256


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
