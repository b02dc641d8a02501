"""What the jobs return for whole tables, worked out again document by document."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from mizan.llm import jobs


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}


def test_pieces_hold_all_ids_and_fill_sequences_without_gaps(spark, sf0001, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.vocabulary_path())
    ids = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], dtype="<u4") for i, t in texts.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_documents(spark, sf0001).collect():
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for found, total in [(pieces[i], len(ids[i])) for i in ids] + [(s, None) for s in sequences.values()]:
        at = 0
        for start, length in sorted(found):
            assert start == at and length > 0
            at += length
        assert at == total if total is not None else at <= jobs.SEQUENCE_LENGTH


def test_contamination_equals_a_plain_search(spark, sf0001, texts):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect():
        w = words(r.text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i : i + 13])].add(str(r.item_id))
    lengths = {len(w) for w in windows}
    want = {}
    for doc_id, text in texts.items():
        w, hit, items = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        want[doc_id] = (len(w), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(w))
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in jobs.benchmark_contamination(spark, sf0001).collect()}
    assert got == want
    assert any(r[-1] for r in want.values())


def test_shards_have_near_equal_bytes_and_equal_texts_together(spark, sf0001, texts):
    rows = jobs.balanced_shards(spark, sf0001).collect()
    shards, places = defaultdict(list), defaultdict(set)
    for r in rows:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, crc32(data), "bytes", None)
        shards[r.shard].append(r)
        places[data].add(r.shard)
    assert len(rows) == len(texts) and set(shards) == set(range(jobs.SHARDS))
    assert all(len(p) == 1 for p in places.values())
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())
    sizes = [sum(r.size for r in own) for own in shards.values()]
    assert max(sizes) - min(sizes) <= max(r.size for r in rows)


def test_main_texts_count_their_characters(spark, sf0001):
    rows = jobs.main_texts(spark, sf0001).collect()
    assert rows and all(r.n_chars == len(r.text) for r in rows)
