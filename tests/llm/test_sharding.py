"""Sharding: every row once, equal texts together, gapless slots, tight balance."""

from __future__ import annotations

import random
import zlib

import pytest

from mizan.llm.sharding import difference, shard_by_bytes


def test_differencing_is_tighter_than_greedy():
    rng = random.Random(7)
    sizes = [rng.randint(1, 10_000) for _ in range(2_000)]
    places = difference([[s] + [0] * 7 for s in sizes], 8)
    totals = [0] * 8
    for s, at in zip(sizes, places):
        assert sorted(at) == list(range(8))
        totals[at[0]] += s
    greedy = [0] * 8
    for s in sorted(sizes, reverse=True):
        greedy[greedy.index(min(greedy))] += s
    assert sum(totals) == sum(sizes)
    assert max(totals) - min(totals) <= max(greedy) - min(greedy)


@pytest.mark.parametrize("block_rows", [50_000, 40])
def test_shards(spark, block_rows):
    rng = random.Random(8)
    texts = ["é" * rng.randint(0, 400) + str(rng.randint(0, 300)) for _ in range(900)] + [None, "", "", "x" * 300_000]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(None, "q", "s"), (1, texts[1], "s"), (1, texts[1], "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(4)
    got = shard_by_bytes(docs, shards=4, block_rows=block_rows).toPandas()
    assert len(got) == len(rows)
    want = sorted((-1 if i is None else i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert sorted(zip(got.doc_id.fillna(-1).astype(int), got["size"], got.text_crc32)) == want
    assert (got.groupby(["size", "text_crc32"]).shard.nunique() == 1).all()
    for _, own in got.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    totals = got.groupby("shard")["size"].sum()
    rest = totals[totals < 300_000]
    assert rest.max() - rest.min() < 3_000


def test_empty_table(spark):
    assert shard_by_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
