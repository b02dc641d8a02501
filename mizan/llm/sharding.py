"""Balanced shards of indivisible groups by Karmarkar-Karp differencing.

A partial partition holds one load per shard. Differencing repeatedly takes the
two partial partitions with the largest spread and joins them oppositely
ordered, heaviest load to lightest. Groups are differenced in blocks inside
tasks; each block leaves one partial partition, and these few are differenced
the same way to a final one. Only `shards` numbers per block leave the tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mizan.session import checkpoint_dir

GROUP_KEY = ["size", "text_crc32", "text_hash"]


def difference(loads: list[list[int]], shards: int) -> list[list[int]]:
    """Shard of each load of each partial partition (lists of `shards` loads), evenly balanced.

    Returns, for each input list, the shard that each of its places goes to.
    """
    heap, nodes = [], []
    for i, own in enumerate(loads):
        order = sorted(range(shards), key=lambda s: -own[s])
        ranked = [own[s] for s in order]
        nodes.append((None, order))
        heap.append((ranked[-1] - ranked[0], i, ranked))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, first = heapq.heappop(heap)
        _, b, second = heapq.heappop(heap)
        joined = [x + y for x, y in zip(first, reversed(second))]
        order = sorted(range(shards), key=lambda s: -joined[s])
        ranked = [joined[s] for s in order]
        nodes.append(((a, b), order))
        heapq.heappush(heap, (ranked[-1] - ranked[0], len(nodes) - 1, ranked))
    out: list[list[int]] = [[] for _ in loads]
    if not loads:
        return out
    # Walk back down: `place[r]` is the final shard of the load ranked r in this node.
    stack = [(heap[0][1], list(range(shards)))]
    while stack:
        node, place = stack.pop()
        parents, order = nodes[node]
        at = [0] * shards
        for rank, s in enumerate(order):
            at[s] = place[rank]
        if parents is None:
            out[node] = at
        else:
            stack.append((parents[0], at))
            stack.append((parents[1], at[::-1]))
    return out


def _blocks(groups: DataFrame, shards: int, block_rows: int) -> DataFrame:
    """Add block and place (the shard within its block) to each group."""

    def differenced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        held: list[pd.DataFrame] = []

        def settled() -> pd.DataFrame:
            rows = pd.concat(held, ignore_index=True)
            loads = [[int(n)] + [0] * (shards - 1) for n in rows["total"]]
            return rows.assign(block=block, place=[at[0] for at in difference(loads, shards)])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= block_rows:
                yield settled()
                held, block = [], block + 1
        if held:
            yield settled()

    schema = "size long, text_crc32 long, text_hash long, total long, block long, place int"
    return groups.select(*GROUP_KEY, "total").mapInPandas(differenced, schema)


def shard_by_bytes(
    docs: DataFrame,
    shards: int = 16,
    block_rows: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Put documents into shards of near equal bytes; equal texts stay together.

    A row's size is the UTF-8 bytes of its text plus 1 (null: 1). Returns one
    row per input row: doc_id, size, text_crc32 (unsigned), shard and slot (its
    place in the shard, gapless from 0). Rows with a null id and repeated rows
    are placed like any other. If one text's copies outweigh a fair share, they
    fill a shard of their own. Other input columns are ignored. An empty table
    gives no rows.

    The driver sees `shards` loads for every `block_rows` distinct texts.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    groups = rows.groupBy(*GROUP_KEY).agg(F.sum("size").alias("total"))
    # A checkpoint fixes the blocks: a recomputed shuffle could deal groups anew.
    placed = _blocks(groups, shards, block_rows).checkpoint()
    loads: dict[int, list[int]] = {}
    for r in placed.groupBy("block", "place").agg(F.sum("total").alias("total")).toLocalIterator():
        loads.setdefault(r["block"], [0] * shards)[r["place"]] = r["total"]
    blocks = sorted(loads)
    final = difference([loads[b] for b in blocks], shards)
    shard_of = spark.createDataFrame(
        [(b, p, s) for b, at in zip(blocks, final) for p, s in enumerate(at)], "block long, place int, shard int"
    )
    groups_placed = placed.join(shard_of, ["block", "place"]).select(*GROUP_KEY, "shard")
    return _with_slots(rows.join(groups_placed, GROUP_KEY).select("doc_id", "size", "text_crc32", "shard"))


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0, in many tasks: by bucket, then by the rows of earlier buckets."""
    spread = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(4096)).cast("int")).checkpoint()
    counts = spread.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")
    numbered = spread.withColumn("rank", F.row_number().over(within) - 1)
    return numbered.join(F.broadcast(starts), ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("rank")).alias("slot")
    )
