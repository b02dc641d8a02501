"""Removes byte strings that occur more than once in a corpus, exactly.

Every string of `length` bytes (a window) has an anchor: the place inside it
where a hash of the next bytes is lowest. Equal windows have their anchor at the
same distance, so only windows whose anchors begin with equal bytes can be
equal. Neighbouring windows share an anchor and form a range. Ranges are grouped
by the bytes that all their windows contain:

- ranges equal from end to end are copies, and all their windows are repeated;
- a range alone in its group has no repeated window;
- where different ranges meet, one of each kind is split into smaller ranges,
  which are grouped again, until a range is a single window.

So the sort by suffix is replaced by recursive grouping, which touches every
byte once and carries on only with the borders of repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizan.llm.joins import small_side
from mizan.session import checkpoint_dir

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_PLACE_BITS = np.uint64(21)
RANGE_SCHEMA = "doc long, core long, whole long, at int, first int, last int"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A value for each byte, and powers of the base and of its inverse modulo 2**64."""

    def up_to(base: int) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return _mix(np.arange(1, 257, dtype=np.uint64)), up_to(_BASE), up_to(pow(_BASE, -1, 1 << 64))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbours."""
    n = len(x) - width + 1
    rows = np.concatenate([x, np.full(-len(x) % width, np.iinfo(x.dtype).max, dtype=x.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def ranges_of(data: bytes, length: int, core: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Ranges of windows with one anchor: (core hash, hash of the whole range, anchor, first and last start).

    Long texts are taken in blocks, which only splits ranges.
    """
    width = length - core + 1
    for begin in range(0, len(data) - length + 1, BLOCK):
        block = np.frombuffer(data, dtype=np.uint8)[begin : begin + BLOCK + length - 1]
        n = len(block)
        size = 1 << n.bit_length()
        values, powers, inverse = _powers(size)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values[block] * powers[:n], dtype=np.uint64, out=sums[1:])
        hashes = _mix((sums[core:] - sums[:-core]) * inverse[: n - core + 1])
        # Of equal hashes the last place wins: places count down in the low bits.
        low = np.uint64((1 << int(_PLACE_BITS)) - 1)
        places = low - np.arange(len(hashes), dtype=np.uint64)
        anchors = (low - (_sliding_min((hashes & ~low) | places, width) & low)).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1])
        last = np.append(first[1:] - 1, len(anchors) - 1)
        at = anchors[first]
        whole = (sums[last + length] - sums[first]) * inverse[first]
        shape = (at - first).astype(np.uint64) * np.uint64(1 << 20) + (last - first).astype(np.uint64)
        yield hashes[at].view(np.int64), _mix(whole ^ _mix(shape)).view(np.int64), at + begin, first + begin, last + begin


def _split(data: bytes, at: int, first: int, last: int, length: int, unit: int) -> Iterator[tuple[int, int, int, int]]:
    """Split a range where the distance to its anchor is a multiple of `unit`: (core, whole, first, last)."""
    for cell in range((at - last) // unit, (at - first) // unit + 1):
        near, far = at - cell * unit, at - cell * unit - unit + 1
        a, b = max(first, far), min(last, near)
        core = xxhash.xxh64_intdigest(data[near : far + length], cell)
        whole = xxhash.xxh64_intdigest(data[a : b + length], (at - a) * unit + b - a + 1)
        yield core - (1 << 63), whole - (1 << 63), a, b


def _settled(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges that have a copy, and one range of each kind where different kinds share their core."""
    shared = ranges.groupBy("core").agg(
        F.count(F.lit(1)).alias("n"), (F.min("whole") != F.max("whole")).alias("mixed")
    ).filter("n > 1").select("core", "mixed").checkpoint()
    met = ranges.join(small_side(shared), "core").checkpoint()
    kinds = met.groupBy("core", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.max("mixed").alias("mixed"), F.min(F.struct("doc", "at", "first", "last")).alias("one")
    ).checkpoint()
    copied = met.join(small_side(kinds.filter("n > 1").select("core", "whole").checkpoint()), ["core", "whole"])
    return copied.select("doc", "first", "last"), kinds.filter("mixed").select("one.*")


def _merged(spans: Column) -> Column:
    """Sorted (start, end) spans with touching ones joined."""
    kind = "array<struct<start:int,end:int>>"
    state = F.struct(F.array().cast(kind).alias("done"), F.lit(-1).alias("start"), F.lit(-1).alias("end"))

    def close(s: Column) -> Column:
        own = F.array(F.struct(s["start"].alias("start"), s["end"].alias("end")))
        return F.when(s["end"] < 0, s["done"]).otherwise(F.concat(s["done"], own))

    def add(s: Column, x: Column) -> Column:
        joins = (s["end"] >= 0) & (x["start"] <= s["end"])
        return F.struct(
            F.when(joins, s["done"]).otherwise(close(s)).alias("done"),
            F.when(joins, s["start"]).otherwise(x["start"]).alias("start"),
            F.when(joins, F.greatest(s["end"], x["end"])).otherwise(x["end"]).alias("end"),
        )

    return F.aggregate(spans, state, add, close)


def remove_repeats(
    docs: DataFrame, length: int = 400, core: int = 145, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts anywhere else.

    Returns one row per input row: doc_id, n_bytes, removed (array of start and
    end of the maximal removed runs, in bytes) and kept (the other bytes; a cut
    may fall inside a character). Strings never cross texts; they may overlap
    and repeat within one text; all are judged on the input. `core` is how many bytes
    equal windows must share around their anchor; it changes speed, not results.
    Null and empty texts have no bytes. Repeated rows are repeats of each other. Rows without
    an id are treated like any other. Other columns are ignored. An empty table
    gives no rows.
    """
    if not 0 < core <= length:
        raise ValueError("core must be between 1 and length")
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("data")).withColumn(
        "doc", F.xxhash64("data", "doc_id")
    )

    def anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["core", "whole", "at", "first", "last"]
        for batch in batches:
            found = [(doc, r) for doc, data in zip(batch["doc"], batch["data"]) for r in ranges_of(bytes(data), length, core)]
            if found:
                columns = {name: np.concatenate([r[i] for _, r in found]) for i, name in enumerate(names)}
                yield pd.DataFrame({"doc": np.repeat([d for d, _ in found], [len(r[0]) for _, r in found]), **columns})

    def split_by(unit: int):
        def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [
                    (doc, c, w, r["at"], a, b)
                    for doc, data, ranges in zip(batch["doc"], batch["data"], batch["ranges"])
                    for r in ranges
                    for c, w, a, b in _split(data, r["at"], r["first"], r["last"], length, unit)
                ]
                yield pd.DataFrame(rows, columns=["doc", "core", "whole", "at", "first", "last"])

        return split

    repeated = []
    ranges = read.select("doc", "data").filter(F.octet_length("data") >= length).mapInPandas(anchored, RANGE_SCHEMA)
    for unit in (16, 1, None):
        copies, rest = _settled(ranges)
        repeated.append(copies)
        if unit:
            # Ranges of one document, at most one for each of its bytes.
            parts = rest.groupBy("doc").agg(F.collect_list(F.struct("at", "first", "last")).alias("ranges")).checkpoint()
            texts = read.select("doc", "data").join(small_side(parts, "ranges"), "doc")
            ranges = texts.mapInPandas(split_by(unit), RANGE_SCHEMA).checkpoint()

    spans = F.sort_array(F.collect_set(F.struct(F.col("first").alias("start"), (F.col("last") + length).alias("end"))))
    removed = reduce(DataFrame.unionByName, repeated).groupBy("doc").agg(_merged(spans).alias("removed")).checkpoint()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = []
            for data, runs in zip(batch["data"], batch["removed"]):
                starts = [0, *(r["end"] for r in runs)]
                ends = [*(r["start"] for r in runs), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(starts, ends)))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_bytes": [len(d) for d in batch["data"]], "removed": batch["removed"], "kept": kept,
            })

    kind = "array<struct<start:int,end:int>>"
    joined = read.join(small_side(removed, "removed"), "doc", "left").select(
        "doc_id", "data", F.coalesce("removed", F.array().cast(kind)).alias("removed")
    )
    return joined.mapInPandas(cut, f"doc_id long, n_bytes long, removed {kind}, kept binary")


def repeat_digests(cleaned: DataFrame) -> DataFrame:
    """Counts and a digest of `remove_repeats`: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
