"""Packs tokenised documents into fixed-length training sequences.

Best-fit decreasing: documents longer than a sequence are first cut into full
windows; the rest, longest first, each go to the open window with the least
room that still holds them, found by a tree over remaining room.

Every task packs the documents it reads, so no text is shuffled, and what is
left open at the end of a task is at most a few windows. Memory is bounded by
`pool_tokens`, whatever the size of a partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizan.llm.tokens import encoder

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
)


class OpenWindows:
    """Open windows by remaining room, with the tightest fit found in logarithmic time.

    A complete binary tree over rooms 0..capacity; a node tells whether any
    window below it is open.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node >>= 1

    def add(self, window: int, room: int) -> None:
        self._windows[room].append(window)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (window, room) with the least room of at least `need`."""
        node = need + self._leaves
        if not self._count[node]:
            # Up to the first subtree of larger rooms that has a window, then down its left side.
            while node > 1 and (node & 1 or not self._count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node *= 2
                if not self._count[node]:
                    node += 1
        room = node - self._leaves
        self._change(room, -1)
        return self._windows[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int], int]:
    """Window and offset of each item, and the number of windows; no item exceeds capacity."""
    windows, offsets, used = [0] * len(lengths), [0] * len(lengths), 0
    free = OpenWindows(capacity)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = free.take(lengths[i])
        if found is None:
            found = (used, capacity)
            used += 1
        window, room = found
        windows[i], offsets[i] = window, capacity - room
        if room > lengths[i]:
            free.add(window, room - lengths[i])
    return windows, offsets, used


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    sequence_length: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    pool_tokens: int = 4_000_000,
) -> DataFrame:
    """Pack all documents into sequences of at most `sequence_length` tokens.

    `vocabulary` is the path of a byte-level BPE vocabulary file that every
    executor can open. A document is its text's ids followed by `end_id`; a null
    or empty text is that one id. Returns one row per piece: doc_id, start (ids
    of the document before it), length, doc_tokens, sequence_id, offset within
    the sequence (without gaps from 0) and token_ids (little-endian unsigned
    32-bit integers). Every id of every row lies in exactly one piece; repeated
    rows and rows without an id are packed like any other. An empty table gives
    no rows. Other input columns are ignored.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary).ids
        next_id = TaskContext.get().partitionId() << 36
        pool: list[tuple] = []
        held = 0

        def rows(pieces: list[tuple]) -> pd.DataFrame:
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
            return pd.DataFrame(pieces, columns=names).astype({"doc_id": "Int64"})

        def packed() -> list[tuple]:
            nonlocal next_id
            windows, offsets, used = best_fit_decreasing([p[2] for p in pool], sequence_length)
            out = [(*p[:4], next_id + w, o, p[4]) for p, w, o in zip(pool, windows, offsets)]
            next_id += used
            return out

        for batch in batches:
            full: list[tuple] = []
            out_tokens = 0
            for doc, text in zip(batch["doc"], batch["text"]):
                doc = None if pd.isna(doc) else int(doc)
                ids = np.append(encode(text or ""), np.uint32(end_id)).astype("<u4")
                n = len(ids)
                cut = n - n % sequence_length
                for start in range(0, cut, sequence_length):
                    full.append((doc, start, sequence_length, n, next_id, 0, ids[start : start + sequence_length].tobytes()))
                    next_id += 1
                if cut < n:
                    pool.append((doc, cut, n - cut, n, ids[cut:].tobytes()))
                    held += n - cut
                out_tokens += cut
                if held > pool_tokens:
                    yield rows(packed())
                    pool, held = [], 0
                if out_tokens > pool_tokens:
                    yield rows(full)
                    full, out_tokens = [], 0
            if full:
                yield rows(full)
        if pool:
            yield rows(packed())

    read = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return read.mapInPandas(pack, PIECE_SCHEMA)
