"""SimHash near-duplicate groups by pigeonring filtering.

A fingerprint is cut into segments that form a ring. If two fingerprints differ
in at most D of their bits, some chain of consecutive segments stays within a
proportional budget of differences at every length: after l of m segments, at
most l * D / m. While that budget is below one difference, the segments must be
equal, so fingerprints that share no such stretch with another one are pruned.
The rest get the full check: two fingerprints are within D bits exactly if some
value lies within D / 2 bits of both, so they meet under that value and are
linked to its smallest member. No pairs are formed, however many fingerprints
are alike, and copies count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizan.operators.graph import connected_components
from mizan.session import checkpoint_dir

BITS = 64
SEGMENTS = 16
HASH_SEED = 42
_CHUNK = 65_536


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit fingerprint: a bit is 1 if set in over half the hashes of the text's word shingles.

    A-Z count as lower case; words end at ASCII white space. Repeated shingles
    count each time. A text of fewer words is one shingle; one without words gives 0.
    """
    # Bytes methods treat ASCII letters and ASCII white space only.
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    span = min(shingle_words, len(words))
    stops = ends[span - 1 :].tolist()
    starts = [0, *(ends[: len(stops) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(stops), _CHUNK):
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at : at + _CHUNK], stops[at : at + _CHUNK])]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(stops)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc"], "fp": values.view(np.int64)})

    read = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return read.mapInPandas(hashed, "doc_id long, fp long")


def _chains(fp: Column, equal_segments: int) -> Column:
    """One key for each place of the ring: the place and the segments that must be equal there."""
    width = BITS // SEGMENTS
    kept = (1 << (width * equal_segments)) - 1
    keys = []
    for place in range(SEGMENTS):
        turned = fp
        if place:
            turned = F.shiftleft(fp, width * place).bitwiseOR(F.shiftrightunsigned(fp, BITS - width * place))
        keys.append(F.struct(F.lit(place).alias("place"), turned.bitwiseAND(F.lit(kept)).alias("segments")))
    return F.array(*keys)


def _near(fp: Column, radius: int) -> Column:
    """Every value within `radius` bits of fp."""
    masks = [reduce(lambda a, b: a | 1 << b, bits, 0) for r in range(radius + 1) for bits in combinations(range(BITS), r)]
    signed = np.array(masks, dtype=np.uint64).view(np.int64).tolist()
    return F.array(*[fp.bitwiseXOR(F.lit(m)) for m in signed])


def _meeting(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key another node has too, with the key's smallest node."""
    shared = rows.groupBy(key).agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first <> last")
    return rows.join(shared.select(key, "first"), key)


def link_fingerprints(nodes: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (src, dst) that connect all nodes whose fingerprints differ in at most `max_distance` bits.

    `nodes` holds (node, fp), each fingerprint once. `max_distance` is even, 0 to 4.
    """
    if max_distance not in (0, 2, 4):
        raise ValueError("max_distance must be 0, 2 or 4")
    if max_distance:
        equal = -(-SEGMENTS // max_distance) - 1
        chained = nodes.select("node", "fp", F.explode(_chains(F.col("fp"), equal)).alias("chain"))
        nodes = _meeting(chained, "chain").select("node", "fp").distinct()
    near = nodes.select("node", F.explode(_near(F.col("fp"), max_distance // 2)).alias("value"))
    return _meeting(near, "value").filter("node <> first").select(F.col("node").alias("src"), F.col("first").alias("dst"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents connected by fingerprints at most `max_distance` bits apart.

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest id reachable over such links, itself included.
    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows each give a row. A row without an id joins the group of rows
    with an equal fingerprint or, if there are none, has a null component_id. Other input
    columns are ignored. An empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    nodes = marked.filter("doc_id IS NOT NULL").groupBy("fp").agg(F.min("doc_id").alias("node")).checkpoint()
    groups = connected_components(link_fingerprints(nodes, max_distance))
    named = (
        nodes.join(groups, nodes["node"] == groups["vertex"], "left")
        .select(F.col("fp").alias("named_fp"), F.coalesce("component", "node").alias("component_id"))
        .checkpoint()
    )
    return marked.join(named, marked["fp"] == named["named_fp"], "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
