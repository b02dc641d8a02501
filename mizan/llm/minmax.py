"""Near-duplicate groups by word-shingle similarity, found with min-max hashing.

Each permutation of the shingle hashes gives two signature values, the smallest
and the largest, so a signature takes half as many hash evaluations as it has
values. Values are joined into bands; sets that agree on a whole band meet in a
bucket. Buckets only propose links: each link is confirmed on the full sets.
A pair with a similarity of exactly 0.8 shares a band but for 3 in 10 million.

Pairs within a bucket are never listed. First each set is compared with one
leader that it met, then each group with a few, which joins groups of near copies
however large they are. Where different groups still stand in one bucket, the
smaller ones are compared with all its members, many at a time. So every link
that a bucket proposes and that could join two groups is examined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizan.llm.joins import small_side
from mizan.llm.words import mixed, word_hashes
from mizan.operators.graph import connected_components
from mizan.session import checkpoint_dir, free_unused_files

BANDS = 64
BAND_VALUES = 7
PERMUTATIONS = BANDS * BAND_VALUES // 2
# Leaders that each group is compared with after the first one.
LEADERS = 8
# Sets in a block of exhaustive comparisons; a text counts once more for each BLOCK_TEXT bytes.
BLOCK_SETS = 512
BLOCK_TEXT = 8192
_CHUNK = 2048
_FIRST, _SECOND = mixed(np.array([1, 2], dtype=np.uint64)) | np.uint64(1)
_FACTORS = mixed(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_PLACES = mixed(np.arange(1, BAND_VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct two-word shingles of a text.

    A-Z count as lower case; words end at ASCII white space. A text of one word is
    one shingle; one without words has none.
    """
    # Bytes methods treat ASCII letters only.
    words = word_hashes((text or "").encode("utf-8", "replace").lower())
    if len(words) < 2:
        return words
    shingles = np.sort(mixed(words[:-1] * _FIRST + mixed(words[1:] * _SECOND)))
    return shingles[np.diff(shingles, prepend=~shingles[:1]) != 0]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each band of the signature of smallest and largest permuted hashes."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint32).max, dtype=np.uint32)
    high = np.zeros(PERMUTATIONS, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), _CHUNK):
        permuted = np.multiply.outer(_FACTORS, short[at : at + _CHUNK])
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    bands = np.concatenate([low, high]).reshape(BANDS, BAND_VALUES).astype(np.uint64)
    return mixed((mixed(bands + np.uint64(1)) * _PLACES).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, row, n_shingles, node, bands) of every row.

    `row` is a hash of id and text. `node` tells different shingle sets apart and
    is null for an empty one; `bands` holds a key for each band.
    """

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t) for t in batch["text"]]
            nodes = [int(mixed(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else None for s in sets]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "row": batch["row"], "n_shingles": [len(s) for s in sets],
                "node": pd.array(nodes, dtype="Int64"), "bands": [band_keys(s).view(np.int64) if len(s) else None for s in sets],
            })

    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    read = read.withColumn("row", F.xxhash64("text", "doc_id"))
    return read.mapInPandas(signed, "doc_id long, row long, n_shingles long, node long, bands array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The (a_group, b_group) of those pairs (a, b) whose full shingle sets are similar enough."""

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, theirs = None, np.empty(0, dtype=np.uint64)
        for batch in batches:
            linked = []
            for b, a_text, b_text in zip(batch["b"], batch["a_text"], batch["b_text"]):
                if b != last:
                    last, theirs = b, shingle_set(b_text)
                own = shingle_set(a_text)
                both = np.sort(np.concatenate([own, theirs]))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield batch.loc[linked, ["a_group", "b_group"]]

    # Leaders may meet very many partners: as plain joins, both can be split where they are uneven.
    own = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("a_text")), "a")
    both = own.join(texts.select(F.col("node").alias("b"), F.col("text").alias("b_text")), "b")
    return both.mapInPandas(compared, "a_group long, b_group long").distinct()


def _regrouped(members: DataFrame, joined: DataFrame) -> DataFrame:
    """Members of buckets with new groups; `joined` holds (vertex, component)."""
    named = small_side(joined.checkpoint().withColumnRenamed("vertex", "group"))
    return members.join(named, "group", "left").select("bucket", "node", F.coalesce("component", "group").alias("group"))


def _followed(links: DataFrame) -> DataFrame:
    """(vertex, component) that goes up to four links from group to leader; each group has one leader at most."""
    steps = links.select(F.col("a_group").alias("vertex"), F.col("b_group").alias("component"))
    for _ in range(2):
        ahead = small_side(steps.select(F.col("vertex").alias("component"), F.col("component").alias("next")))
        steps = steps.join(ahead, "component", "left").select("vertex", F.coalesce("next", "component").alias("component"))
    return steps


def _unsettled(members: DataFrame, group: str = "group") -> DataFrame:
    """Members of buckets where different groups stand."""
    varied = members.groupBy("bucket").agg(F.min(group).alias("low"), F.max(group).alias("high")).filter("low <> high")
    return members.join(varied.select("bucket"), "bucket").checkpoint()


def _leader_pairs(members: DataFrame, count: int) -> DataFrame:
    """For each group, pairs with up to `count` leaders that its members met."""
    leaders = members.groupBy("bucket").agg(
        F.min(F.struct(F.xxhash64("node", F.lit(count)).alias("order"), "node", "group")).alias("leader")
    )
    met = members.join(leaders, "bucket").filter(F.col("group") != F.col("leader.group"))
    chosen = met.groupBy("group", F.pmod("leader.order", F.lit(count))).agg(F.min(F.struct("leader", "node")).alias("one"))
    return chosen.select(
        F.col("one.node").alias("a"), F.col("one.leader.node").alias("b"),
        F.col("group").alias("a_group"), F.col("one.leader.group").alias("b_group"),
    )


def _blocks(members: DataFrame, texts: DataFrame) -> DataFrame:
    """(block, part, node, group, asks): who must be compared with whom.

    In each bucket, all members outside its largest group ask. Those who ask are put into
    blocks, mostly with others who met the same group, and each block meets all
    members of its buckets, in parts of bounded size.
    """
    largest = members.groupBy("bucket", "group").count().groupBy("bucket").agg(F.max(F.struct("count", "group")).alias("top"))
    asking = members.join(largest, "bucket").filter(F.col("group") != F.col("top.group")).checkpoint()
    homes = asking.groupBy("node", "group").agg(F.max("top.group").alias("home")).checkpoint()
    sized = homes.join(homes.groupBy("home").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("chunks")), "home")
    chunk = F.pmod(F.xxhash64("node"), "chunks")
    block = F.pmod(F.xxhash64("home", chunk), F.lit(homes.count() // BLOCK_SETS + 1)).alias("block")
    askers = sized.select("node", "group", block).checkpoint()
    where = asking.select("bucket", "node").join(askers.select("node", "block"), "node").select("bucket", "block").distinct()
    visitors = members.join(where, "bucket").select("node", "group", "block").distinct()
    visitors = visitors.join(texts.select("node", (F.octet_length("text") / BLOCK_TEXT + 1).alias("weight")), "node").checkpoint()
    parts = small_side(visitors.groupBy("block").agg(F.ceil(F.sum("weight") / BLOCK_SETS).alias("parts")).checkpoint())
    visits = visitors.join(parts, "block").select(
        "block", F.pmod(F.xxhash64("node"), "parts").alias("part"), "node", "group", F.lit(False).alias("asks")
    )
    asked = askers.join(parts, "block").select(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "node", "group", F.lit(True).alias("asks")
    )
    return visits.unionByName(asked)


def _compared_blocks(blocks: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The (a_group, b_group) of all similar pairs between those who ask and the others of their block."""

    def compared(block: pd.DataFrame) -> pd.DataFrame:
        asking, others = block[block["asks"]], block[~block["asks"]]
        sets = [shingle_set(t) for t in asking["text"]]
        sizes, groups = np.array([len(s) for s in sets]), asking["group"].to_numpy()
        owners, shingles = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        owners, shingles = owners[order], shingles[order]
        links = set()
        for group, text in zip(others["group"], others["text"]):
            own = shingle_set(text)
            first, last = np.searchsorted(shingles, own), np.searchsorted(shingles, own, side="right")
            counts = last - first
            hits = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            shared = np.bincount(owners[hits], minlength=len(sets))
            similar = 100 * shared >= percent * (len(own) + sizes - shared)
            links.update((int(g), group) for g in groups[similar] if g != group)
        return pd.DataFrame(sorted(links), columns=["a_group", "b_group"], dtype="int64")

    return blocks.join(texts, "node").groupBy("block", "part").applyInPandas(compared, "a_group long, b_group long").distinct()


def link_sets(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """(vertex, component) of all sets that are connected by confirmed links.

    `members` holds (bucket, node, group), each node its own group at first;
    `texts` holds (node, text) for these nodes.
    """
    spark = members.sparkSession
    led = _confirmed(_leader_pairs(members, 1), texts, percent).checkpoint()
    members = _unsettled(_regrouped(members, _followed(led)))
    free_unused_files(spark)
    met = _confirmed(_leader_pairs(members, LEADERS), texts, percent).checkpoint()
    free_unused_files(spark)
    members = _unsettled(_regrouped(members, connected_components(met, "a_group", "b_group")))
    free_unused_files(spark)
    links = [led, met]
    links.append(_compared_blocks(_blocks(members, texts), texts, percent).checkpoint())
    free_unused_files(spark)
    return connected_components(reduce(DataFrame.unionByName, links), "a_group", "b_group")


def similar_groups(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents connected by shingle sets of which at least `percent` % is shared.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest
    id reachable over such links, itself included) and kept (whether it is that
    document). The signature is made for a `percent` of 80 or more. Null texts and
    texts without words have no shingles and no links. Rows with equal ids are kept
    or dropped together. A row without an id joins its group; if no row there has
    an id, component_id is null and all its rows are kept. Other input columns are ignored. An
    empty table gives no rows.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be between 80 and 100")
    checkpoint_dir(docs.sparkSession)
    marked = signatures(docs, id_col, text_col).checkpoint()
    sets = marked.filter("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min_by("bands", "row").alias("bands"), F.min("row").alias("row")
    ).checkpoint()
    members = _unsettled(sets.select(F.explode("bands").alias("bucket"), "node"), "node").withColumn("group", F.col("node"))
    compared = sets.join(small_side(members.select("node").distinct().checkpoint()), "node").select("row", "node").checkpoint()
    text_of = docs.select(F.xxhash64(F.col(text_col), F.col(id_col).cast("long")).alias("row"), F.col(text_col).alias("text"))
    texts = text_of.join(small_side(compared), "row").select("node", "text").checkpoint()
    free_unused_files(docs.sparkSession)
    groups = link_sets(members, texts, percent).select(F.col("vertex").alias("node"), F.col("component").alias("group"))
    grouped = sets.select("node", "first_id").join(groups, "node", "left").select(
        "node", "first_id", F.coalesce("group", "node").alias("group")
    ).checkpoint()
    lowest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(lowest, "group").select("node", "component_id")
    alone = F.col("node").isNull()
    return marked.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
