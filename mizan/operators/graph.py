"""Connected components of an edge list, by alternating star contractions.

Each pass hooks every vertex's neighbours to the smallest vertex it can see
(first its larger neighbours, then its smaller ones). Paths shorten
geometrically, so a chain of n vertices settles in a number of passes that
grows with the logarithm of n; there is no cap on passes. Minima are partially
aggregated before the shuffle. The neighbours of a component's smallest vertex do meet
under one key, as short rows in joins that Spark can split where they are uneven. Every pass is checkpointed to the shared checkpoint folder, so a lost
executor recomputes one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizan.session import checkpoint_dir


def _hook_larger(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the smallest vertex it sees."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m"))
    return (
        both.filter(F.col("v") > F.col("u"))
        .join(lowest, "u")
        .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
    )


def _hook_smaller(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the smallest of them (u is the larger end)."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(lowest, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Identifies a set of distinct edges."""
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex that has an edge with the smallest vertex of its component.

    Returns (vertex, component). Vertex values must be comparable (strings
    compare in binary order). Edges from a vertex to itself and edges with a
    null end count for nothing.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    current = (
        edges.filter(a != b)
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
        .checkpoint(eager=True)
    )
    before = _fingerprint(current)
    while before[0]:
        current = _hook_smaller(_hook_larger(current)).checkpoint(eager=True)
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    # Settled edges all point at the smallest vertex of their component.
    roots = current.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("vertex"), F.col("v").alias("component")).unionByName(roots)


def component_sizes(components: DataFrame) -> DataFrame:
    """Add component_size (vertices per component) to a (vertex, component) table."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component")
