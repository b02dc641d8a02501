"""Monthly pay ranges that hold a posting's true salary nine times in ten.

Conformal prediction: a posting's range lies around the median pay of its peers,
as wide as known salaries were found to miss the medians of theirs. Training rows
are dealt into folds, and neither the median nor the misses behind a row's range
come from anything that its own fold has influenced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizan.operators.model import FOLDS, MIN_TRAIN_ROWS, fold_column, model_features, role_counts, row_roles
from mizan.operators.salary import PLAUSIBLE_MAX, PLAUSIBLE_MIN

# Peers share these features, narrowest group first; wider groups stand in for groups with fewer known salaries.
PEERS = ["f_sector", "f_seniority_band", "f_emirate"]
MIN_PEERS = 20


def _without(one: Column, other: Column) -> Column:
    """Names the training rows that remain when two folds are left out (FOLDS: a fold that holds none)."""
    return F.least(one, other) * (FOLDS + 1) + F.greatest(one, other)


def _peer_medians(train: DataFrame, peers: DataFrame) -> DataFrame:
    """(features, without, centre): the median known salary for each group of `peers` and each pair of left-out folds."""
    folds = range(FOLDS + 1)
    pairs = F.inline(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in folds for b in folds if a <= b]))
    # Salaries are counted per distinct value before they are spread over the pairs.
    counted = train.groupBy(*PEERS, "fold", "salary").agg(F.count(F.lit(1)).alias("n")).select("*", pairs)
    left = counted.filter("fold <> a AND fold <> b").withColumn("without", _without(F.col("a"), F.col("b")))
    levels = [["without", *PEERS[:size]] for size in range(len(PEERS), -1, -1)]
    medians = [
        left.groupBy(*keys).agg(F.percentile("salary", F.lit(0.5), F.col("n")).alias(f"centre_{len(keys)}"), F.sum("n").alias(f"n_{len(keys)}"))
        for keys in levels
    ]
    wanted = peers.select(*PEERS).distinct().select("*", pairs).select(*PEERS, _without(F.col("a"), F.col("b")).alias("without"))
    joined = reduce(lambda df, level: df.join(level[1], level[0], "left"), zip(levels, medians), wanted)
    enough = [F.when(F.col(f"n_{len(keys)}") >= (MIN_PEERS if len(keys) > 1 else 1), F.col(f"centre_{len(keys)}")) for keys in levels]
    return joined.select(*PEERS, "without", F.coalesce(*enough).alias("centre"))


def salary_intervals(jobs: DataFrame, coverage: float = 0.9) -> DataFrame:
    """Pay range of every posting with a known or a missing salary: job_id, role, low_aed, high_aed.

    About `coverage` of all known salaries lie in the ranges made for them without
    knowing them. With too few known salaries there are no rows.
    """
    roles = row_roles(jobs)
    if role_counts(roles)[0] < MIN_TRAIN_ROWS:
        roles = roles.limit(0)
    train_row = F.col("role") == "train"
    rows = model_features(roles.filter("role <> 'none'")).select(
        "job_id", "role", *PEERS, F.when(train_row, F.col("salary_aed_monthly").cast("double")).alias("salary"),
        F.when(train_row, fold_column(F.col("job_id"))).otherwise(FOLDS).alias("fold"),
    )
    train = rows.filter("role = 'train'")
    centres = _peer_medians(train, rows)
    # What each known salary tells the other folds: how far it misses a median that neither fold has influenced.
    told = train.select(*PEERS, "salary", "fold", F.explode(F.sequence(F.lit(0), F.lit(FOLDS))).alias("told_fold")).filter("told_fold <> fold")
    misses = told.withColumn("without", _without(F.col("fold"), F.col("told_fold"))).join(centres, [*PEERS, "without"])
    tails = [(1 - coverage) / 2, (1 + coverage) / 2]
    bounds = misses.groupBy(F.col("told_fold").alias("fold")).agg(
        F.percentile_approx(F.col("salary") - F.col("centre"), tails, 10_000).alias("miss")
    )
    ranged = rows.withColumn("without", _without(F.col("fold"), F.col("fold"))).join(centres, [*PEERS, "without"]).join(
        F.broadcast(bounds), "fold"  # one row per fold
    )

    def plausible(bound: Column) -> Column:
        return F.greatest(F.lit(PLAUSIBLE_MIN), F.least(F.lit(PLAUSIBLE_MAX), bound)).cast("double")

    low, high = F.floor(F.col("centre") + F.col("miss")[0]), F.ceil(F.col("centre") + F.col("miss")[1])
    return ranged.select("job_id", "role", plausible(low).alias("low_aed"), plausible(high).alias("high_aed"))
