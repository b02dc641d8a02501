"""Salary normalisation, labelling and imputation from peers and benchmarks.

Imputation never moves a whole group to one task: each peer level is an
aggregation of donor salaries (exact median, partially aggregated per
group) joined back to the rows that still lack a salary.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mizan.functions.similarity import ratio_parts, token_sort
from mizan.functions.text import parse_decimal
from mizan.session import over_all_cores

log = logging.getLogger(__name__)

ANNUAL_CUTOFF = 50_000
MONTHLY_MIN, MONTHLY_MAX = 1_000, 250_000
PLAUSIBLE_MIN, PLAUSIBLE_MAX = 2_000, 200_000
TITLE_MATCH_THRESHOLD = 65
MAX_FX_RATES = 5_000
MAX_BENCHMARKS = 100_000

REPORTED, MISSING = "reported", "missing"
IMPUTED_BENCHMARK, IMPUTED_UNKNOWN = "imputed_benchmark", "imputed_unknown"

# Confidence of a salary by how it was obtained (labels compare exactly).
SOURCE_CONFIDENCE = {
    "reported": 100.0,
    "imputed_peer_L1": 90.0,
    "imputed_peer_L2": 80.0,
    "imputed_peer_L3": 70.0,
    "imputed_peer_L4": 60.0,
    "imputed_benchmark": 55.0,
    "imputed_model": 75.0,
    "imputed_model_override": 70.0,
    "imputed_unknown": 40.0,
    "missing": 0.0,
}
UNKNOWN_SOURCE_CONFIDENCE = 40.0

# Peer levels, narrowest first: (label, grouping columns).
PEER_LEVELS = [
    ("imputed_peer_L1", ["title_normalized", "emirate", "seniority_band"]),
    ("imputed_peer_L2", ["sector", "emirate", "seniority_band"]),
    ("imputed_peer_L3", ["sector", "seniority_band"]),
    ("imputed_peer_L4", ["sector"]),
]


def fx_rate_map(fx: DataFrame, max_rates: int = MAX_FX_RATES) -> Column:
    """The rate table as a map literal, checked for size before it is compiled."""
    rows = fx.select("currency", "rate").limit(max_rates + 1).collect()
    if len(rows) > max_rates:
        raise ValueError(f"more than {max_rates} currencies in the rate table")
    pairs = [(r["currency"], r["rate"]) for r in rows if r["currency"] is not None]
    if not pairs:
        return F.create_map().cast("map<string,double>")
    args = []
    for cur, rate in pairs:
        args += [F.lit(cur), F.lit(rate).cast("double")]
    return F.create_map(*args)


def normalize_salary(lo_text: Column, hi_text: Column, currency: Column, rates: Column) -> Column:
    """Whole AED per month from a landed range (as text) and currency, or 0 when unusable.

    Prefer with_monthly_salary on whole frames: it stages the parse so the
    generated code stays small.
    """
    return normalize_salary_amounts(parse_decimal(lo_text), parse_decimal(hi_text), currency, rates)


def normalize_salary_amounts(lo_num: Column, hi_num: Column, currency: Column, rates: Column) -> Column:
    """Whole AED per month from a parsed range and currency, or 0 when unusable.

    NULL and NaN bounds count as 0. Takes (lo + hi) / 2 if hi > 0, else lo;
    divides by the currency's rate (units per AED); above 50,000 is read as
    annual and divided by 12; outside 1,000..250,000, or without a usable
    rate, gives 0. Halves round to even.
    """
    lo = F.nanvl(F.coalesce(lo_num, F.lit(0.0)), F.lit(0.0))
    hi = F.nanvl(F.coalesce(hi_num, F.lit(0.0)), F.lit(0.0))
    mid = F.when(hi > 0, (lo + hi) / 2).otherwise(lo)
    rate = F.try_element_at(rates, currency)
    v = F.try_divide(mid, F.when(rate != 0, rate))
    v = F.when(v > ANNUAL_CUTOFF, v / 12).otherwise(v)
    return F.coalesce(
        F.when((v >= MONTHLY_MIN) & (v <= MONTHLY_MAX), F.bround(v, 0)), F.lit(0.0)
    ).cast("double")


def with_monthly_salary(
    df: DataFrame, lo: str, hi: str, currency: str, rates: Column, out: str = "salary_aed_monthly", parsed: bool = False
) -> DataFrame:
    """Add a whole-AED monthly salary column, parsing and converting in stages.

    Each stage is its own projection, so every intermediate is computed
    once per row and no expression repeats a nested parse.
    """
    staged = df.withColumns(
        {
            "_lo": F.col(lo) if parsed else parse_decimal(F.col(lo)),
            "_hi": F.col(hi) if parsed else parse_decimal(F.col(hi)),
            "_rate": F.try_element_at(rates, F.col(currency)),
        }
    )
    staged = staged.withColumns(
        {
            "_lo": F.nanvl(F.coalesce(F.col("_lo"), F.lit(0.0)), F.lit(0.0)),
            "_hi": F.nanvl(F.coalesce(F.col("_hi"), F.lit(0.0)), F.lit(0.0)),
        }
    )
    mid = F.when(F.col("_hi") > 0, (F.col("_lo") + F.col("_hi")) / 2).otherwise(F.col("_lo"))
    staged = staged.withColumn("_v", F.try_divide(mid, F.when(F.col("_rate") != 0, F.col("_rate"))))
    staged = staged.withColumn("_v", F.when(F.col("_v") > ANNUAL_CUTOFF, F.col("_v") / 12).otherwise(F.col("_v")))
    monthly = F.coalesce(
        F.when((F.col("_v") >= MONTHLY_MIN) & (F.col("_v") <= MONTHLY_MAX), F.bround(F.col("_v"), 0)), F.lit(0.0)
    ).cast("double")
    return staged.withColumn(out, monthly).drop("_lo", "_hi", "_rate", "_v")


def salary_or_zero(col: Column) -> Column:
    """Salary with NULL and NaN as 0."""
    return F.nanvl(F.coalesce(col.cast("double"), F.lit(0.0)), F.lit(0.0))


def label_salary_source(salary: Column) -> Column:
    """'reported' for a positive salary, else 'missing'."""
    return F.when(salary_or_zero(salary) > 0, F.lit(REPORTED)).otherwise(F.lit(MISSING))


def reconcile_salary_source(salary: Column, source: Column) -> Column:
    """Rows without salary become 'missing'; salaried rows labelled 'missing' become 'imputed_unknown'."""
    no_salary = ~(salary_or_zero(salary) > 0)
    return (
        F.when(no_salary, F.lit(MISSING))
        .when(source == MISSING, F.lit(IMPUTED_UNKNOWN))
        .otherwise(source)
    )


def salary_imputed_flag(source: Column) -> Column:
    """True unless the salary was reported (so 'missing' and NULL are flagged)."""
    return F.coalesce(source != REPORTED, F.lit(True))


def salary_confidence(source: Column) -> Column:
    """Confidence score from the salary's source label; unknown labels get 40."""
    args = []
    for label, score in SOURCE_CONFIDENCE.items():
        args += [F.lit(label), F.lit(score)]
    return F.coalesce(F.try_element_at(F.create_map(*args), source), F.lit(UNKNOWN_SOURCE_CONFIDENCE))


def with_salary_basis(jobs: DataFrame) -> DataFrame:
    """Salary with NULL/NaN as 0 and a fresh reported/missing label."""
    salary = salary_or_zero(F.col("salary_aed_monthly"))
    return jobs.withColumn("salary_aed_monthly", salary).withColumn(
        "salary_source", F.when(salary > 0, F.lit(REPORTED)).otherwise(F.lit(MISSING))
    )


def peer_median_fill(df: DataFrame, group_cols: list[str], label: str) -> DataFrame:
    """Fill zero salaries with the rounded exact median of positive salaries of the group.

    Groups with no donor, and rows with a NULL key value, stay unfilled.
    Only the zero-salary rows take part in the join.
    """
    donors = (
        df.filter(F.col("salary_aed_monthly") > 0)
        .groupBy(*group_cols)
        .agg(F.percentile("salary_aed_monthly", 0.5).alias("_median"))
    )
    has_salary = df.filter(F.col("salary_aed_monthly") > 0)
    gaps = df.filter(~(F.col("salary_aed_monthly") > 0))
    filled = gaps.join(donors, on=group_cols, how="left").select(
        *[c for c in df.columns if c not in ("salary_aed_monthly", "salary_source")],
        F.when(F.col("_median").isNotNull(), F.bround("_median", 0))
        .otherwise(F.col("salary_aed_monthly"))
        .alias("salary_aed_monthly"),
        F.when(F.col("_median").isNotNull(), F.lit(label)).otherwise(F.col("salary_source")).alias("salary_source"),
    )
    return has_salary.unionByName(filled)


def imputation_backtest(jobs: DataFrame, levels: list[tuple[str, list[str]]] = PEER_LEVELS) -> DataFrame:
    """How far peer medians miss known salaries: one row per level, 'L1' for the narrowest.

    Each plausible reported salary is hidden in turn and estimated by the exact
    median of the other ones with equal keys. Salaries are counted per distinct
    value before any group is sorted, and removing one value moves the median
    only between the values around the middle, so every estimate comes from
    those few values. Without test rows the shares and means are NULL.
    """
    salary = F.col("salary_aed_monthly")
    tested = jobs.filter((F.col("salary_source") == REPORTED) & salary.between(PLAUSIBLE_MIN, PLAUSIBLE_MAX))
    groups = [
        F.struct(F.lit(f"L{i}").alias("level"), F.array(*cols).alias("peers")) for i, (_, cols) in enumerate(levels, 1)
    ]
    counted = (
        tested.select(F.inline(F.array(*groups)), salary.alias("salary"))
        .filter(~F.exists("peers", lambda key: key.isNull()))
        .groupBy("level", "peers", "salary")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    group = Window.partitionBy("level", "peers")
    ranked = counted.withColumns(
        {
            "upto": F.sum("n").over(group.orderBy("salary").rowsBetween(Window.unboundedPreceding, 0)),
            "rows": F.sum("n").over(group),
        }
    )

    def at(place: Column) -> Column:
        """The group's salary at a place counted from 0 in ascending order."""
        return F.max(F.when((F.col("upto") - F.col("n") <= place) & (place < F.col("upto")), F.col("salary"))).over(group)

    middle = F.floor(F.col("rows") / 2)
    odd = F.col("rows") % 2 == 1
    around = ranked.withColumns({"below": at(middle - 1), "centre": at(middle), "above": at(middle + 1)})
    # An even group keeps an odd number of others, whose median is the middle value on the far side.
    estimate = (
        F.when(~odd, F.when(F.col("salary") <= F.col("below"), F.col("centre")).otherwise(F.col("below")))
        .when(F.col("salary") < F.col("centre"), (F.col("centre") + F.col("above")) / 2)
        .when(F.col("salary") > F.col("centre"), (F.col("below") + F.col("centre")) / 2)
        .otherwise((F.col("below") + F.col("above")) / 2)
    )
    miss = F.abs(F.bround(estimate, 0) - F.col("salary"))
    per_level = (
        around.filter(F.col("rows") > 1)
        .groupBy("level")
        .agg(
            F.sum("n").alias("tested_rows"),
            (F.sum(miss * F.col("n")) / F.sum("n")).alias("mae_aed"),
            (F.sum(100 * miss / F.col("salary") * F.col("n")) / F.sum("n")).alias("mape_pct"),
        )
    )
    total = tested.agg(F.count(F.lit(1)).alias("all_rows"))
    every_level = total.select("all_rows", F.explode(F.array(*[F.lit(f"L{i}") for i in range(1, len(levels) + 1)])).alias("level"))
    tested_rows = F.coalesce("tested_rows", F.lit(0))
    return every_level.join(per_level, "level", "left").select(
        "level", tested_rows.alias("tested_rows"), F.try_divide(100 * tested_rows, F.col("all_rows")).alias("coverage_pct"),
        "mae_aed", "mape_pct",
    )


@dataclass
class CascadeResult:
    postings: DataFrame
    filled_per_level: dict[str, int] = field(default_factory=dict)


def peer_median_cascade(
    jobs: DataFrame,
    benchmarks: DataFrame | None = None,
    levels: list[tuple[str, list[str]]] = PEER_LEVELS,
    checkpoint: bool = True,
    count_fills: bool = False,
    within: Sequence[str] = (),
) -> CascadeResult:
    """Fill missing salaries level by level, then from benchmarks, then reconcile labels.

    Only postings with equal values in the columns of `within` are peers.

    Donors at each level include rows filled by earlier levels, so the
    levels run in sequence. The narrow working frame is checkpointed
    between levels so each level reads a materialised input instead of
    recomputing every earlier level.
    """
    levels = [(label, [*within, *cols]) for label, cols in levels]
    key_cols = sorted({c for _, cols in levels for c in cols} | {"title_normalized", "seniority_band"})
    extra = [c for c in ("title",) if c in jobs.columns]
    work = with_salary_basis(jobs).select("job_id", *key_cols, *extra, "salary_aed_monthly", "salary_source")
    reported = work.filter(F.col("salary_source") == REPORTED)
    if count_fills and reported.limit(10).count() < 10:
        log.warning("fewer than 10 reported salaries; peer medians will be thin")
    counts: dict[str, int] = {}
    for label, cols in levels:
        work = peer_median_fill(work, cols, label)
        if checkpoint:
            work = work.checkpoint(eager=True)
        if count_fills:
            counts[label] = work.filter(F.col("salary_source") == label).count()
    if benchmarks is not None:
        work = benchmark_fill(work, benchmarks, within=within)
        if count_fills:
            counts[IMPUTED_BENCHMARK] = work.filter(F.col("salary_source") == IMPUTED_BENCHMARK).count()
    work = work.withColumn(
        "salary_source", reconcile_salary_source(F.col("salary_aed_monthly"), F.col("salary_source"))
    )
    return CascadeResult(work, counts)


def _best_benchmark(benchmarks: list[dict], threshold: int):
    """pandas function: pick a benchmark per (title, band) pair."""
    by_band: dict[str, list[dict]] = {}
    for b in benchmarks:
        by_band.setdefault(b["seniority_band"], []).append(b)
    for b in benchmarks:
        b["_lower"] = (b["title_normalized"] or "").strip().lower()
        b["_sorted"] = token_sort((b["title_normalized"] or "").strip())

    def pick(pdf_iter):
        for pdf in pdf_iter:
            medians = []
            for title_norm, band, raw_title in zip(pdf["title_normalized"], pdf["seniority_band"], pdf["raw_title"]):
                cands = by_band.get(band) if band is not None else None
                if not cands:
                    cands = benchmarks
                chosen = None
                key = (title_norm or "").strip().lower() if title_norm is not None else None
                if key is not None:
                    for c in cands:
                        if c["_lower"] == key:
                            chosen = c
                            break
                if chosen is None:
                    raw = token_sort((raw_title or "").strip())
                    best, best_key = None, None
                    for c in cands:
                        lcs, total = ratio_parts(raw, c["_sorted"])
                        if total == 0 or 200 * lcs < threshold * total:
                            continue
                        k = (-lcs / total, c["bench_id"])
                        if best_key is None or k < best_key:
                            best, best_key = c, k
                    chosen = best
                med = chosen["median_aed_monthly"] if chosen is not None else None
                medians.append(float(med) if med is not None and med > 0 else None)
            yield pd.DataFrame(
                {
                    "title_normalized": pdf["title_normalized"],
                    "seniority_band": pdf["seniority_band"],
                    "raw_title": pdf["raw_title"],
                    "bench_median": pd.Series(medians, dtype="float64"),
                }
            )

    return pick


def benchmark_fill(
    work: DataFrame,
    benchmarks: DataFrame,
    threshold: int = TITLE_MATCH_THRESHOLD,
    max_rows: int = MAX_BENCHMARKS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Fill remaining zero salaries from published benchmarks.

    One lookup per distinct (title_normalized, seniority_band, columns in `within`) of the rows
    still missing; its raw title is the title of the pair's smallest job_id.
    Candidates are the benchmarks of that band, or all if the band has
    none. An exact lower-cased title wins (smallest bench_id), else the best
    token-sort match scoring at least the threshold (ties to the smallest
    bench_id). The benchmark table is a bounded dimension shipped to the
    tasks; the pairs are spread over the cluster.
    """
    rows = benchmarks.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} benchmark rows")
    bench = sorted(
        [r.asDict() for r in rows if r["title_normalized"] is not None and r["seniority_band"] is not None],
        key=lambda r: r["bench_id"],
    )
    if not bench:
        return work
    gaps = work.filter(~(F.col("salary_aed_monthly") > 0))
    title_col = F.col("title") if "title" in work.columns else F.col("title_normalized")
    keys = ["title_normalized", "seniority_band", *within]
    pairs = gaps.groupBy(*keys).agg(F.min_by(title_col, F.col("job_id")).alias("raw_title"))
    looked_up = ["title_normalized", "seniority_band", "raw_title"]
    picked = over_all_cores(pairs.select(*looked_up).distinct() if within else pairs, *looked_up).mapInPandas(
        _best_benchmark(bench, threshold),
        "title_normalized string, seniority_band string, raw_title string, bench_median double",
    ).filter(F.col("bench_median").isNotNull())
    if within:
        same = [pairs[c].eqNullSafe(picked[c]) for c in looked_up]
        picked = pairs.join(picked, reduce(and_, same)).select(*[pairs[c] for c in keys], "bench_median")
    cond = reduce(and_, [F.col(f"g.{c}").eqNullSafe(F.col(f"p.{c}")) for c in keys])
    filled = (
        gaps.alias("g")
        .join(picked.alias("p"), cond, "left")
        .select(
            *[F.col(f"g.{c}") for c in work.columns if c not in ("salary_aed_monthly", "salary_source")],
            F.when(F.col("p.bench_median").isNotNull(), F.bround("p.bench_median", 0))
            .otherwise(F.col("g.salary_aed_monthly"))
            .alias("salary_aed_monthly"),
            F.when(F.col("p.bench_median").isNotNull(), F.lit(IMPUTED_BENCHMARK))
            .otherwise(F.col("g.salary_source"))
            .alias("salary_source"),
        )
    )
    return work.filter(F.col("salary_aed_monthly") > 0).unionByName(filled)


def posting_age_days(posted_at: Column, as_of: Column) -> Column:
    """Whole 24-hour periods from posting to as_of, at least 0; NULL if undated."""
    diff = F.unix_micros(as_of) - F.unix_micros(posted_at)
    return F.when(posted_at.isNotNull(), F.greatest(F.lit(0), F.floor(diff / F.lit(86_400_000_000)).cast("int")))


def completeness_score(
    salary: Column,
    emirate_source: Column,
    employment_type: Column,
    company: Column,
    posted_at: Column,
    sector: Column,
    skills_count: Column,
) -> Column:
    """0..100 by how many of seven fields are usable; a defaulted region earns half."""
    from mizan.functions.text import trim_ws

    def nonempty(c: Column) -> Column:
        return F.when(F.coalesce(trim_ws(c), F.lit("")) != "", 1.0).otherwise(0.0)

    points = (
        F.when(salary_or_zero(salary) > 0, 1.0).otherwise(0.0)
        + F.when(emirate_source == "fallback_default", 0.5).when(emirate_source.isNotNull(), 1.0).otherwise(0.0)
        + nonempty(employment_type)
        + nonempty(company)
        + F.when(posted_at.isNotNull(), 1.0).otherwise(0.0)
        + F.when(F.coalesce(sector, F.lit("")) != "", 1.0).otherwise(0.0)
        + F.when(F.coalesce(skills_count, F.lit(0)) >= 1, 1.0).otherwise(0.0)
    )
    return F.bround((points * 100).cast("decimal(10,4)") / 7, 0).cast("int")
