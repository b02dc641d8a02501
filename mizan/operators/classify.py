"""Rule-driven posting classifiers: region, sector, seniority, title, skills.

All classifiers are pure column expressions compiled from a RuleSet, so a
whole table is classified in one narrow, shuffle-free projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizan.functions.rules import RuleSet, all_matches, any_match, first_match
from mizan.functions.text import collapse_ws, title_case_runs, trim_ws

DEFAULT_REGION = "Dubai"
DEFAULT_SECTOR = "Other"
DEFAULT_SENIORITY = "Mid-Level"
UNKNOWN_TITLE = "Unknown"


def resolve_region(city: Column, description: Column, rules: RuleSet, lowered: bool = False) -> Column:
    """Emirate and its provenance as struct(emirate, emirate_source).

    Steps, first success wins: region name in the city ('city_field'), free
    zone in the city ('freezone'), region name in the description
    ('description'), zone in the description ('description_freezone'),
    else Dubai ('fallback_default'). Within a step the rule with the
    smallest priority wins, wherever it occurs in the text.
    """
    regions, zones = rules.rules("region"), rules.rules("zone")
    city = F.coalesce(city, F.lit(""))
    text = F.coalesce(description, F.lit(""))
    if not lowered:
        city, text = F.lower(city), F.lower(text)
    steps = [
        (first_match(city, regions, lowered=True), "city_field"),
        (first_match(city, zones, lowered=True), "freezone"),
        (first_match(text, regions, lowered=True), "description"),
        (first_match(text, zones, lowered=True), "description_freezone"),
    ]
    emirate = F.coalesce(*[hit for hit, _ in steps], F.lit(DEFAULT_REGION))
    source = F.coalesce(
        *[F.when(hit.isNotNull(), F.lit(name)) for hit, name in steps], F.lit("fallback_default")
    )
    return F.struct(emirate.alias("emirate"), source.alias("emirate_source"))


def sector_text(title: Column, description: Column) -> Column:
    """Trimmed title, one space, then the description (NULLs as '')."""
    return F.concat(F.coalesce(trim_ws(title), F.lit("")), F.lit(" "), F.coalesce(description, F.lit("")))


def classify_sector(title: Column, description: Column, rules: RuleSet) -> Column:
    """First sector whose term occurs in title + ' ' + description, else Other."""
    return sector_from_text(F.lower(sector_text(title, description)), rules)


def sector_from_text(lowered_text: Column, rules: RuleSet) -> Column:
    """Sector from an already lower-cased title + ' ' + description text."""
    return first_match(lowered_text, rules.rules("sector"), F.lit(DEFAULT_SECTOR), lowered=True)


def classify_seniority(title: Column, rules: RuleSet) -> Column:
    """Seniority band from the trimmed title by ordered rules, else Mid-Level."""
    return first_match(F.coalesce(trim_ws(title), F.lit("")), rules.rules("seniority"), F.lit(DEFAULT_SENIORITY))


def normalize_title(title: Column, rules: RuleSet) -> Column:
    """Canonical title by ordered rules, else a tidied title-cased form, else Unknown."""
    t = trim_ws(title)
    tidy = title_case_runs(collapse_ws(t))
    fallback = F.when(F.coalesce(t, F.lit("")) == "", F.lit(UNKNOWN_TITLE)).otherwise(tidy)
    return first_match(F.coalesce(t, F.lit("")), rules.rules("title"), fallback)


def extract_skills(description: Column, rules: RuleSet, lowered: bool = False) -> Column:
    """Sorted distinct labels of all skill rules found in the text ([] for NULL)."""
    return all_matches(F.coalesce(description, F.lit("")), rules.rules("skill"), lowered=lowered)


def classify_frame(
    df: DataFrame, rules: RuleSet, title: str, description: str, city: str | None = None, use_scanner: bool | None = None
) -> DataFrame:
    """Add region, sector, seniority, canonical title and skills to a frame.

    The long text 'title + " " + description' is lower-cased once and
    scanned once for sector, skill, region and zone terms (see
    mizan.functions.scan); description-only questions count occurrences
    after the title. Short texts (title, city) use rule expressions. Without
    the scanner every vocabulary is matched by rule expressions over
    pre-lowered columns.
    """
    from mizan.functions import scan

    use_scanner = scan.available() if use_scanner is None else use_scanner
    t, d = F.col(title), F.col(description)
    lowered = df.withColumns(
        {
            "_lc_sector": F.lower(sector_text(t, d)),
            "_desc_from": (F.length(F.lower(F.coalesce(trim_ws(t), F.lit("")))) + 1).cast("int"),
            **({"_lc_city": F.lower(F.coalesce(F.col(city), F.lit("")))} if city else {}),
        }
    )
    if use_scanner:
        lowered = lowered.withColumn(
            "_scan",
            scan.scan_labels(
                F.col("_lc_sector"),
                {
                    "sector": ("first", rules.rules("sector"), False),
                    "skills": ("all", rules.rules("skill"), True),
                    "region": ("first", rules.rules("region"), True),
                    "zone": ("first", rules.rules("zone"), True),
                },
                F.col("_desc_from"),
            ),
        )
        sector = F.coalesce(F.col("_scan.sector"), F.lit(DEFAULT_SECTOR))
        skills = F.col("_scan.skills")
        desc_region, desc_zone = F.col("_scan.region"), F.col("_scan.zone")
    else:
        lowered = lowered.withColumn("_lc_desc", F.lower(F.coalesce(d, F.lit(""))))
        sector = sector_from_text(F.col("_lc_sector"), rules)
        skills = extract_skills(F.col("_lc_desc"), rules, lowered=True)
        desc_region = first_match(F.col("_lc_desc"), rules.rules("region"), lowered=True)
        desc_zone = first_match(F.col("_lc_desc"), rules.rules("zone"), lowered=True)
    out = lowered.withColumns(
        {
            "sector": sector,
            "seniority_band": classify_seniority(t, rules),
            "title_normalized": normalize_title(t, rules),
            "skills": skills,
        }
    )
    if city:
        steps = [
            (first_match(F.col("_lc_city"), rules.rules("region"), lowered=True), "city_field"),
            (first_match(F.col("_lc_city"), rules.rules("zone"), lowered=True), "freezone"),
            (desc_region, "description"),
            (desc_zone, "description_freezone"),
        ]
        out = out.withColumns(
            {
                "emirate": F.coalesce(*[hit for hit, _ in steps], F.lit(DEFAULT_REGION)),
                "emirate_source": F.coalesce(
                    *[F.when(hit.isNotNull(), F.lit(name)) for hit, name in steps], F.lit("fallback_default")
                ),
            }
        )
    return out.drop("_lc_desc", "_lc_sector", "_lc_city", "_desc_from", "_scan")


def skills_frame(df: DataFrame, description: str, rules: RuleSet, out: str = "skills") -> DataFrame:
    """Add the sorted distinct skills found in a description column."""
    from mizan.functions import scan

    lowered = df.withColumn("_lc_desc", F.lower(F.coalesce(F.col(description), F.lit(""))))
    if scan.available():
        found = scan.scan_labels(F.col("_lc_desc"), {"skills": ("all", rules.rules("skill"), False)})["skills"]
    else:
        found = extract_skills(F.col("_lc_desc"), rules, lowered=True)
    return lowered.withColumn(out, found).drop("_lc_desc")


def company_markers(name: Column, rules: RuleSet) -> dict[str, Column]:
    """Multinational flag, size band and head-office country from name markers."""
    is_mnc = any_match(name, rules.rules("mnc_marker"))
    size = first_match(name, rules.rules("size_marker"), F.lit("Unknown"))
    size = F.when(is_mnc & (size == "Unknown"), F.lit("1000+")).otherwise(size)
    hq = first_match(name, rules.rules("hq_marker"), F.lit("Unknown"))
    return {"is_mnc": is_mnc, "company_size_band": size, "company_hq_country": hq}
