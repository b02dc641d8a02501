"""Rule classifiers: hand-made cases and agreement of the two matching paths."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mizan.functions.rules import Rule, RuleSet
from mizan.operators import classify
from mizan.sources.tables import read_table
from tests.compare import rows_of_spark

# A small vocabulary made up for the tests, in the shape of the rule table.
RULES = RuleSet(
    [
        Rule("region", 10, "Dubai", "dubai", False),
        Rule("region", 20, "Abu Dhabi", "abu dhabi", False),
        Rule("region", 30, "Sharjah", "sharjah", False),
        Rule("region", 80, "Ras Al Khaimah", "rak", False),
        Rule("zone", 10, "Dubai", "difc", False),
        Rule("zone", 20, "Abu Dhabi", "masdar", False),
        Rule("sector", 10, "Technology", "it ", False),
        Rule("sector", 20, "Finance", "audit", False),
        Rule("sector", 30, "HR", "payroll", False),
        Rule("sector", 40, "Healthcare", "hospital", False),
        Rule("sector", 50, "Hospitality", "hospitality", False),
        Rule("seniority", 10, "C-Suite", "president", False),
        Rule("seniority", 20, "Director+", "head of", False),
        Rule("seniority", 30, "Manager", "manager", False),
        Rule("seniority", 40, "Senior", "sr", True),
        Rule("seniority", 50, "Junior", "intern", False),
        Rule("skill", 10, "SQL", "sql", False),
        Rule("skill", 20, "MySQL", "mysql", False),
        Rule("skill", 30, "Excel", "excel", False),
        Rule("skill", 40, "Go", "go", True),
        Rule("skill", 50, "VAT", "vat", False),
        Rule("title", 10, "HR Business Partner", "hrbp", False),
    ]
)


@pytest.fixture(scope="module")
def cases(spark):
    rows = [
        (1, "Audit Manager", "Abu Dhabi", "role in the finance team"),
        (2, "Hospitality Host", "", "offices in Sharjah and Dubai"),
        (3, "Payroll Clerk", None, "based at Masdar"),
        (4, "Vice President Sales", "DIFC", None),
        (5, "Sr Analyst", "x", "MySQL and Excel, no golang but Go here"),
        (6, "Internal Auditor", "", "innovation"),
        (7, "  ui/ux  designer ", "", "brake pads"),
        (8, "", "", ""),
        (9, "Senior HRBP", "", "Let's go!"),
    ]
    return spark.createDataFrame(rows, "id int, title string, city string, description string")


@pytest.mark.parametrize("use_scanner", [True, False])
def test_hand_cases(cases, use_scanner):
    out = classify.classify_frame(cases, RULES, "title", "description", "city", use_scanner=use_scanner)
    got = {r["id"]: r for r in out.collect()}
    assert (got[1]["emirate"], got[1]["emirate_source"]) == ("Abu Dhabi", "city_field")
    assert got[1]["sector"] == "Technology" and got[1]["seniority_band"] == "Manager"
    assert (got[2]["emirate"], got[2]["emirate_source"]) == ("Dubai", "description")
    assert got[2]["sector"] == "Healthcare"
    assert (got[3]["emirate"], got[3]["emirate_source"]) == ("Abu Dhabi", "description_freezone")
    assert got[3]["sector"] == "HR"
    assert (got[4]["emirate"], got[4]["emirate_source"]) == ("Dubai", "freezone")
    assert got[4]["seniority_band"] == "C-Suite"
    assert got[5]["seniority_band"] == "Senior"
    assert got[5]["skills"] == ["Excel", "Go", "MySQL", "SQL"]
    assert got[6]["seniority_band"] == "Junior" and got[6]["skills"] == ["VAT"]
    assert got[6]["sector"] == "Finance"
    assert got[7]["title_normalized"] == "Ui/Ux Designer"
    assert (got[7]["emirate"], got[7]["emirate_source"]) == ("Ras Al Khaimah", "description")
    assert got[8]["title_normalized"] == "Unknown" and got[8]["skills"] == []
    assert (got[8]["emirate"], got[8]["emirate_source"]) == ("Dubai", "fallback_default")
    assert got[8]["sector"] == "Other" and got[8]["seniority_band"] == "Mid-Level"
    assert got[9]["title_normalized"] == "HR Business Partner" and got[9]["skills"] == ["Go"]


def test_scanner_and_rule_expressions_agree_on_landed_feed(spark, sf001):
    rules = RuleSet.from_table(read_table(spark, sf001, "rule_terms"))
    feed = read_table(spark, sf001, "feed_flat").withColumn("city", F.coalesce("job_city", F.lit("")))
    cols = ["landing_seq", "sector", "skills", "emirate", "emirate_source", "seniority_band", "title_normalized"]

    def run(flag):
        return rows_of_spark(
            classify.classify_frame(feed, rules, "job_title", "job_description", "city", use_scanner=flag).select(*cols)
        )

    assert run(True) == run(False)
