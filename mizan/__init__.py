"""mizan: job-market analytics on Spark.

The library conforms raw job-board feeds, classifies and de-duplicates
postings, enriches employers, fills missing salaries, checks data quality,
merges each weekly batch into warehouse tables and answers reporting
questions about skill demand, pay and hiring pace.

Every operator is a function from DataFrames to DataFrames built from
Spark SQL expressions, so Catalyst can prune, push down and fuse them.
"""

__version__ = "0.1.0"
