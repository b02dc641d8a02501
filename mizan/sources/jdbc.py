"""Copying warehouse tables to and from a relational database over JDBC.

Reads split on a numeric column across tasks; writes go in batches of a
configurable size (500 or 1,000 rows in the weekly run). Credentials are
passed by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a whole database table, split on a numeric column when one is given."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    bounds = (
        spark.read.jdbc(url, f"(SELECT min({partition_column}) AS lo, max({partition_column}) AS hi FROM {table}) b",
                        properties=properties)
        .select(F.col("lo").cast("long"), F.col("hi").cast("long"))
        .first()
    )
    if bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=bounds["lo"], upperBound=bounds["hi"] + 1,
        numPartitions=num_partitions, properties=properties,
    )


def append_table_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 1000) -> None:
    """Append rows to a database table in batches."""
    df.write.option("batchsize", batch_size).mode("append").jdbc(url, table, properties=properties)
