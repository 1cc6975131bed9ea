"""Reading source tables over JDBC.

The order system keeps its tables in a relational database. A plain JDBC read
is one task over one connection; giving a numeric key column and its bounds
splits the read into ``num_partitions`` range queries that run in parallel.
Timestamps without a zone are read as ``TIMESTAMP_NTZ`` so no session zone
shifts the wall clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              column: str | None = None, lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read a whole database table, in parallel key ranges when ``column`` is given."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", fetch_size).option("preferTimestampNTZ", True))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest key, read by one aggregate query pushed to the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = jdbc_scan(spark, url, query, properties).first()
    return row[0], row[1]
