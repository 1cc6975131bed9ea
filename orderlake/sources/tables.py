"""Declared schemas and readers for the order system's source tables.

Every table lives as ``<root>/<name>.parquet``. Reads pass the declared schema,
so no footer inference or schema merge runs, and Catalyst prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_time", T.TimestampNTZType()),
    T.StructField("branch", T.StringType()),
])

ORDER_HISTORY = T.StructType([
    T.StructField("history_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

ORDER_CHANGES = T.StructType([
    T.StructField("change_lsn", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("order_time", T.TimestampNTZType()),
    T.StructField("branch", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])

STATUS_FEED = T.StructType([
    T.StructField("feed_partition", T.IntegerType()),
    T.StructField("feed_offset", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

SCHEMAS = {
    "shop_orders": SHOP_ORDERS,
    "order_history": ORDER_HISTORY,
    "order_changes": ORDER_CHANGES,
    "status_feed": STATUS_FEED,
}

SILVER = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_time", T.TimestampNTZType()),
    T.StructField("branch", T.StringType()),
    T.StructField("history_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("updated_day", T.DateType()),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def shop_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_orders")


def order_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_history")


def order_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_changes")


def status_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "status_feed")
