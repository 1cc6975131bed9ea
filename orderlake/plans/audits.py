"""Audits of the source tables: keys, references, column rules, dates and status text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.text import branch_key_udf
from orderlake.functions.timecols import epoch_seconds, seconds_to_days, wall_clock
from orderlake.operators import audits, skew
from orderlake.session import new_work_dir
from orderlake.sources import lake, tables

KNOWN_STATUSES = ("new", "intransit", "delivered")


def audit_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Repeated or null order keys and event keys."""
    orders = audits.audit_primary_key(tables.shop_orders(spark, root), "order_id", "shop_orders")
    history = audits.audit_primary_key(tables.order_history(spark, root), "history_id", "order_history")
    return orders.unionByName(history)


AUDIT_PRIMARY_KEY_SQL = """
SELECT 'shop_orders' AS table_name, order_id AS key_value, count(*) AS n_rows FROM shop_orders
GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'order_history', history_id, count(*) FROM order_history
GROUP BY history_id HAVING history_id IS NULL OR count(*) > 1"""


def audit_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Status events whose order is absent from the orders table."""
    orphans = audits.audit_foreign_key(tables.order_history(spark, root),
                                       tables.shop_orders(spark, root), "order_id")
    return orphans.select("history_id", "order_id")


AUDIT_FOREIGN_KEY_SQL = """
SELECT history_id, order_id FROM order_history h
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = h.order_id)"""


def audit_columns(spark: SparkSession, root: str) -> DataFrame:
    """NOT NULL and length violations of both source tables, one scan per table."""
    orders = audits.audit_columns(tables.shop_orders(spark, root), "shop_orders",
                                  ["order_id", "order_time", "branch"], {"branch": 50})
    history = audits.audit_columns(tables.order_history(spark, root), "order_history",
                                   ["history_id", "order_id", "status", "updated_at"], {"status": 10})
    return orders.unionByName(history)


AUDIT_COLUMNS_SQL = """
SELECT 'shop_orders' AS table_name, c AS column_name, r AS rule, CAST(n AS BIGINT) AS n_violations FROM (
  SELECT 'order_id' AS c, 'not_null' AS r, count_if(order_id IS NULL) AS n FROM shop_orders
  UNION ALL SELECT 'order_time', 'not_null', count_if(order_time IS NULL) FROM shop_orders
  UNION ALL SELECT 'branch', 'not_null', count_if(branch IS NULL) FROM shop_orders
  UNION ALL SELECT 'branch', 'max_length', count_if(length(branch) > 50) FROM shop_orders)
UNION ALL
SELECT 'order_history', c, r, CAST(n AS BIGINT) FROM (
  SELECT 'history_id' AS c, 'not_null' AS r, count_if(history_id IS NULL) AS n FROM order_history
  UNION ALL SELECT 'order_id', 'not_null', count_if(order_id IS NULL) FROM order_history
  UNION ALL SELECT 'status', 'not_null', count_if(status IS NULL) FROM order_history
  UNION ALL SELECT 'updated_at', 'not_null', count_if(updated_at IS NULL) FROM order_history
  UNION ALL SELECT 'status', 'max_length', count_if(length(status) > 10) FROM order_history)"""


def orders_without_history(spark: SparkSession, root: str) -> DataFrame:
    """Orders with no status event at all, with how many orders rows hold each."""
    orders = tables.shop_orders(spark, root)
    events = tables.order_history(spark, root).select("order_id").where(F.col("order_id").isNotNull())
    lonely = orders.join(events, "order_id", "left_anti")
    return lonely.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_rows"))


ORDERS_WITHOUT_HISTORY_SQL = """
SELECT order_id, count(*) AS n_rows FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_history h WHERE h.order_id = o.order_id)
GROUP BY order_id"""


def validate_history(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct history rows with ``reason``: null for clean rows, else the first rule broken.

    Rules in order: null_order, orphan (no orders row), bad_status (not exactly
    one of the known statuses). The events of a hot order stay where they are:
    only the few hot keys are looked up for them, so no task gets them all.
    """
    hot = skew.hot_keys(history.select("order_id"), "order_id")
    keys = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct() \
        .withColumn("known_order", F.lit(True))
    is_hot = F.coalesce(F.col("order_id").isin(hot), F.lit(False))
    rows = history.where(~is_hot).distinct().join(keys, "order_id", "left")
    if hot:
        rows = rows.unionByName(history.where(is_hot).distinct().join(F.broadcast(keys.where(is_hot)), "order_id", "left"))
    reason = (F.when(F.col("order_id").isNull(), "null_order")
              .when(F.col("known_order").isNull(), "orphan")
              .when(F.col("status").isNull() | ~F.col("status").isin(*KNOWN_STATUSES), "bad_status"))
    return rows.select("history_id", "order_id", "status", "updated_at", reason.alias("reason"))


def history_validate(spark: SparkSession, root: str) -> DataFrame:
    """Split history into clean events and quarantined rows, stored by reason; return the clean ones."""
    checked = validate_history(tables.shop_orders(spark, root), tables.order_history(spark, root))
    folder = new_work_dir(spark, "validated")
    checked.write.mode("overwrite").partitionBy("reason").parquet(folder + "/checked")
    stored = lake.partitioned_scan(spark, folder + "/checked", checked.schema)
    return stored.where(F.col("reason").isNull()).select("history_id", "order_id", "status", "updated_at")


HISTORY_VALIDATE_SQL = """
SELECT DISTINCT history_id, order_id, status, updated_at FROM order_history h
WHERE order_id IS NOT NULL AND status IN ('new', 'intransit', 'delivered')
  AND EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = h.order_id)"""


LOAD_TIME = dt.datetime(2026, 6, 20)


def future_dated_events(spark: SparkSession, root: str, load_time: dt.datetime = LOAD_TIME) -> DataFrame:
    """Distinct status events dated after the load time."""
    history = tables.order_history(spark, root)
    return (history.where(F.col("updated_at") > wall_clock(load_time))
            .select("history_id", "order_id", "status", "updated_at").distinct())


FUTURE_DATED_EVENTS_SQL = """
SELECT DISTINCT history_id, order_id, status, updated_at FROM order_history
WHERE updated_at > TIMESTAMP '2026-06-20 00:00:00'"""


def events_before_order(spark: SparkSession, root: str) -> DataFrame:
    """Distinct status events dated before their order's earliest placement time."""
    placed = (tables.shop_orders(spark, root).where(F.col("order_id").isNotNull())
              .groupBy("order_id").agg(F.min("order_time").alias("order_time")))
    events = tables.order_history(spark, root).select("history_id", "order_id", "status", "updated_at").distinct()
    early = events.join(placed, "order_id", "inner").where(F.col("updated_at") < F.col("order_time"))
    return early.select("history_id", "order_id", "status", "updated_at", "order_time",
                        seconds_to_days(epoch_seconds("order_time") - epoch_seconds("updated_at"))
                        .alias("lead_days"))


EVENTS_BEFORE_ORDER_SQL = """
WITH placed AS (SELECT order_id, min(order_time) AS order_time FROM shop_orders GROUP BY order_id),
ev AS (SELECT DISTINCT history_id, order_id, status, updated_at FROM order_history)
SELECT history_id, e.order_id, status, updated_at, p.order_time,
       CAST(date_diff('second', updated_at, p.order_time) AS DOUBLE) / 86400 AS lead_days
FROM ev e JOIN placed p ON e.order_id = p.order_id WHERE updated_at < p.order_time"""


def status_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every raw status value: rows, distinct orders, length and whether it is a known status."""
    history = tables.order_history(spark, root)
    # distinct (status, order) first: partial aggregation keeps a hot order small
    per_order = (history.groupBy("status", "order_id").agg(F.count(F.lit(1)).alias("n")))
    prof = per_order.groupBy("status").agg(F.sum("n").cast("bigint").alias("n_rows"),
                                           F.count("order_id").alias("n_orders"))
    return prof.select("status", "n_rows", "n_orders",
                       F.char_length("status").cast("int").alias("char_length"),
                       F.coalesce(F.col("status").isin(*KNOWN_STATUSES), F.lit(False)).alias("is_known"))


STATUS_VALUE_PROFILE_SQL = """
SELECT status, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
       CAST(length(status) AS INTEGER) AS char_length,
       coalesce(status IN ('new', 'intransit', 'delivered'), false) AS is_known
FROM order_history GROUP BY status"""


def branch_variants(spark: SparkSession, root: str) -> DataFrame:
    """Each raw branch spelling with its canonical key, row count and length flag.

    The key is computed on the distinct spellings only (a small table), never per row.
    """
    counts = tables.shop_orders(spark, root).groupBy("branch").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("branch", branch_key_udf(F.col("branch")).alias("branch_key"), "n_rows",
                         F.coalesce(F.char_length("branch") > 50, F.lit(False)).alias("too_long"))


BRANCH_VARIANTS_SQL = """
SELECT branch, lower(trim(regexp_replace(nfc_normalize(branch), '\\s+', ' ', 'g'))) AS branch_key,
       count(*) AS n_rows, coalesce(length(branch) > 50, false) AS too_long
FROM shop_orders GROUP BY branch"""
