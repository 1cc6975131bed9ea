"""Bring a stored lake up to date with new status events and captured order changes.

The lake keeps both logs as they arrived. Silver days that new events or changed
orders touch are rebuilt from the logs, and the gold tables from silver. The number
of the run is stored last, so a run that was stopped is repeated as a whole, and a
run that finds nothing new writes nothing. Rows may arrive in any order and split.

Layout under the lake folder: ``bronze/shop_orders`` (the first run's snapshot),
``bronze/order_history_log``, ``bronze/order_changes_log``, ``silver/orderevents``
by day, ``gold/deliveries_avg``, ``gold/deliveries_count`` and ``marks/run``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.timecols import epoch_seconds, in_days, rounded_mean_days, wall_day
from orderlake.operators import changes as cdc
from orderlake.operators import lifecycle
from orderlake.plans import lifecycle as silver_jobs
from orderlake.plans.sqlparts import rounded_mean_sql
from orderlake.session import new_work_dir
from orderlake.sources import lake, tables

RUN = "run"


def extend_log(spark: SparkSession, rows: DataFrame, key: str, path: str, run: int) -> DataFrame:
    """Append the rows whose key no earlier run has stored, as run ``run``, and return the log with its runs.

    Rows may come in any order. A repeated run replaces what it stored before.
    """
    schema = rows.withColumn(RUN, F.lit(0).cast("bigint")).schema
    new = rows
    if lake.path_exists(spark, path):
        known = lake.partitioned_scan(spark, path, schema).where(F.col(RUN) < run)
        new = rows.join(known.select(key), key, "left_anti").select(*rows.columns)
    if not lake.path_exists(spark, path) or not new.isEmpty():
        lake.parquet_overwrite(new, f"{path}/{RUN}={run}")
    return lake.partitioned_scan(spark, path, schema)


def current_orders(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct orders of the snapshot; those that have changes follow their last one, and deleted ones go."""
    last = cdc.last_changes(changes)
    return snapshot.distinct().join(last, "order_id", "left_anti").unionByName(
        last.where("op <> 'D'").select("order_id", "order_time", "branch"))


def order_totals(silver: DataFrame) -> DataFrame:
    """Deliveries per branch; the event pairs of each order row are counted without being built."""
    rows = silver.where(F.col("status").isin("new", "delivered")).groupBy("order_id", "order_time", "branch").agg(
        F.count_if(F.col("status") == "new").alias("m"), F.count_if(F.col("status") == "delivered").alias("n"),
        F.sum(F.when(F.col("status") == "delivered", epoch_seconds("updated_at"))).alias("s"))
    seconds = F.col("m").cast("decimal(38,0)") * (F.col("s") - F.col("n") * epoch_seconds("order_time"))
    spans = F.col("m") * F.col("n")
    return rows.where("m > 0 and n > 0").groupBy("branch").agg(
        F.sum(spans).alias("deliveries_count"), rounded_mean_days(
            F.sum(seconds), F.sum(F.when(F.col("order_time").isNotNull(), spans))).alias("avg_delivery_time"))


def update_lake(spark: SparkSession, orders: DataFrame, history: DataFrame, changes: DataFrame, lake_root: str) -> DataFrame:
    """Take in what the lake lacks and return its gold: branch, deliveries_count, avg_delivery_time."""
    bronze, silver_path, mark = f"{lake_root}/bronze", f"{lake_root}/silver/orderevents", f"{lake_root}/marks/run"
    finished = lake.read_marker(spark, mark, 0)
    run = finished + 1
    if not finished:
        lake.parquet_overwrite(orders, f"{bronze}/shop_orders")
    snapshot = lake.parquet_scan(spark, f"{bronze}/shop_orders", tables.SHOP_ORDERS)
    events = extend_log(spark, history, "history_id", f"{bronze}/order_history_log", run)
    moved = extend_log(spark, changes, "change_lsn", f"{bronze}/order_changes_log", run)
    fresh, changed = (log.where(F.col(RUN) == run) for log in (events, moved))

    if not finished or not (fresh.isEmpty() and changed.isEmpty()):
        of_changed = events.join(changed.select("order_id").distinct(), "order_id", "left_semi")
        # one row per calendar day
        days = [r[0] for r in fresh.select(wall_day("updated_at").alias("day")).union(
            of_changed.select(wall_day("updated_at"))).distinct().collect()]
        redone = lifecycle.silver_events(
            current_orders(snapshot, moved.drop(RUN)), events.where(in_days("updated_at", days)).drop(RUN).distinct())
        lake.replace_touched(redone, silver_path, "updated_day", days)
        totals = order_totals(silver_jobs.read_silver(spark, silver_path)).coalesce(1).persist()
        lake.parquet_overwrite(totals.select("branch", "avg_delivery_time"), f"{lake_root}/gold/deliveries_avg")
        lake.parquet_overwrite(totals.select("branch", "deliveries_count"), f"{lake_root}/gold/deliveries_count")
        totals.unpersist()
        lake.write_marker(spark, mark, run)
    means = spark.read.parquet(f"{lake_root}/gold/deliveries_avg").withColumnRenamed("branch", "b")
    counts = spark.read.parquet(f"{lake_root}/gold/deliveries_count")
    return counts.join(means, F.col("branch").eqNullSafe(F.col("b"))).select("branch", "deliveries_count", "avg_delivery_time")


def lake_update(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Bring the caller's lake up to date; without one, build it from the earlier half of the events, then update it."""
    orders, history = tables.shop_orders(spark, root), tables.order_history(spark, root)
    changes = tables.order_changes(spark, root)
    if lake_root is None:
        lake_root = new_work_dir(spark, "lake")
        mid = history.agg(F.percentile_approx("history_id", 0.5, 10000)).first()[0]
        update_lake(spark, orders, history.where(F.col("history_id") <= F.lit(mid)), changes.limit(0), lake_root)
    return update_lake(spark, orders, history, changes, lake_root)


LAKE_UPDATE_SQL = f"""
WITH last AS (SELECT DISTINCT ON (order_id) * FROM order_changes ORDER BY order_id, change_lsn DESC),
o AS (SELECT DISTINCT order_id, order_time, branch FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM last)
      UNION ALL SELECT order_id, order_time, branch FROM last WHERE op <> 'D'),
h AS (SELECT DISTINCT * FROM order_history),
spans AS (SELECT o.branch, date_diff('second', o.order_time, d.updated_at) AS secs
          FROM o JOIN h n ON n.order_id = o.order_id AND n.status = 'new'
          JOIN h d ON d.order_id = o.order_id AND d.status = 'delivered'),
t AS (SELECT branch, count(*) AS spans, count(secs) AS n, CAST(sum(secs) AS HUGEINT) AS s FROM spans GROUP BY branch)
SELECT branch, CAST(spans AS BIGINT) AS deliveries_count, {rounded_mean_sql('s', 'n')} AS avg_delivery_time FROM t"""
