"""Lake maintenance: bronze copies, full refresh and incremental silver and gold updates.

Every stored layer is written under a lake folder. Full rewrites overwrite a
table; incremental jobs write each new version of a small state table to its
own folder, or stage rows before replacing only the partitions they touch,
so no plan ever overwrites a path it reads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.timecols import wall_clock
from orderlake.operators import lifecycle, reports
from orderlake.operators.gold_state import GoldState
from orderlake.operators.joins import join_null_safe
from orderlake.plans import lifecycle as silver_jobs
from orderlake.plans.sqlparts import SILVER_CTE, SPANS_CTE, rounded_mean_sql
from orderlake.session import new_work_dir
from orderlake.sources import lake, tables
from orderlake.sources.state import BucketedState

SOURCE_TABLES = ("shop_orders", "order_history")


class StageError(RuntimeError):
    """A refresh stage failed; later layers were left untouched."""


def bronze_snapshot_tables(sources: dict[str, Callable[[], DataFrame]], bronze_root: str,
                           spark: SparkSession) -> DataFrame:
    """Copy each source table unchanged into ``<bronze_root>/<name>``, replacing the previous copy.

    Every table is attempted even when one fails; failures are raised together
    afterwards. Returns (table_name, n_rows) of the copies.
    """
    copied, failed = [], {}
    for name, read in sources.items():
        try:
            lake.parquet_overwrite(read(), f"{bronze_root}/{name}")
            n = spark.read.parquet(f"{bronze_root}/{name}").count()
            copied.append((name, n))
        except Exception as ex:  # keep copying the other tables, report at the end
            failed[name] = ex
    if failed:
        raise StageError(f"bronze copy failed for {sorted(failed)}: {failed}")
    return spark.createDataFrame(copied, "table_name STRING, n_rows BIGINT")


def bronze_snapshot(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Copy both source tables into a bronze layer (a rerun replaces the copies) and report rows copied."""
    bronze = (lake_root or new_work_dir(spark, "lake")) + "/bronze"
    sources = {name: (lambda n=name: tables.read_table(spark, root, n)) for name in SOURCE_TABLES}
    return bronze_snapshot_tables(sources, bronze, spark)


BRONZE_SNAPSHOT_SQL = """
SELECT 'shop_orders' AS table_name, count(*) AS n_rows FROM shop_orders
UNION ALL SELECT 'order_history', count(*) FROM order_history"""


def refresh(spark: SparkSession, sources: dict[str, Callable[[], DataFrame]], lake_root: str) -> DataFrame:
    """Rebuild bronze, silver and both gold tables, each from the stored layer before it.

    Stops at the first failing stage. Gold is computed once as per-branch
    totals and both reports are derived from it. Returns branch,
    avg_delivery_time and deliveries_count read back from the stored gold.
    """
    bronze = f"{lake_root}/bronze"
    bronze_snapshot_tables(sources, bronze, spark)
    try:
        orders = lake.parquet_scan(spark, f"{bronze}/shop_orders", tables.SHOP_ORDERS)
        history = lake.parquet_scan(spark, f"{bronze}/order_history", tables.ORDER_HISTORY)
        silver_jobs.store_silver(lifecycle.silver_events(orders, history), f"{lake_root}/silver/allorders")
    except Exception as ex:
        raise StageError(f"silver stage failed: {ex}") from ex
    try:
        silver = silver_jobs.read_silver(spark, f"{lake_root}/silver/allorders")
        totals = lifecycle.silver_span_totals(silver)
        lake.parquet_overwrite(totals.coalesce(1), f"{lake_root}/gold/branch_totals")
        stored = spark.read.parquet(f"{lake_root}/gold/branch_totals")
        lake.parquet_overwrite(reports.gold_average(stored).coalesce(1), f"{lake_root}/gold/deliveries_avg")
        lake.parquet_overwrite(reports.gold_count(stored).coalesce(1), f"{lake_root}/gold/deliveries_count")
    except Exception as ex:
        raise StageError(f"gold stage failed: {ex}") from ex
    avg = spark.read.parquet(f"{lake_root}/gold/deliveries_avg").select("branch", "avg_delivery_time")
    cnt = spark.read.parquet(f"{lake_root}/gold/deliveries_count").select("branch", "deliveries_count")
    return join_null_safe(avg, cnt, ["branch"])


def full_refresh(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Rebuild every layer of a lake folder from the source tables and return the stored gold values."""
    lake_root = lake_root or new_work_dir(spark, "lake")
    sources = {name: (lambda n=name: tables.read_table(spark, root, n)) for name in SOURCE_TABLES}
    return refresh(spark, sources, lake_root)


FULL_REFRESH_SQL = f"""WITH {SPANS_CTE},
t AS (SELECT branch, CAST(sum(secs) AS HUGEINT) AS s, count(*) AS n FROM spans GROUP BY branch)
SELECT branch, {rounded_mean_sql('s', 'n')} AS avg_delivery_time, CAST(n AS BIGINT) AS deliveries_count FROM t"""


HISTORY_PART = "from_mark"


def append_increment(spark: SparkSession, history: DataFrame, bronze_history: str, mark_path: str,
                     default_mark: int = 0) -> DataFrame:
    """Append history rows above the stored high-water mark to bronze, then store the new mark.

    The rows of one run go to the partition named by the mark the run started
    from and replace it, so a run stopped before storing its mark is simply
    repeated and leaves no row twice. Returns the rows appended.
    """
    mark = lake.read_marker(spark, mark_path, default_mark)
    rows = history.where(F.col("history_id") > F.lit(mark)).withColumn(HISTORY_PART, F.lit(mark).cast("bigint"))
    lake.replace_partitions(rows, bronze_history, [HISTORY_PART])
    stored = lake.partitioned_scan(spark, bronze_history, rows.schema)
    added = stored.where(F.col(HISTORY_PART) == mark)
    new_mark = added.agg(F.max("history_id")).first()[0]
    lake.write_marker(spark, mark_path, new_mark if new_mark is not None else mark)
    return added.select("history_id", "order_id", "status", "updated_at")


def bronze_history_increment(spark: SparkSession, root: str, last_history_id: int = 0,
                             lake_root: str | None = None) -> DataFrame:
    """Append the history rows that a lake lacks to its log of status events, and return them.

    A new lake takes the rows above ``last_history_id``; later runs go on after the highest key that it has.
    """
    folder = lake_root or new_work_dir(spark, "lake")
    return append_increment(spark, tables.order_history(spark, root), f"{folder}/bronze/order_history_log",
                            f"{folder}/marks/order_history", last_history_id)


BRONZE_HISTORY_INCREMENT_SQL = "SELECT history_id, order_id, status, updated_at FROM order_history WHERE history_id > 0"


# silver_incremental_merge --------------------------------------------------------------------------

def distinct_silver(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Silver with exact repeated rows of either table counted once."""
    return lifecycle.silver_events(orders.distinct(), history.distinct())


INDEX_SCHEMA = "history_id BIGINT, updated_day DATE"


def silver_key_index(spark: SparkSession, folder: str, width: int = 1_000_000) -> BucketedState:
    """Index of the day that holds each event key in silver, stored in key-range buckets."""
    return BucketedState(spark, folder, "history_id", INDEX_SCHEMA, width)


def index_rows(silver: DataFrame) -> DataFrame:
    return silver.select("history_id", "updated_day").distinct()


def merge_silver(spark: SparkSession, silver_path: str, staging: str, orders: DataFrame,
                 batch: DataFrame, index: BucketedState | None = None, version: int | None = None) -> None:
    """Merge a batch of status events into day-partitioned silver by history_id.

    Rows of a history_id seen again are replaced, never added. Only the days
    that hold the batch's rows, or stored rows of its history_ids, are
    rewritten: their new content is staged first, then swapped in with a
    dynamic partition overwrite. With a key ``index`` the stored days of the
    batch's keys come from the index buckets of those keys (and the index is
    updated as ``version``); without one, silver's key column is scanned.
    """
    near = orders.join(batch.select("order_id").distinct(), "order_id", "left_semi")
    new_rows = distinct_silver(near, batch).persist()
    stored = silver_jobs.read_silver(spark, silver_path)
    ids = batch.select("history_id").distinct()
    if index is not None:
        old_days = index.read_keys(ids, version - 1).select("updated_day")
    else:
        old_days = stored.join(ids, "history_id", "left_semi").select("updated_day")
    # one row per day of the fixed calendar span, so the list stays small
    days = [r[0] for r in new_rows.select("updated_day").union(old_days).distinct().collect()]
    kept = stored.where(F.col("updated_day").isin(days)).join(ids, "history_id", "left_anti")
    content = kept.unionByName(new_rows.select(*kept.columns)).distinct()
    lake.partitioned_overwrite(content, staging, ["updated_day"])
    lake.swap_partitions(spark, staging, silver_path, tables.SILVER, "updated_day", days)
    if index is not None:
        index.write(index_rows(new_rows), version, version - 1)
    new_rows.unpersist()


SPLIT_AT = dt.datetime(2025, 7, 1)


def silver_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """Load silver from events before 1 July 2025, merge the rest, merge the rest again."""
    folder = new_work_dir(spark, "lake")
    silver_path = f"{folder}/silver/allorders"
    orders = tables.shop_orders(spark, root)
    history = tables.order_history(spark, root)
    cut = wall_clock(SPLIT_AT)
    index = silver_key_index(spark, f"{folder}/silver/allorders_keys")
    silver_jobs.store_silver(distinct_silver(orders, history.where(F.col("updated_at") < cut)), silver_path)
    index.write(index_rows(silver_jobs.read_silver(spark, silver_path)), 1, None)
    late = history.where(F.col("updated_at") >= cut)
    merge_silver(spark, silver_path, f"{folder}/staging/1", orders, late, index, 2)
    merge_silver(spark, silver_path, f"{folder}/staging/2", orders, late, index, 3)
    return silver_jobs.read_silver(spark, silver_path)


SILVER_INCREMENTAL_MERGE_SQL = f"""WITH {SILVER_CTE.replace('FROM shop_orders o JOIN order_history h',
                                                         'FROM (SELECT DISTINCT * FROM shop_orders) o '
                                                         'JOIN (SELECT DISTINCT * FROM order_history) h')}
SELECT order_id, order_time, branch, history_id, status, updated_at, updated_day FROM silver"""


# gold_incremental_update ---------------------------------------------------------------------------

def gold_incremental_update(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Gold from events up to the median key, then the rest as an increment, applied twice.

    In a lake that has the increments already, nothing changes.
    """
    history = tables.order_history(spark, root)
    mid = history.agg(F.percentile_approx("history_id", 0.5, 10000)).first()[0]
    state = GoldState(spark, f"{lake_root or new_work_dir(spark, 'lake')}/gold-state", tables.shop_orders(spark, root))
    state.apply(history.where(F.col("history_id") <= mid), f"..{mid}")
    increment = history.where(F.col("history_id") > mid)
    state.apply(increment, f"{mid}..")
    state.apply(increment, f"{mid}..")
    return state.report()


GOLD_INCREMENTAL_UPDATE_SQL = f"""WITH {SPANS_CTE},
t AS (SELECT branch, CAST(sum(secs) AS HUGEINT) AS s, count(*) AS n FROM spans GROUP BY branch)
SELECT branch, CAST(n AS BIGINT) AS deliveries_count, {rounded_mean_sql('s', 'n')} AS avg_delivery_time FROM t"""
