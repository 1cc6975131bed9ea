"""Refreshes of silver and both gold reports as versions that readers open whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.timecols import wall_day
from orderlake.operators import lifecycle, reports
from orderlake.operators.joins import join_null_safe
from orderlake.plans.sqlparts import SPANS_CTE, rounded_mean_sql
from orderlake.session import new_work_dir
from orderlake.sources import lake, tables
from orderlake.sources.versions import TableVersions

GOLD = {"deliveries_avg": "position BIGINT, branch STRING, avg_delivery_time DOUBLE",
        "deliveries_count": "position BIGINT, branch STRING, deliveries_count BIGINT"}


def store_version(versions: TableVersions, orders: DataFrame, history: DataFrame) -> int:
    """Build silver and both gold tables as a new version and make it the current one."""
    path = versions.start()
    lake.partitioned_overwrite(lifecycle.silver_events(orders, history), f"{path}/orderevents", ["updated_day"])
    totals = lifecycle.span_totals(orders, history).persist()  # one row per branch
    lake.parquet_overwrite(reports.gold_average(totals).coalesce(1), f"{path}/deliveries_avg")
    lake.parquet_overwrite(reports.gold_count(totals).coalesce(1), f"{path}/deliveries_count")
    totals.unpersist()
    return versions.publish(path)


def gold_of(versions: TableVersions, version: int) -> DataFrame:
    """Both gold tables of one version as one: version, branch, deliveries_count, avg_delivery_time, is_current."""
    gold = versions.read(GOLD, version)
    both = join_null_safe(gold["deliveries_count"].drop("position"), gold["deliveries_avg"].drop("position"), ["branch"])
    return both.select(F.lit(version).alias("version"), "branch", "deliveries_count", "avg_delivery_time",
                       F.lit(version == versions.current()).alias("is_current"))


def lake_versions(spark: SparkSession, root: str) -> DataFrame:
    """Gold of two refreshes, of the events before July 2025 and of all, after going back to the first."""
    orders, history = tables.shop_orders(spark, root), tables.order_history(spark, root)
    versions = TableVersions(spark, new_work_dir(spark, "versions"))
    first = store_version(versions, orders, history.where(wall_day("updated_at") < F.lit("2025-07-01").cast("date")))
    second = store_version(versions, orders, history)
    versions.point_to(first)
    return gold_of(versions, first).unionByName(gold_of(versions, second))


LAKE_VERSIONS_SQL = f"""WITH {SPANS_CTE},
opened AS (SELECT s.order_id, s.branch, s.order_time, s.updated_at FROM silver s WHERE s.status = 'new'),
early AS (SELECT s.branch, date_diff('second', s.order_time, d.updated_at) AS secs
          FROM opened s JOIN silver d ON d.order_id = s.order_id AND d.status = 'delivered'
          WHERE s.updated_at < TIMESTAMP '2025-07-01' AND d.updated_at < TIMESTAMP '2025-07-01'),
both_runs AS (SELECT 1 AS version, branch, secs FROM early UNION ALL SELECT 2, branch, secs FROM spans),
t AS (SELECT version, branch, CAST(sum(secs) AS HUGEINT) AS s, count(*) AS n FROM both_runs GROUP BY version, branch)
SELECT version, branch, n AS deliveries_count, {rounded_mean_sql('s', 'n')} AS avg_delivery_time, version = 1 AS is_current FROM t"""
