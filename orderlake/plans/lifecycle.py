"""Silver events, delivery spans and the silver preview and day-range reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.text import branch_key_udf
from orderlake.functions.timecols import day_literal, wall_clock
from orderlake.operators import lifecycle, reports
from orderlake.operators.joins import join_null_safe
from orderlake.plans.sqlparts import SILVER_CTE, SPANS_CTE
from orderlake.session import new_work_dir
from orderlake.sources import lake, tables


def build_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows from the two source tables, not stored."""
    return lifecycle.silver_events(tables.shop_orders(spark, root), tables.order_history(spark, root))


def store_silver(silver: DataFrame, path: str) -> None:
    """Replace the silver table, one folder per updated_day."""
    lake.partitioned_overwrite(silver, path, ["updated_day"])


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read stored silver; updated_day comes back from the folder names."""
    return lake.partitioned_scan(spark, path, tables.SILVER).select(*tables.SILVER.fieldNames())


def silver_order_events(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Build silver, store it partitioned by day (replacing any previous table) and read it back."""
    path = (lake_root or new_work_dir(spark, "lake")) + "/silver/allorders"
    store_silver(build_silver(spark, root), path)
    return read_silver(spark, path)


SILVER_ORDER_EVENTS_SQL = f"""WITH {SILVER_CTE}
SELECT order_id, order_time, branch, history_id, status, updated_at, updated_day FROM silver"""


def delivery_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every (opening, delivery) silver pair of an order with its elapsed days."""
    return lifecycle.delivery_spans(build_silver(spark, root))


DELIVERY_SPANS_SQL = f"""WITH {SPANS_CTE}
SELECT order_id, history_id, branch, start_time, end_time, CAST(secs AS DOUBLE) / 86400 AS delivery_time
FROM spans"""


def delivery_spans_by_branch_key(spark: SparkSession, root: str) -> DataFrame:
    """Delivery spans with the canonical branch key beside the raw branch.

    Span-level reports can then merge spelling variants the way the merged gold
    report does. The key is computed once per distinct branch spelling of the
    orders table (a few rows) and joined back null-safe, so a null branch keeps
    its spans with a null key; the join strategy is left to adaptive execution.
    """
    spans = lifecycle.delivery_spans(build_silver(spark, root))
    keys = (tables.shop_orders(spark, root).select("branch").distinct()
            .withColumn("branch_key", branch_key_udf(F.col("branch"))))
    keyed = join_null_safe(spans, keys, ["branch"])
    return keyed.select("order_id", "history_id", "branch", "branch_key", "start_time", "end_time",
                        "delivery_time")


DELIVERY_SPANS_BY_BRANCH_KEY_SQL = f"""WITH {SPANS_CTE}
SELECT order_id, history_id, branch,
       lower(trim(regexp_replace(nfc_normalize(branch), '\\s+', ' ', 'g'))) AS branch_key,
       start_time, end_time, CAST(secs AS DOUBLE) / 86400 AS delivery_time
FROM spans"""


def preview_order() -> list:
    """Time order of the preview: updated_at, history_id, order_time, branch, nulls first."""
    return [F.asc_nulls_first(c) for c in ("updated_at", "history_id", "order_time", "branch")]


def preview_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` silver events in time order, numbered from 0."""
    return reports.preview_rows(build_silver(spark, root), preview_order(), n)


PREVIEW_ROWS_SQL = f"""WITH {SILVER_CTE}
SELECT CAST(row_number() OVER (ORDER BY updated_at NULLS FIRST, history_id NULLS FIRST,
           order_time NULLS FIRST, branch NULLS FIRST) - 1 AS BIGINT) AS position,
       order_id, order_time, branch, history_id, status, updated_at, updated_day
FROM silver ORDER BY updated_at NULLS FIRST, history_id NULLS FIRST, order_time NULLS FIRST,
         branch NULLS FIRST LIMIT 20"""


def silver_day_range(spark: SparkSession, root: str, from_day: dt.date = dt.date(2025, 1, 1),
                     to_day: dt.date = dt.date(2025, 1, 31), lake_root: str | None = None) -> DataFrame:
    """Silver events of a range of days, read from the folders of those days only.

    Reads the silver table of ``lake_root``. Without a lake, the requested days alone are built and stored.
    """
    if lake_root:
        return read_day_range(spark, f"{lake_root}/silver/allorders", from_day, to_day)
    path = new_work_dir(spark, "lake") + "/silver/allorders"
    start, end = (wall_clock(dt.datetime.combine(d, dt.time())) for d in (from_day, to_day + dt.timedelta(days=1)))
    history = tables.order_history(spark, root).where((F.col("updated_at") >= start) & (F.col("updated_at") < end))
    store_silver(lifecycle.silver_events(tables.shop_orders(spark, root), history), path)
    return read_day_range(spark, path, from_day, to_day)


def read_day_range(spark: SparkSession, path: str, from_day: dt.date, to_day: dt.date) -> DataFrame:
    """Silver rows of the inclusive day range, read from only those folders."""
    return read_silver(spark, path).where(F.col("updated_day").between(day_literal(from_day), day_literal(to_day)))


SILVER_DAY_RANGE_SQL = f"""WITH {SILVER_CTE}
SELECT order_id, order_time, branch, history_id, status, updated_at, updated_day FROM silver
WHERE updated_day BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'"""
