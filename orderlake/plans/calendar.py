"""Calendar reports: daily and monthly volumes, time-of-week profile and day-end status counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.timecols import day_literal
from orderlake.operators import sequences, skew
from orderlake.sources import tables

LIFECYCLE = ("new", "intransit", "delivered")


def daily_branch_volume(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders placed per branch and wall-clock day."""
    orders = tables.shop_orders(spark, root).where(F.col("order_id").isNotNull())
    return (orders.groupBy(F.to_date("order_time").alias("order_day"), "branch")
            .agg(F.countDistinct("order_id").alias("n_orders")))


DAILY_BRANCH_VOLUME_SQL = """
SELECT CAST(order_time AS DATE) AS order_day, branch, count(DISTINCT order_id) AS n_orders
FROM shop_orders WHERE order_id IS NOT NULL GROUP BY ALL"""


def order_hour_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders placed per weekday (1 = Monday) and hour of day."""
    orders = tables.shop_orders(spark, root).where(F.col("order_id").isNotNull())
    return (orders.groupBy((F.weekday("order_time") + 1).cast("int").alias("weekday"),
                           F.hour("order_time").cast("int").alias("hour"))
            .agg(F.countDistinct("order_id").alias("n_orders")))


ORDER_HOUR_WEEKDAY_PROFILE_SQL = """
SELECT CAST(isodow(order_time) AS INTEGER) AS weekday, CAST(hour(order_time) AS INTEGER) AS hour,
       count(DISTINCT order_id) AS n_orders
FROM shop_orders WHERE order_id IS NOT NULL GROUP BY ALL"""


def monthly_branch_growth(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change in distinct orders placed per branch."""
    orders = tables.shop_orders(spark, root).where(F.col("order_id").isNotNull())
    monthly = (orders.groupBy("branch", F.to_date(F.date_trunc("month", "order_time")).alias("month"))
               .agg(F.countDistinct("order_id").alias("n_orders")))
    w = Window.partitionBy("branch").orderBy("month")
    prev = F.when(F.lag("month").over(w) == F.add_months("month", -1), F.lag("n_orders").over(w))
    out = monthly.withColumn("prev_orders", F.coalesce(prev, F.lit(0)).cast("bigint"))
    out = out.withColumn("change", F.col("n_orders") - F.col("prev_orders"))
    return out.withColumn("growth", F.when(F.col("prev_orders") > 0, F.col("change") / F.col("prev_orders")))


MONTHLY_BRANCH_GROWTH_SQL = """
WITH m AS (SELECT branch, CAST(date_trunc('month', order_time) AS DATE) AS month,
                  count(DISTINCT order_id) AS n_orders
           FROM shop_orders WHERE order_id IS NOT NULL GROUP BY ALL),
j AS (SELECT a.branch, a.month, a.n_orders, coalesce(b.n_orders, 0) AS prev_orders
      FROM m a LEFT JOIN m b ON a.branch IS NOT DISTINCT FROM b.branch
                            AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE))
SELECT branch, month, n_orders, prev_orders, n_orders - prev_orders AS change,
       CASE WHEN prev_orders > 0 THEN (n_orders - prev_orders) / prev_orders END AS growth FROM j"""


def daily_status_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """For every day, how many orders of each branch stood in each lifecycle status at day end.

    Each event holds its order's status from its own day until the day before
    the next event's day. Those day intervals become +1/-1 deltas per (branch,
    status); a running sum over days gives the count, and each count is
    expanded over the days until the next change. Nothing builds an
    orders-by-days grid.
    """
    orders = tables.shop_orders(spark, root).where(F.col("order_id").isNotNull())
    # the calendar bounds are one aggregated row, read back as two literals
    lo, hi = orders.agg(F.min(F.to_date("order_time")), F.max(F.to_date("order_time"))).first()
    if lo is None:
        return orders.sparkSession.createDataFrame([], "day DATE, branch STRING, status STRING, n_orders BIGINT")
    placed = orders.groupBy("order_id").agg(F.min(F.to_date("order_time")).alias("placed_day"))
    branches = orders.select("order_id", "branch").distinct()

    events = tables.order_history(spark, root).where(F.col("order_id").isNotNull()).distinct()
    hot = skew.hot_keys(tables.order_history(spark, root).select("order_id"), "order_id")
    seq = sequences.with_previous(events, "order_id", ("updated_at", "history_id"), [], hot=hot, descending=True)
    seq = seq.select("order_id", "status", F.to_date("updated_at").alias("day"),
                     F.to_date("prev_updated_at").alias("next_day"))
    iv = (seq.join(placed, "order_id")
          .select("order_id", "status",
                  F.greatest("day", "placed_day", day_literal(lo)).alias("first"),
                  F.least(F.coalesce(F.date_sub("next_day", 1), day_literal(hi)), day_literal(hi)).alias("last"))
          .where((F.col("first") <= F.col("last")) & F.col("status").isin(*LIFECYCLE)))
    keyed = iv.join(branches, "order_id")
    deltas = (keyed.select("branch", "status", F.col("first").alias("day"), F.lit(1).alias("dv"))
              .unionByName(keyed.select("branch", "status", F.date_add("last", 1).alias("day"),
                                        F.lit(-1).alias("dv")))
              .groupBy("branch", "status", "day").agg(F.sum("dv").alias("dv")))
    w = Window.partitionBy("branch", "status").orderBy("day")
    level = deltas.select("branch", "status", "day", F.sum("dv").over(w).alias("n"),
                          F.lead("day").over(w).alias("until"))
    level = level.where(F.col("n") > 0)
    days = F.explode(F.sequence("day", F.date_sub("until", 1)))
    return level.select(days.alias("day"), "branch", "status", F.col("n").cast("bigint").alias("n_orders"))


DAILY_STATUS_SNAPSHOT_SQL = """
WITH bounds AS (SELECT min(CAST(order_time AS DATE)) AS lo, max(CAST(order_time AS DATE)) AS hi
                FROM shop_orders WHERE order_id IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS day FROM bounds, range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
ev AS (SELECT DISTINCT order_id, history_id, status, updated_at FROM order_history WHERE order_id IS NOT NULL),
seq AS (SELECT order_id, status, updated_at,
               lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at, history_id) AS next_at FROM ev),
placed AS (SELECT order_id, min(order_time) AS placed_at FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1),
br AS (SELECT DISTINCT order_id, branch FROM shop_orders WHERE order_id IS NOT NULL)
SELECT day, branch, status, count(*) AS n_orders
FROM days JOIN seq ON seq.updated_at < day + INTERVAL 1 DAY
                  AND (next_at IS NULL OR next_at >= day + INTERVAL 1 DAY)
JOIN placed p ON p.order_id = seq.order_id AND p.placed_at < day + INTERVAL 1 DAY
JOIN br ON br.order_id = seq.order_id
WHERE status IN ('new', 'intransit', 'delivered')
GROUP BY ALL"""


def approx_distinct_orders_per_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct orders with a status event per day (HyperLogLog++, relative error ``rsd``)."""
    events = tables.order_history(spark, root).where(F.col("order_id").isNotNull())
    return (events.groupBy(F.to_date("updated_at").alias("updated_day"))
            .agg(F.approx_count_distinct("order_id", rsd).alias("approx_orders")))
