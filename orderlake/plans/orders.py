"""Order-level reports: milestones, current status, deliveries, funnels and backlogs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.timecols import epoch_micros, epoch_seconds, rounded_mean_days, seconds_to_days
from orderlake.operators import orders as ops
from orderlake.operators.reports import with_position
from orderlake.plans.sqlparts import rounded_mean_sql
from orderlake.sources import tables

AS_OF = dt.datetime(2026, 1, 1)
MICROS_PER_DAY = 86_400_000_000


def order_milestones(spark: SparkSession, root: str) -> DataFrame:
    """One row per known order with its first time in each lifecycle stage."""
    placed = (tables.shop_orders(spark, root).where(F.col("order_id").isNotNull())
              .groupBy("order_id").agg(F.min("order_time").alias("order_time")))
    ms = ops.milestones(tables.order_history(spark, root))
    both = placed.join(ms, "order_id", "full_outer")
    return both.select("order_id", "order_time", "new_at", "intransit_at", "delivered_at",
                       F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"))


ORDER_MILESTONES_SQL = """
WITH placed AS (SELECT order_id, min(order_time) AS order_time FROM shop_orders GROUP BY order_id),
ms AS (SELECT order_id, count(DISTINCT history_id) AS n_events,
              min(updated_at) FILTER (WHERE status = 'new') AS new_at,
              min(updated_at) FILTER (WHERE status = 'intransit') AS intransit_at,
              min(updated_at) FILTER (WHERE status = 'delivered') AS delivered_at
       FROM order_history WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT coalesce(p.order_id, m.order_id) AS order_id, order_time, new_at, intransit_at, delivered_at,
       CAST(coalesce(n_events, 0) AS BIGINT) AS n_events
FROM placed p FULL OUTER JOIN ms m ON p.order_id = m.order_id"""


def milestones_to_history(spark: SparkSession, root: str) -> DataFrame:
    """Milestones per order turned back into one status event per milestone reached."""
    ms = ops.milestones(tables.order_history(spark, root))
    return ops.milestones_to_history(ms)


MILESTONES_TO_HISTORY_SQL = """
SELECT order_id, status, min(updated_at) AS updated_at FROM order_history
WHERE order_id IS NOT NULL AND status IN ('new', 'intransit', 'delivered')
GROUP BY order_id, status"""


def order_delivery_time(spark: SparkSession, root: str) -> DataFrame:
    """One delivery time per order: earliest delivery after its earliest placement time."""
    d = ops.order_deliveries(tables.shop_orders(spark, root), tables.order_history(spark, root))
    return d.select("order_id", "order_time", "delivered_at", seconds_to_days("seconds").alias("delivery_days"))


ORDER_DELIVERY_SQL_CTE = """placed AS (SELECT order_id, min(order_time) AS order_time FROM shop_orders
                  WHERE order_id IS NOT NULL GROUP BY order_id),
delivered AS (SELECT order_id, min(updated_at) AS delivered_at FROM order_history
              WHERE status = 'delivered' AND order_id IS NOT NULL GROUP BY order_id),
deliveries AS (SELECT p.order_id, order_time, delivered_at,
                      date_diff('second', order_time, delivered_at) AS secs
               FROM placed p JOIN delivered d ON p.order_id = d.order_id)"""

ORDER_DELIVERY_TIME_SQL = f"""WITH {ORDER_DELIVERY_SQL_CTE}
SELECT order_id, order_time, delivered_at, CAST(secs AS DOUBLE) / 86400 AS delivery_days FROM deliveries"""


def gold_order_level_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean delivery days per branch counting each order once under each of its branch values."""
    orders = tables.shop_orders(spark, root)
    d = ops.order_deliveries(orders, tables.order_history(spark, root))
    branches = orders.where(F.col("order_id").isNotNull()).select("order_id", "branch").distinct()
    per = branches.join(d, "order_id", "inner")
    agg = per.groupBy("branch").agg(F.count(F.lit(1)).alias("n_orders"),
                                    F.sum(F.col("seconds").cast("decimal(38,0)")).alias("s"))
    return agg.select("branch", "n_orders", rounded_mean_days("s", "n_orders").alias("avg_delivery_time"))


GOLD_ORDER_LEVEL_AVG_SQL = f"""WITH {ORDER_DELIVERY_SQL_CTE},
branches AS (SELECT DISTINCT order_id, branch FROM shop_orders WHERE order_id IS NOT NULL),
agg AS (SELECT branch, count(*) AS n, CAST(sum(secs) AS HUGEINT) AS s
        FROM branches b JOIN deliveries d ON b.order_id = d.order_id GROUP BY branch)
SELECT branch, CAST(n AS BIGINT) AS n_orders, {rounded_mean_sql('s', 'n')} AS avg_delivery_time FROM agg"""


def latest_status_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Current status of every order: its most recent event and its event count."""
    history = tables.order_history(spark, root)
    latest = ops.latest_event(history)
    counts = ops.event_counts(history)
    return latest.join(counts, "order_id").select("order_id", "history_id", "status", "updated_at", "n_events")


LATEST_STATUS_PER_ORDER_SQL = """
WITH n AS (SELECT order_id, count(DISTINCT history_id) AS n_events FROM order_history
           WHERE order_id IS NOT NULL GROUP BY order_id),
latest AS (SELECT order_id, history_id, status, updated_at FROM order_history WHERE order_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, history_id DESC) = 1)
SELECT l.order_id, history_id, status, updated_at, n_events FROM latest l JOIN n ON l.order_id = n.order_id"""


def order_status_as_of(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Status of each order placed by ``as_of`` as it stood at that moment."""
    placed = (tables.shop_orders(spark, root)
              .where(F.col("order_id").isNotNull() & (F.col("order_time") <= ops.ntz(as_of)))
              .select("order_id").distinct())
    latest = ops.latest_event(tables.order_history(spark, root), as_of)
    return placed.join(latest, "order_id", "left").select("order_id", "status", "updated_at", "history_id")


ORDER_STATUS_AS_OF_SQL = """
WITH placed AS (SELECT DISTINCT order_id FROM shop_orders
                WHERE order_id IS NOT NULL AND order_time <= TIMESTAMP '2026-01-01 00:00:00'),
latest AS (SELECT order_id, status, updated_at, history_id FROM order_history
           WHERE order_id IS NOT NULL AND updated_at <= TIMESTAMP '2026-01-01 00:00:00'
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, history_id DESC) = 1)
SELECT p.order_id, status, updated_at, history_id FROM placed p LEFT JOIN latest l ON p.order_id = l.order_id"""


def stuck_orders(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, days: int = 30) -> DataFrame:
    """Orders whose latest status at ``as_of`` is in transit and older than ``days`` days."""
    latest = ops.latest_event(tables.order_history(spark, root), as_of)
    waited = F.lit(int(epoch_micros_py(as_of))) - epoch_micros("updated_at")
    stuck = latest.where((F.col("status") == "intransit") & (waited > days * MICROS_PER_DAY))
    return stuck.select("order_id", F.col("updated_at").alias("last_update"),
                        F.floor(waited / MICROS_PER_DAY).cast("bigint").alias("days_waiting"))


def epoch_micros_py(value: dt.datetime) -> int:
    """Microseconds since the epoch of a wall-clock datetime."""
    delta = value - dt.datetime(1970, 1, 1)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


STUCK_ORDERS_SQL = """
WITH latest AS (SELECT order_id, status, updated_at FROM order_history
                WHERE order_id IS NOT NULL AND updated_at <= TIMESTAMP '2026-01-01 00:00:00'
                QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, history_id DESC) = 1)
SELECT order_id, updated_at AS last_update,
       CAST(floor(date_diff('microsecond', updated_at, TIMESTAMP '2026-01-01 00:00:00') / 86400000000) AS BIGINT)
         AS days_waiting
FROM latest WHERE status = 'intransit'
  AND date_diff('microsecond', updated_at, TIMESTAMP '2026-01-01 00:00:00') > 30 * CAST(86400000000 AS BIGINT)"""


def open_order_backlog(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Orders placed but undelivered at ``as_of``, per branch and age band."""
    cutoff = ops.ntz(as_of)
    placed = (tables.shop_orders(spark, root)
              .where(F.col("order_id").isNotNull() & (F.col("order_time") <= cutoff))
              .select("order_id", "branch", "order_time").distinct())
    delivered = (tables.order_history(spark, root)
                 .where((F.col("status") == "delivered") & (F.col("updated_at") <= cutoff))
                 .select("order_id").distinct())
    open_rows = placed.join(delivered, "order_id", "left_anti")
    age = F.floor((F.lit(epoch_micros_py(as_of)) - epoch_micros("order_time")) / MICROS_PER_DAY)
    band = (F.when(age <= 7, "0-7").when(age <= 14, "8-14").when(age <= 30, "15-30").otherwise("31+"))
    return (open_rows.withColumn("age_band", band).groupBy("branch", "age_band")
            .agg(F.countDistinct("order_id").alias("n_orders")))


OPEN_ORDER_BACKLOG_SQL = """
WITH placed AS (SELECT DISTINCT order_id, branch, order_time FROM shop_orders
                WHERE order_id IS NOT NULL AND order_time <= TIMESTAMP '2026-01-01 00:00:00'),
open_rows AS (SELECT * FROM placed p WHERE NOT EXISTS (
                SELECT 1 FROM order_history h WHERE h.order_id = p.order_id AND h.status = 'delivered'
                  AND h.updated_at <= TIMESTAMP '2026-01-01 00:00:00')),
aged AS (SELECT order_id, branch,
                floor(date_diff('microsecond', order_time, TIMESTAMP '2026-01-01 00:00:00') / 86400000000) AS age
         FROM open_rows)
SELECT branch, CASE WHEN age <= 7 THEN '0-7' WHEN age <= 14 THEN '8-14' WHEN age <= 30 THEN '15-30'
                    ELSE '31+' END AS age_band, count(DISTINCT order_id) AS n_orders
FROM aged GROUP BY ALL"""


def lifecycle_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per branch: orders, and those that reached new, in transit and delivered."""
    branches = (tables.shop_orders(spark, root).where(F.col("order_id").isNotNull())
                .select("order_id", "branch").distinct())
    flags = ops.status_flags(tables.order_history(spark, root))
    per = branches.join(flags, "order_id", "left")
    return per.groupBy("branch").agg(
        F.count(F.lit(1)).alias("n_orders"),
        *[F.count_if(F.coalesce(F.col(f"has_{s}"), F.lit(False))).alias(f"n_{s}") for s in ops.MILESTONES])


LIFECYCLE_FUNNEL_SQL = """
WITH branches AS (SELECT DISTINCT order_id, branch FROM shop_orders WHERE order_id IS NOT NULL),
flags AS (SELECT order_id, bool_or(status = 'new') AS n, bool_or(status = 'intransit') AS t,
                 bool_or(status = 'delivered') AS d
          FROM order_history WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT branch, count(*) AS n_orders, count_if(coalesce(n, false)) AS n_new,
       count_if(coalesce(t, false)) AS n_intransit, count_if(coalesce(d, false)) AS n_delivered
FROM branches b LEFT JOIN flags f ON b.order_id = f.order_id GROUP BY branch"""


def time_to_ship(spark: SparkSession, root: str) -> DataFrame:
    """Days from placement to the first in-transit event, per branch."""
    rows = (tables.shop_orders(spark, root).where(F.col("order_id").isNotNull())
            .select("order_id", "order_time", "branch").distinct())
    shipped = (tables.order_history(spark, root)
               .where(F.col("order_id").isNotNull() & (F.col("status") == "intransit"))
               .groupBy("order_id").agg(F.min("updated_at").alias("shipped_at")))
    per = rows.join(shipped, "order_id").withColumn(
        "secs", epoch_seconds("shipped_at") - epoch_seconds("order_time"))
    agg = per.groupBy("branch").agg(F.count(F.lit(1)).alias("n_orders"), F.min("secs").alias("mn"),
                                    F.sum("secs").alias("sm"), F.max("secs").alias("mx"))
    return agg.select("branch", "n_orders", seconds_to_days("mn").alias("min_days"),
                      (F.col("sm").cast("double") / F.col("n_orders") / 86400.0).alias("avg_days"),
                      seconds_to_days("mx").alias("max_days"))


TIME_TO_SHIP_SQL = """
WITH rows AS (SELECT DISTINCT order_id, order_time, branch FROM shop_orders WHERE order_id IS NOT NULL),
shipped AS (SELECT order_id, min(updated_at) AS shipped_at FROM order_history
            WHERE order_id IS NOT NULL AND status = 'intransit' GROUP BY order_id),
per AS (SELECT branch, date_diff('second', order_time, shipped_at) AS secs
        FROM rows r JOIN shipped s ON r.order_id = s.order_id)
SELECT branch, count(*) AS n_orders, CAST(min(secs) AS DOUBLE) / 86400 AS min_days,
       CAST(sum(secs) AS DOUBLE) / count(*) / 86400 AS avg_days, CAST(max(secs) AS DOUBLE) / 86400 AS max_days
FROM per GROUP BY branch"""


def cohort_delivery_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per weekly order cohort, the orders delivered within 7, 14 and 30 days."""
    units = (tables.shop_orders(spark, root).where(F.col("order_id").isNotNull())
             .select("order_id", "order_time").distinct())
    deliveries = (tables.order_history(spark, root)
                  .where(F.col("order_id").isNotNull() & (F.col("status") == "delivered"))
                  .select("order_id", "updated_at").distinct())
    firsts = (units.join(deliveries, "order_id")
              .where(F.col("updated_at") >= F.col("order_time"))
              .groupBy("order_id", "order_time").agg(F.min("updated_at").alias("delivered_at")))
    per = units.join(firsts, ["order_id", "order_time"], "left")
    wait = epoch_micros("delivered_at") - epoch_micros("order_time")
    return (per.groupBy(F.to_date(F.date_trunc("week", "order_time")).alias("cohort_week"))
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 *[F.count_if(wait <= d * MICROS_PER_DAY).alias(f"n_within_{d}") for d in (7, 14, 30)]))


COHORT_DELIVERY_RATE_SQL = """
WITH units AS (SELECT DISTINCT order_id, order_time FROM shop_orders WHERE order_id IS NOT NULL),
firsts AS (SELECT u.order_id, u.order_time, min(h.updated_at) AS delivered_at
           FROM units u JOIN order_history h ON h.order_id = u.order_id
           WHERE h.status = 'delivered' AND h.updated_at >= u.order_time GROUP BY u.order_id, u.order_time),
per AS (SELECT u.order_time, date_diff('microsecond', u.order_time, f.delivered_at) AS w
        FROM units u LEFT JOIN firsts f ON u.order_id = f.order_id AND u.order_time = f.order_time)
SELECT CAST(date_trunc('week', order_time) AS DATE) AS cohort_week, count(*) AS n_orders,
       count(*) FILTER (WHERE w <= 7 * CAST(86400000000 AS BIGINT)) AS n_within_7,
       count(*) FILTER (WHERE w <= 14 * CAST(86400000000 AS BIGINT)) AS n_within_14,
       count(*) FILTER (WHERE w <= 30 * CAST(86400000000 AS BIGINT)) AS n_within_30
FROM per GROUP BY 1"""


def branch_month_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly branch scorecard: orders placed, delivered, delivered share and mean days."""
    orders = tables.shop_orders(spark, root).where(F.col("order_id").isNotNull())
    d = ops.order_deliveries(orders, tables.order_history(spark, root)).select("order_id", "seconds")
    units = orders.groupBy("order_id", "branch").agg(F.min("order_time").alias("first_time"))
    per = units.join(d, "order_id", "left").withColumn("month", F.to_date(F.date_trunc("month", "first_time")))
    agg = per.groupBy("branch", "month").agg(
        F.count(F.lit(1)).alias("n_orders"), F.count("seconds").alias("n_delivered"),
        F.sum(F.col("seconds").cast("decimal(38,0)")).alias("s"))
    return agg.select("branch", "month", "n_orders", "n_delivered",
                      (F.col("n_delivered") / F.col("n_orders")).alias("delivered_share"),
                      rounded_mean_days("s", "n_delivered").alias("avg_delivery_time"))


BRANCH_MONTH_KPIS_SQL = f"""WITH {ORDER_DELIVERY_SQL_CTE},
units AS (SELECT order_id, branch, min(order_time) AS first_time FROM shop_orders
          WHERE order_id IS NOT NULL GROUP BY order_id, branch),
per AS (SELECT branch, CAST(date_trunc('month', first_time) AS DATE) AS month, secs
        FROM units u LEFT JOIN deliveries d ON u.order_id = d.order_id),
agg AS (SELECT branch, month, count(*) AS n_orders, count(secs) AS n_delivered,
               CAST(sum(secs) AS HUGEINT) AS s FROM per GROUP BY branch, month)
SELECT branch, month, n_orders, n_delivered, n_delivered / n_orders AS delivered_share,
       CASE WHEN n_delivered > 0 THEN {rounded_mean_sql('s', 'n_delivered')} END AS avg_delivery_time FROM agg"""


def top_event_orders(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` orders with the most distinct events, most first (a distributed top-k)."""
    counts = ops.event_counts(tables.order_history(spark, root))
    top = counts.orderBy(F.desc("n_events"), F.asc("order_id")).limit(n)
    return with_position(top, [F.desc("n_events"), F.asc("order_id")]).select("position", "order_id", "n_events")


TOP_EVENT_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, order_id) - 1 AS BIGINT) AS position, order_id, n_events
FROM (SELECT order_id, count(DISTINCT history_id) AS n_events FROM order_history
      WHERE order_id IS NOT NULL GROUP BY order_id)
ORDER BY n_events DESC, order_id LIMIT 10"""
