"""What past deliveries say about open orders: completion curves and days left in transit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.timecols import epoch_micros, wall_clock
from orderlake.sources import tables

AS_OF = dt.datetime(2026, 1, 1)


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour days between two times, rounded down."""
    return F.floor((epoch_micros(end) - epoch_micros(start)) / 86_400_000_000).cast("bigint")


def delivery_completion_curve(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Expected share of orders delivered by each day after placement, per branch.

    Orders that are still open count as at risk up to their present age, so recent orders and lost ones
    are not left out as they are from the mean delivery time (the Kaplan-Meier estimate).
    """
    now = wall_clock(as_of)
    placed = tables.shop_orders(spark, root).groupBy("order_id", "branch").agg(
        F.min("order_time").alias("order_time")).where(F.col("order_time") <= now)
    arrived = tables.order_history(spark, root).where((F.col("status") == "delivered") & (F.col("updated_at") <= now)).select(
        "order_id", "updated_at").distinct()
    orders = placed.join(arrived, "order_id", "left").groupBy("order_id", "branch", "order_time").agg(
        F.min(F.when(F.col("updated_at") >= F.col("order_time"), F.col("updated_at"))).alias("delivered_at"))
    ages = orders.groupBy("branch", whole_days("order_time", F.coalesce("delivered_at", now)).alias("day")).agg(
        F.count("*").alias("n"), F.count("delivered_at").alias("n_delivered"))
    at_risk = F.sum("n").over(Window.partitionBy("branch").orderBy(F.desc("day")))
    days = ages.withColumn("n_at_risk", at_risk).where("n_delivered > 0")
    still_open = F.product(1 - F.col("n_delivered") / F.col("n_at_risk")).over(Window.partitionBy("branch").orderBy("day"))
    return days.select("branch", "day", "n_at_risk", "n_delivered", (1 - still_open).alias("share_delivered"))


DELIVERY_COMPLETION_CURVE_SQL = """
WITH placed AS (SELECT order_id, branch, min(order_time) AS t FROM shop_orders GROUP BY ALL
                HAVING min(order_time) <= TIMESTAMP '2026-01-01'),
o AS (SELECT p.order_id, p.branch, p.t, min(h.updated_at) AS d
      FROM placed p LEFT JOIN order_history h ON h.order_id = p.order_id AND h.status = 'delivered'
           AND h.updated_at >= p.t AND h.updated_at <= TIMESTAMP '2026-01-01' GROUP BY ALL),
a AS (SELECT branch, d, (epoch_us(coalesce(d, TIMESTAMP '2026-01-01')) - epoch_us(t)) // 86400000000 AS day FROM o),
g AS (SELECT branch, day, count(*) AS n, count(d) AS k FROM a GROUP BY ALL),
r AS (SELECT branch, day, k, sum(n) OVER (PARTITION BY branch ORDER BY day DESC) AS at_risk FROM g)
SELECT branch, day, CAST(at_risk AS BIGINT) AS n_at_risk, k AS n_delivered,
       1 - product(1 - k / at_risk) OVER (PARTITION BY branch ORDER BY day) AS share_delivered
FROM r WHERE k > 0"""


def in_transit_eta(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Days left for every order in transit: the median of past trips that lasted at least as long as it waits.

    Trips are counted by their length in days first. What is then compared grows with the days that the
    history spans, not with the orders.
    """
    now = wall_clock(as_of)
    events = tables.order_history(spark, root).where(
        F.col("order_id").isNotNull() & (F.col("updated_at") <= now) & F.col("status").isin("intransit", "delivered"))
    orders = events.groupBy("order_id").agg(
        *[F.min(F.when(F.col("status") == s, F.col("updated_at"))).alias(name)
          for s, name in (("intransit", "shipped_at"), ("delivered", "delivered_at"))]).where("shipped_at is not null")
    trips = orders.where("delivered_at >= shipped_at").groupBy(
        whole_days("shipped_at", "delivered_at").alias("length")).agg(F.count("*").alias("n"))
    waiting = orders.where("delivered_at is null").select(
        "order_id", "shipped_at", whole_days("shipped_at", now).alias("days_waiting"))
    similar = trips.select("length", "n", F.explode(F.sequence(F.lit(0).cast("bigint"), "length")).alias("days_waiting")).join(
        waiting.select("days_waiting").distinct(), "days_waiting")
    wait = Window.partitionBy("days_waiting")
    known = similar.select(
        "days_waiting", "length", F.sum("n").over(wait).alias("n_similar"),
        F.sum("n").over(wait.orderBy("length")).alias("n_done")).where("2 * n_done >= n_similar").groupBy("days_waiting").agg(
        F.first("n_similar").alias("n_similar"), (F.min("length") - F.col("days_waiting")).alias("days_left"))
    return waiting.join(known, "days_waiting", "left").select(
        "order_id", "shipped_at", "days_waiting", F.coalesce("n_similar", F.lit(0)).alias("n_similar"), "days_left")


IN_TRANSIT_ETA_SQL = """
WITH o AS (SELECT order_id, min(updated_at) FILTER (status = 'intransit') AS s, min(updated_at) FILTER (status = 'delivered') AS d
           FROM order_history WHERE order_id IS NOT NULL AND updated_at <= TIMESTAMP '2026-01-01' GROUP BY order_id),
trips AS (SELECT (epoch_us(d) - epoch_us(s)) // 86400000000 AS length FROM o WHERE d >= s),
w AS (SELECT order_id, s, (epoch_us(TIMESTAMP '2026-01-01') - epoch_us(s)) // 86400000000 AS waiting
      FROM o WHERE s IS NOT NULL AND d IS NULL),
e AS (SELECT waiting, count(length) AS n, quantile_disc(length, 0.5) AS half
      FROM (SELECT DISTINCT waiting FROM w) LEFT JOIN trips ON length >= waiting GROUP BY waiting)
SELECT order_id, s AS shipped_at, waiting AS days_waiting, n AS n_similar, half - waiting AS days_left
FROM w JOIN e USING (waiting)"""
