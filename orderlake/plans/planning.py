"""Forecast of deliveries per branch and day, to plan staff and vans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.timecols import day_literal
from orderlake.operators.joins import join_null_safe
from orderlake.sources import tables

AS_OF, DAYS = dt.date(2026, 1, 1), 28
#: Longest time from placement to delivery that the forecast takes into account, and the days that tell the order rate.
MOST_LAG, RATE_DAYS = 90, 84


def delivered_by_branch(orders: DataFrame, history: DataFrame) -> DataFrame:
    """(order_id, branch, day): each distinct delivery once under each distinct raw branch of its order."""
    found = history.where("status = 'delivered' and order_id is not null").select("history_id", "order_id", F.to_date("updated_at").alias("day"))
    return found.dropDuplicates(["history_id"]).join(orders.select("order_id", "branch").distinct(), "order_id").select("order_id", "branch", "day")


def delivery_forecast(orders: DataFrame, history: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """(branch, day, n_forecast) from what was known at the start of ``as_of``.

    The share of orders delivered after each number of days comes from all branches. An open order is expected to
    follow it from its age on; orders still to come follow it too, at the branch's recent rate. All of this works on
    counts by branch and day of placement.
    """
    start = day_literal(as_of)
    known, seen = orders.where(F.to_date("order_time") < start), history.where(F.to_date("updated_at") < start)
    placed = known.groupBy("order_id", "branch").agg(F.to_date(F.min("order_time")).alias("placed"))
    delivered = delivered_by_branch(known, seen).groupBy("order_id", "branch").agg(F.min("day").alias("day"))
    trips = placed.join(delivered.withColumnRenamed("branch", "b"), [
        placed["order_id"] == delivered["order_id"], F.col("branch").eqNullSafe(F.col("b"))], "left").groupBy(
        "branch", "placed", F.when(F.col("day").isNotNull(), F.greatest(F.date_diff("day", "placed"), F.lit(0))).alias("lag")).agg(F.count("*").alias("n")).persist()

    # orders whose lag could be observed, and those delivered after it
    age = F.date_diff(start, "placed")
    lags = trips.groupBy(age.alias("age"), "lag").agg(F.sum("n").alias("n")).select(
        "n", "lag", F.explode(F.sequence(F.lit(0), F.least(F.col("age") - 1, F.lit(MOST_LAG)))).alias("after"))
    curve = {r["after"]: r["hit"] / r["n"] for r in lags.groupBy("after").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("lag") == F.col("after"), F.col("n"))), F.lit(0)).alias("hit")).collect()}
    shares = [curve.get(k, 0.0) for k in range(MOST_LAG + days + 1)]
    left = [max(1.0 - sum(shares[:k]), 1e-9) for k in range(MOST_LAG + days + 1)]
    share, open_share = (F.array(*[F.lit(float(x)) for x in values]) for values in (shares, left))
    upto = F.array(*[F.lit(float(sum(shares[:k + 1]))) for k in range(days)])

    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    waiting = trips.where(F.col("lag").isNull() & (age <= MOST_LAG)).select("branch", "n", age.alias("age"), ahead).select(
        "branch", "ahead", (F.col("n") * F.get(share, F.col("age") + F.col("ahead")) / F.get(open_share, F.col("age"))).alias("n"))
    recent = trips.groupBy("branch").agg(F.coalesce(F.sum(F.when(age <= RATE_DAYS, F.col("n"))), F.lit(0)).alias("n"))
    coming = recent.select("branch", "n", ahead).select("branch", "ahead", (F.col("n") / RATE_DAYS * F.get(upto, F.col("ahead"))).alias("n"))
    return waiting.unionByName(coming).groupBy("branch", F.date_add(start, F.col("ahead")).alias("day")).agg(F.sum("n").alias("n_forecast"))


def branch_delivery_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected and actual deliveries per branch for the four weeks from 2026-01-01."""
    orders, history = tables.shop_orders(spark, root), tables.order_history(spark, root)
    start = day_literal(AS_OF)
    counts = delivered_by_branch(orders, history).groupBy("branch", "day").agg(F.count("*").alias("n_actual"))
    days = counts.where(F.col("day") < start).select("branch").distinct().select(
        "branch", F.explode(F.sequence(start, F.date_add(start, DAYS - 1))).alias("day"))
    told = join_null_safe(days, delivery_forecast(orders, history, AS_OF, DAYS), ["branch", "day"], "left")
    return join_null_safe(told, counts, ["branch", "day"], "left").select(
        "branch", "day", F.coalesce("n_forecast", F.lit(0.0)).alias("n_forecast"), F.coalesce("n_actual", F.lit(0)).alias("n_actual"))
