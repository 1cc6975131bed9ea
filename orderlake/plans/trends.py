"""Reports on what orders have in common and how it changes: status patterns and delivery-time shifts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.timecols import elapsed_days
from orderlake.operators.patterns import frequent_patterns
from orderlake.operators.shifts import shifts
from orderlake.sources import tables

#: A pattern is listed if one order in so many has it, and at least LEAST_ORDERS.
ORDERS_PER_PATTERN, LEAST_ORDERS = 1000, 10
#: Shortest stretch of a steady delivery time, and how much a shift must explain.
LEAST_DAYS, SHIFT_WEIGHT = 28, 4.0


def frequent_status_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Status patterns that at least 0.1 % of all orders share, even with other events in between."""
    events = tables.order_history(spark, root).where("order_id is not null and status is not null")
    orders = events.agg(F.count_distinct("order_id")).first()[0]
    least = max(LEAST_ORDERS, -(-orders // ORDERS_PER_PATTERN))
    found = frequent_patterns(events, "order_id", "status", ["updated_at", "history_id"], least)
    return found.select("pattern", "n_steps", F.col("n_keys").alias("n_orders"), (F.col("n_keys") / orders).alias("share"))


def daily_delivery_sums(orders: DataFrame, history: DataFrame) -> DataFrame:
    """(group, day, n, total, squares): days from placement to first delivery, by raw branch and day of delivery."""
    placed = orders.groupBy("order_id").agg(F.min("order_time").alias("placed"), F.collect_set(F.struct("branch")).alias("branches"))
    delivered = history.where("status = 'delivered' and order_id is not null").groupBy("order_id").agg(F.min("updated_at").alias("delivered"))
    took = placed.join(delivered, "order_id").select(
        F.inline("branches"), F.to_date("delivered").alias("day"), elapsed_days("placed", "delivered").alias("took"))
    return took.groupBy(F.col("branch").alias("group"), "day").agg(
        F.count("*").alias("n"), F.sum("took").alias("total"), F.sum(F.col("took") ** 2).alias("squares"))


def delivery_time_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a branch's delivery time changed lastingly, with the mean before and after.

    Only daily sums reach the search, so a group is as long as the calendar, whatever the number of orders.
    """
    def search(series: pd.DataFrame) -> pd.DataFrame:
        return shifts(series, SHIFT_WEIGHT, LEAST_DAYS)

    sums = daily_delivery_sums(tables.shop_orders(spark, root), tables.order_history(spark, root))
    return sums.groupBy("group").applyInPandas(search, "group string, shift_day date, avg_before double, avg_after double").select(
        F.col("group").alias("branch"), "shift_day", "avg_before", "avg_after")
