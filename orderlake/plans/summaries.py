"""Reports that are answered from small stored summaries instead of all events."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.timecols import SECONDS_PER_DAY, day_literal, seconds_to_days
from orderlake.plans.spanstats import branch_spans
from orderlake.session import new_work_dir
from orderlake.sources import tables

#: A day's summary has about so many steps; a quantile's rank is off by one step of each day at most.
STEPS = 100
#: Nominal entries of a month's sketch, as a power of two: a standard error of 0.4 %.
SKETCH_BITS = 16
RANGES = [(dt.date(2024, 2, 10), dt.date(2024, 5, 20)), (dt.date(2025, 1, 1), dt.date(2025, 12, 31)),
          (dt.date(2024, 1, 1), dt.date(2026, 12, 31))]


def daily_summaries(spans: DataFrame, steps: int = STEPS) -> DataFrame:
    """(branch, day, summary): the spans that ended on a day as steps of equal weight, each with its longest span.

    ``spans`` holds branch, end_s, seconds and weight. All spans of a step but its longest weigh a ``steps``-th of
    the day at most, however heavy a single one is.
    """
    day = F.date_from_unix_date(F.floor(F.col("end_s") / SECONDS_PER_DAY).cast("int")).alias("day")
    lengths = spans.groupBy("branch", day, "seconds").agg(F.sum("weight").alias("w"))
    of_day = Window.partitionBy("branch", "day")
    before = F.coalesce(F.sum("w").over(of_day.orderBy("seconds").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stepped = lengths.withColumn("step", F.floor(before * steps / F.sum("w").over(of_day)))
    return stepped.groupBy("branch", "day", "step").agg(F.max("seconds").alias("seconds"), F.sum("w").alias("w")).groupBy(
        "branch", "day").agg(F.collect_list(F.struct("seconds", "w")).alias("summary"))


def range_quantiles(summaries: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]], shares: Sequence[float]) -> DataFrame:
    """(from_day, to_day, branch, n_spans, quantiles): seconds for each share, from daily summaries alone."""
    given = F.array(*[F.struct(day_literal(a).alias("from_day"), day_literal(b).alias("to_day")) for a, b in ranges])
    inside = summaries.select("branch", "summary", F.inline(F.filter(
        given, lambda r: F.col("day").between(r["from_day"], r["to_day"]))))
    key = ["from_day", "to_day", "branch"]
    lengths = inside.select(*key, F.inline("summary")).groupBy(*key, "seconds").agg(F.sum("w").alias("w"))
    whole = Window.partitionBy(*key)
    upto = F.sum("w").over(whole.orderBy("seconds").rowsBetween(Window.unboundedPreceding, 0))
    ranked = lengths.withColumn("upto", upto).withColumn("n_spans", F.sum("w").over(whole))
    return ranked.groupBy(*key, "n_spans").agg(F.array(*[
        F.min(F.when(F.col("upto") >= F.col("n_spans") * p, F.col("seconds"))) for p in shares]).alias("quantiles"))


def delivery_quantiles_any_range(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of delivery days per branch for three ranges of days, within 1 % of the rank."""
    folder = new_work_dir(spark, "span-summaries")
    daily_summaries(branch_spans(spark, root)).write.parquet(folder)
    found = range_quantiles(spark.read.parquet(folder), RANGES, [0.5, 0.9])
    return found.select("from_day", "to_day", "branch", F.col("n_spans").cast("long").alias("n_spans"),
                        seconds_to_days(F.get("quantiles", F.lit(0))).alias("p50_days"),
                        seconds_to_days(F.get("quantiles", F.lit(1))).alias("p90_days"))


def monthly_sketches(history: DataFrame) -> DataFrame:
    """(month, orders): a theta sketch of the orders that had events in each month."""
    month = F.trunc(F.to_date("updated_at"), "month").alias("month")
    return history.where("order_id is not null").groupBy(month).agg(F.theta_sketch_agg("order_id", SKETCH_BITS).alias("orders"))


def seen_in_both(sketches: DataFrame) -> DataFrame:
    """(first_month, second_month, n_both) for each two months, from their sketches alone."""
    last = sketches.agg(F.max("month")).first()[0]
    if last is None:
        last = dt.date(1970, 1, 1)
    earlier = sketches.where(F.col("month") < day_literal(last)).select(
        F.col("month").alias("first_month"), F.col("orders").alias("first_orders"),
        F.explode(F.sequence(F.add_months("month", 1), day_literal(last), F.expr("interval 1 month"))).alias("month"))
    return earlier.join(sketches, "month").select("first_month", F.col("month").alias("second_month"), F.theta_sketch_estimate(
        F.theta_intersection("first_orders", "orders")).cast("long").alias("n_both"))


def orders_seen_in_both(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of orders with events in both of any two months."""
    folder = new_work_dir(spark, "order-sketches")
    monthly_sketches(tables.order_history(spark, root)).write.parquet(folder)
    return seen_in_both(spark.read.parquet(folder))
