"""Silver events, delivery spans and exact span totals.

Silver pairs each status event with every row of its order and drops in-transit
events. A delivery span pairs each opening (``new``) silver row with each
closing (``delivered``) silver row of the same order, so m opening rows and n
closing rows give m x n spans and repeated rows multiply.

Reports over spans never need the pairs themselves. ``span_totals`` counts and
sums them algebraically from per-order aggregates: with c orders rows of one
(branch, start), k orders rows in all, m opening and n closing events whose end
times sum to S, that group owns ``m*c*k*n`` spans whose seconds add up to
``m*c*k*(S - n*start)``. Every aggregate is partial (map-side), so an order with
millions of events collapses before any shuffle and no pair is materialised.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.timecols import elapsed_days, epoch_seconds, wall_day

SILVER_COLUMNS = ("order_id", "order_time", "branch", "history_id", "status", "updated_at")


def exclude_status(history: DataFrame, statuses: Sequence[str] = ("intransit",)) -> DataFrame:
    """Keep events whose status is known and not one of ``statuses`` (exact text)."""
    return history.where(F.col("status").isNotNull() & ~F.col("status").isin(*statuses))


def select_status(events: DataFrame, status: str) -> DataFrame:
    """Keep events whose status is exactly ``status``."""
    return events.where(F.col("status") == F.lit(status))


def join_history(orders: DataFrame, history: DataFrame, key: str = "order_id") -> DataFrame:
    """One-to-many inner equi-join of orders to their events; null keys never match."""
    return orders.join(history, key, "inner")


def silver_events(orders: DataFrame, history: DataFrame,
                  excluded: Sequence[str] = ("intransit",)) -> DataFrame:
    """Each status event joined to each row of its order, in-transit events dropped.

    Columns: order_id, order_time, branch, history_id, status, updated_at and
    updated_day, the wall-clock date of updated_at. The result is a multiset:
    repeated rows on either side multiply.
    """
    events = exclude_status(history, excluded)
    joined = join_history(orders.select("order_id", "order_time", "branch"),
                          events.select("history_id", "order_id", "status", "updated_at"))
    return joined.select(*SILVER_COLUMNS, wall_day("updated_at").alias("updated_day"))


def delivery_spans(silver: DataFrame, opening: str = "new", closing: str = "delivered") -> DataFrame:
    """Pair every opening silver row with every closing silver row of its order.

    Start time, branch and history_id come from the opening row; the end time is
    the closing row's updated_at. delivery_time is elapsed days between whole
    seconds, negative when the delivery precedes the order.
    """
    starts = select_status(silver, opening).select(
        "order_id", "history_id", "branch", F.col("order_time").alias("start_time"))
    ends = select_status(silver, closing).select(
        "order_id", F.col("updated_at").alias("end_time"))
    pairs = starts.join(ends, "order_id", "inner")
    return pairs.select(
        "order_id", "history_id", "branch", "start_time", "end_time",
        elapsed_days("start_time", "end_time").alias("delivery_time"))


def _opening_side(orders: DataFrame, history: DataFrame, by: Sequence[str], opening: str) -> DataFrame:
    """Per (order, by, start second): c orders rows, m opening events and k orders rows in all."""
    opened = (history.where(F.col("order_id").isNotNull() & (F.col("status") == opening))
              .groupBy("order_id").agg(F.count(F.lit(1)).alias("m")))
    # orders rows rarely repeat, so a map-side combine saves little; one hash
    # exchange by order_id serves this aggregate, the join and the window below
    rows = (orders.where(F.col("order_id").isNotNull()).repartition("order_id")
            .groupBy("order_id", *by, epoch_seconds("order_time").alias("start_s"))
            .agg(F.count(F.lit(1)).alias("c")))
    side = rows.join(opened, "order_id", "inner")
    # rows and opened are both hash-partitioned by order_id after the join, so
    # this per-order window adds no exchange.
    return side.withColumn("k", F.sum("c").over(Window.partitionBy("order_id")))


def span_totals(orders: DataFrame, history: DataFrame, by: Sequence[str] = ("branch",),
                end_by: Mapping[str, Column] | None = None,
                opening: str = "new", closing: str = "delivered") -> DataFrame:
    """Exact span count and integer second sum per group, without building the pairs.

    ``by`` names orders columns taken from the opening row; ``end_by`` maps names
    to expressions over the closing event's ``updated_at`` (for example the
    month of delivery). Returns ``*by, *end_by, n_spans, total_seconds``.
    The status filters are exact, so the in-transit exclusion of silver never
    changes the result and need not be applied.
    """
    end_by = dict(end_by or {})
    start = _opening_side(orders, history, by, opening)
    closed = (history.where(F.col("order_id").isNotNull() & (F.col("status") == closing))
              .groupBy("order_id", *[expr.alias(name) for name, expr in end_by.items()])
              .agg(F.count(F.lit(1)).alias("n"),
                   F.sum(epoch_seconds("updated_at").cast("decimal(38,0)")).alias("s")))
    both = start.join(closed, "order_id", "inner")
    weight = F.col("m") * F.col("c") * F.col("k")
    return (both.groupBy(*by, *end_by.keys())
            .agg(F.sum((weight * F.col("n")).cast("decimal(38,0)")).cast("bigint").alias("n_spans"),
                 F.sum(weight.cast("decimal(38,0)")
                       * (F.col("s") - F.col("n") * F.col("start_s"))).alias("total_seconds")))


def weighted_spans(orders: DataFrame, history: DataFrame, by: Sequence[str] = ("branch",),
                   opening: str = "new", closing: str = "delivered") -> DataFrame:
    """Distinct (group, start, end) span shapes with their multiplicity ``weight``.

    Equal spans of one order collapse into one row before the pairing join, so
    the join emits one row per distinct (start, end) combination instead of one
    per silver pair. Columns: order_id, *by, start_s, end_s, seconds, weight.
    """
    start = _opening_side(orders, history, by, opening)
    closed = (history.where(F.col("order_id").isNotNull() & (F.col("status") == closing))
              .groupBy("order_id", epoch_seconds("updated_at").alias("end_s"))
              .agg(F.count(F.lit(1)).alias("n")))
    both = start.join(closed, "order_id", "inner")
    return both.select(
        "order_id", *by, "start_s", "end_s",
        (F.col("end_s") - F.col("start_s")).alias("seconds"),
        (F.col("m") * F.col("c") * F.col("k") * F.col("n")).alias("weight"))


def silver_span_totals(silver: DataFrame, by: Sequence[str] = ("branch",),
                       end_by: Mapping[str, Column] | None = None,
                       opening: str = "new", closing: str = "delivered") -> DataFrame:
    """``span_totals`` computed from stored silver rows instead of the source tables.

    Silver rows already carry the orders-row multiplicity, so a opening rows of one
    (order, branch, start) and b closing rows of the order own ``a*b`` spans.
    """
    end_by = dict(end_by or {})
    start = (select_status(silver, opening)
             .groupBy("order_id", *by, epoch_seconds("order_time").alias("start_s"))
             .agg(F.count(F.lit(1)).alias("a")))
    closed = (select_status(silver, closing)
              .groupBy("order_id", *[expr.alias(name) for name, expr in end_by.items()])
              .agg(F.count(F.lit(1)).alias("b"),
                   F.sum(epoch_seconds("updated_at").cast("decimal(38,0)")).alias("s")))
    both = start.join(closed, "order_id", "inner")
    return (both.groupBy(*by, *end_by.keys())
            .agg(F.sum((F.col("a") * F.col("b")).cast("decimal(38,0)")).cast("bigint").alias("n_spans"),
                 F.sum(F.col("a").cast("decimal(38,0)")
                       * (F.col("s") - F.col("b") * F.col("start_s"))).alias("total_seconds")))


def pair_milestones(events: DataFrame, key: str = "order_id", first: str = "new",
                    last: str = "delivered") -> DataFrame:
    """Pair each ``first`` event with each ``last`` event of the same key (the span self-join)."""
    return delivery_spans(events, opening=first, closing=last)
