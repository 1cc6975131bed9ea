"""Order-level views of the status history: milestones, latest status and deliveries.

Per-order results come from two-level aggregations: first by (order, event
key), which spreads an order with millions of events over many tasks, then by
order with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.timecols import epoch_seconds, wall_clock

MILESTONES = ("new", "intransit", "delivered")


def ntz(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal."""
    return wall_clock(value)


def order_events(history: DataFrame) -> DataFrame:
    """History rows with an order, exact repeats removed."""
    return history.where(F.col("order_id").isNotNull()).distinct()


def milestones(history: DataFrame, statuses: Sequence[str] = MILESTONES) -> DataFrame:
    """Per order: first time of each status (``<status>_at``) and distinct event count.

    Columns: order_id, n_events, then one ``<status>_at`` per status.
    """
    firsts = [F.min(F.when(F.col("status") == s, F.col("updated_at"))).alias(f"{s}_at") for s in statuses]
    per_event = (history.where(F.col("order_id").isNotNull())
                 .groupBy("order_id", "history_id").agg(*firsts))
    return per_event.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_events"), *[F.min(f"{s}_at").alias(f"{s}_at") for s in statuses])


def event_counts(history: DataFrame) -> DataFrame:
    """Per order: number of distinct history_id (n_events), counted in two levels."""
    per_event = (history.where(F.col("order_id").isNotNull())
                 .groupBy("order_id", "history_id").agg(F.count(F.lit(1)).alias("copies")))
    return per_event.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_events"))


def milestones_to_history(ms: DataFrame, statuses: Sequence[str] = MILESTONES,
                          key: str = "order_id") -> DataFrame:
    """One event per (order, milestone reached): key, status, updated_at."""
    long = ms.unpivot([key], [f"{s}_at" for s in statuses], "status", "updated_at")
    return (long.where(F.col("updated_at").isNotNull())
            .select(key, F.regexp_replace("status", "_at$", "").alias("status"), "updated_at"))


def latest_event(history: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Per order, its latest event (greatest updated_at, ties by greatest history_id).

    Optionally only events at or before ``as_of``. Columns: order_id, history_id,
    status, updated_at. A max over a struct is a partial aggregation.
    """
    events = history.where(F.col("order_id").isNotNull())
    if as_of is not None:
        events = events.where(F.col("updated_at") <= ntz(as_of))
    best = events.groupBy("order_id").agg(
        F.max(F.struct("updated_at", "history_id", "status")).alias("e"))
    return best.select("order_id", "e.history_id", "e.status", "e.updated_at")


def order_deliveries(orders: DataFrame, history: DataFrame, closing: str = "delivered") -> DataFrame:
    """Per order with orders rows and a delivery: earliest order_time, earliest delivery, seconds."""
    placed = (orders.where(F.col("order_id").isNotNull())
              .groupBy("order_id").agg(F.min("order_time").alias("order_time")))
    delivered = (history.where(F.col("order_id").isNotNull() & (F.col("status") == closing))
                 .groupBy("order_id").agg(F.min("updated_at").alias("delivered_at")))
    both = placed.join(delivered, "order_id", "inner")
    return both.withColumn("seconds", epoch_seconds("delivered_at") - epoch_seconds("order_time"))


def status_flags(history: DataFrame, statuses: Sequence[str] = MILESTONES) -> DataFrame:
    """Per order: ``has_<status>`` for each status it reached (exact text)."""
    return (history.where(F.col("order_id").isNotNull() & F.col("status").isin(*statuses))
            .groupBy("order_id")
            .agg(*[F.bool_or(F.col("status") == s).alias(f"has_{s}") for s in statuses]))
