"""Captured changes: merges are idempotent and order-independent; intervals merge like one pass."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.operators import changes as cdc
from orderlake.plans import changes
from orderlake.sources import tables
from tests.helpers import T, rows


def test_merge_any_split_or_order_gives_same_state(spark, small):
    ch = tables.order_changes(spark, small)
    one = cdc.current_orders(cdc.merge_state(None, cdc.distinct_changes(ch)))
    parts = ch.randomSplit([0.3, 0.3, 0.4], seed=4)
    state = None
    for p in reversed(parts):
        state = cdc.merge_state(state, cdc.distinct_changes(p))
    state = cdc.merge_state(state, cdc.distinct_changes(parts[1]))
    assert rows(cdc.current_orders(state)) == rows(one)


def test_late_insert_does_not_revive_deleted_order(spark):
    schema = tables.ORDER_CHANGES
    d = spark.createDataFrame([(5, "D", 1, None, None, T(2024, 1, 5))], schema)
    i = spark.createDataFrame([(1, "I", 1, T(2024, 1, 1), "a", T(2024, 1, 1)),
                               (2, "U", 2, T(2024, 1, 1), "b", T(2024, 1, 2))], schema)
    state = cdc.merge_state(cdc.merge_state(None, d), i)
    assert [r.order_id for r in cdc.current_orders(state).collect()] == [2]


def test_interval_merge_equals_one_pass(spark, small):
    ch = cdc.distinct_changes(tables.order_changes(spark, small))
    mid = changes.lsn_median(ch)
    stored = changes.validity_intervals(ch.where(F.col("change_lsn") <= mid)).cache()
    merged = changes.close_intervals(stored, ch.where(F.col("change_lsn") > mid))
    assert rows(merged) == rows(changes.validity_intervals(ch))
