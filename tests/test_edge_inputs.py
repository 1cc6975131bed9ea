"""Empty tables, changes delivered again, moved events, odd text and folder tables; all rows are made up."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from orderlake import session
from orderlake.plans import audits, changes, refresh
from orderlake.plans import lifecycle as silver_jobs
from orderlake.sources import lake, tables
from tests.helpers import T, rows, write_tables


def test_silver_merge_clears_days_that_lose_their_events(spark, scratch):
    orders = spark.createDataFrame([(1, T(2025, 1, 1), "north"), (2, T(2025, 1, 1), "north")], tables.SHOP_ORDERS)
    event = lambda *values: spark.createDataFrame([values], tables.ORDER_HISTORY)
    silver = f"{scratch}/silver"
    first = event(10, 1, "delivered", T(2025, 1, 5)).union(event(11, 2, "delivered", T(2025, 1, 6)))
    silver_jobs.store_silver(refresh.distinct_silver(orders, first), silver)
    refresh.merge_silver(spark, silver, f"{scratch}/a", orders, event(10, 1, "delivered", T(2025, 1, 9)))
    refresh.merge_silver(spark, silver, f"{scratch}/b", orders, event(11, 2, "intransit", T(2025, 1, 6)))
    found = silver_jobs.read_silver(spark, silver).select("history_id", "updated_at").collect()
    assert [tuple(r) for r in found] == [(10, T(2025, 1, 9))]


def test_increment_without_new_rows(spark, scratch):
    history = spark.createDataFrame([(5, 1, "new", T(2025, 1, 1))], tables.ORDER_HISTORY)
    paths = f"{scratch}/history", f"{scratch}/mark"
    assert refresh.append_increment(spark, history, *paths).count() == 1
    assert refresh.append_increment(spark, history, *paths).count() == 0
    assert lake.read_marker(spark, paths[1]) == 5
    assert refresh.append_increment(spark, history.limit(0), f"{scratch}/none", f"{scratch}/none-mark").count() == 0


def test_validation_of_an_empty_history(spark, scratch):
    root = write_tables(spark, scratch, shop_orders=[(1, T(2025, 1, 1), "north")], order_history=[])
    assert audits.history_validate(spark, root).count() == 0


def test_changes_delivered_again_close_nothing(spark):
    schema = tables.ORDER_CHANGES.fieldNames()
    change = lambda lsn, op, day: dict(change_lsn=lsn, op=op, order_id=1, order_time=T(2025, 1, 1), branch="north", committed_at=T(2025, 1, day))
    made = lambda *found: spark.createDataFrame([tuple(c[n] for n in schema) for c in found], tables.ORDER_CHANGES)
    stored = changes.validity_intervals(made(change(1, "I", 1), change(2, "U", 2)))
    merged = changes.close_intervals(stored, made(change(2, "U", 2), change(3, "U", 3)))
    assert sorted(r["change_lsn"] for r in merged.collect()) == [1, 2, 3]
    assert merged.where("is_current").count() == 1


def test_sessions_keep_the_settings_they_started_with(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        assert session.build_session().conf.get("spark.sql.shuffle.partitions") == "37"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    path = session.new_work_dir(spark, "unused")
    assert not os.path.exists(path.removeprefix("file:"))
