"""Stored layers: round trips, overwrite semantics, increments, refresh idempotence and failures."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderlake.operators import lifecycle
from orderlake.plans import lifecycle as silver_jobs
from orderlake.plans import refresh
from orderlake.sources import lake, tables
from tests.helpers import rows, write_tables, T


def test_partitioned_round_trip_and_overwrite_drops_days(spark, small, scratch):
    silver = silver_jobs.build_silver(spark, small)
    path = f"{scratch}/silver"
    silver_jobs.store_silver(silver, path)
    assert rows(silver_jobs.read_silver(spark, path)) == rows(silver)
    first_day = silver.agg(F.min("updated_day")).first()[0]
    rest = silver.where(F.col("updated_day") > first_day)
    silver_jobs.store_silver(rest, path)
    back = silver_jobs.read_silver(spark, path)
    assert rows(back) == rows(rest)
    assert back.where(F.col("updated_day") == first_day).count() == 0


def test_empty_layer_reads_with_schema(spark, scratch):
    empty = spark.createDataFrame([], tables.SILVER)
    silver_jobs.store_silver(empty, f"{scratch}/empty")
    assert silver_jobs.read_silver(spark, f"{scratch}/empty").count() == 0


def test_day_range_reads_only_requested_folders(spark, small, scratch):
    path = f"{scratch}/silver"
    silver_jobs.store_silver(silver_jobs.build_silver(spark, small), path)
    df = silver_jobs.read_day_range(spark, path, dt.date(2025, 1, 1), dt.date(2025, 1, 31))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(updated_day" in plan
    assert all(dt.date(2025, 1, 1) <= r.updated_day <= dt.date(2025, 1, 31) for r in df.collect())


def test_history_increment_is_idempotent(spark, small, scratch):
    history = tables.order_history(spark, small)
    bronze, mark = f"{scratch}/bronze", f"{scratch}/mark"
    first = refresh.append_increment(spark, history, bronze, mark)
    assert rows(first) == rows(history.where("history_id > 0"))
    assert refresh.append_increment(spark, history, bronze, mark).count() == 0
    # a run stopped before storing its mark is repeated from the old mark
    lake.write_marker(spark, mark, 0)
    refresh.append_increment(spark, history, bronze, mark)
    stored = spark.read.parquet(bronze)
    assert stored.count() == history.count()
    top = history.agg(F.max("history_id")).first()[0]
    assert lake.read_marker(spark, mark) == top
    more = history.where(F.col("history_id") > top - 50)
    backfill = more.withColumn("history_id", F.col("history_id") + 1000)
    got = refresh.append_increment(spark, backfill, bronze, mark)
    assert got.count() == backfill.count()


def test_full_refresh_twice_gives_same_tables(spark, small, scratch):
    sources = {n: (lambda n=n: tables.read_table(spark, small, n)) for n in refresh.SOURCE_TABLES}
    a = rows(refresh.refresh(spark, sources, scratch))
    b = rows(refresh.refresh(spark, sources, scratch))
    assert a == b
    assert rows(spark.read.parquet(f"{scratch}/bronze/order_history")) == rows(tables.order_history(spark, small))


def test_refresh_stops_and_leaves_gold_when_a_source_fails(spark, small, scratch):
    good = {n: (lambda n=n: tables.read_table(spark, small, n)) for n in refresh.SOURCE_TABLES}
    refresh.refresh(spark, good, scratch)
    before = rows(spark.read.parquet(f"{scratch}/gold/deliveries_avg"))
    broken = dict(good)
    broken["shop_orders"] = lambda: tables.read_table(spark, os.path.join(scratch, "missing"), "shop_orders")
    with pytest.raises(refresh.StageError):
        refresh.refresh(spark, broken, scratch)
    # the other table was still copied, and gold was left untouched
    assert rows(spark.read.parquet(f"{scratch}/gold/deliveries_avg")) == before


def test_silver_merge_replaces_by_key(spark, small, scratch):
    orders = tables.shop_orders(spark, small)
    history = tables.order_history(spark, small)
    cut = F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz")
    path = f"{scratch}/silver"
    silver_jobs.store_silver(refresh.distinct_silver(orders, history.where(F.col("updated_at") < cut)), path)
    late = history.where(F.col("updated_at") >= cut)
    refresh.merge_silver(spark, path, f"{scratch}/st1", orders, late)
    refresh.merge_silver(spark, path, f"{scratch}/st2", orders, late)
    assert rows(silver_jobs.read_silver(spark, path)) == rows(refresh.distinct_silver(orders, history))
    # an event seen again with a new status replaces the old row
    moved = late.limit(5).withColumn("status", F.lit("returned"))
    refresh.merge_silver(spark, path, f"{scratch}/st3", orders, moved)
    ids = [r[0] for r in moved.select("history_id").collect()]
    back = silver_jobs.read_silver(spark, path).where(F.col("history_id").isin(ids))
    assert {r.status for r in back.collect()} <= {"returned"}


def test_gold_increments_match_one_pass(spark, small, scratch):
    history = tables.order_history(spark, small)
    state = refresh.GoldState(spark, scratch, tables.shop_orders(spark, small))
    state.apply(history.where("history_id <= 1000"), "a")
    state.apply(history.where("history_id > 1000 AND history_id <= 3000"), "b")
    state.apply(history.where("history_id > 3000"), "c")
    state.apply(history.where("history_id > 3000"), "c")
    totals = lifecycle.span_totals(tables.shop_orders(spark, small), history)
    want = rows(totals.select("branch", "n_spans", "total_seconds"))
    got = rows(spark.read.parquet(f"{scratch}/totals/v{state.version:05d}").select("branch", "n_spans", "total_seconds"))
    assert got == want


def test_bronze_copies_every_table_then_reports_failure(spark, small, scratch):
    sources = {"order_history": lambda: tables.order_history(spark, small),
               "shop_orders": lambda: tables.read_table(spark, os.path.join(scratch, "nowhere"), "shop_orders")}
    with pytest.raises(refresh.StageError):
        refresh.bronze_snapshot_tables(sources, f"{scratch}/bronze", spark)
    assert spark.read.parquet(f"{scratch}/bronze/order_history").count() == tables.order_history(spark, small).count()


def test_edge_tables_write(spark, scratch):
    root = write_tables(spark, f"{scratch}/src", shop_orders=[(1, T(2024, 1, 1), "a")],
                        order_history=[(1, 1, "new", T(2024, 1, 1)), (2, 1, "delivered", T(2024, 1, 3))])
    out = refresh.full_refresh(spark, root).collect()
    assert [(r.branch, r.avg_delivery_time, r.deliveries_count) for r in out] == [("a", 2.0, 1)]


def test_bronze_rerun_replaces_copies(spark, small, scratch):
    sources = {n: (lambda n=n: tables.read_table(spark, small, n)) for n in refresh.SOURCE_TABLES}
    first = rows(refresh.bronze_snapshot_tables(sources, f"{scratch}/bronze", spark))
    second = rows(refresh.bronze_snapshot_tables(sources, f"{scratch}/bronze", spark))
    assert first == second
    assert rows(spark.read.parquet(f"{scratch}/bronze/shop_orders")) == rows(tables.shop_orders(spark, small))


def test_gold_increments_with_many_buckets(spark, small, scratch):
    history = tables.order_history(spark, small)
    state = refresh.GoldState(spark, scratch, tables.shop_orders(spark, small), width=37)
    state.apply(history.where("history_id <= 2000"), "a")
    state.apply(history.where("history_id > 2000"), "b")
    state.apply(history.where("history_id > 2000"), "b")
    want = rows(lifecycle.span_totals(tables.shop_orders(spark, small), history))
    got = rows(spark.read.parquet(f"{scratch}/totals/v{state.version:05d}"))
    assert got == want


def test_silver_merge_with_key_index_matches_scan(spark, small, scratch):
    orders = tables.shop_orders(spark, small)
    history = tables.order_history(spark, small)
    cut = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    path = f"{scratch}/silver"
    index = refresh.silver_key_index(spark, f"{scratch}/keys", width=500)
    silver_jobs.store_silver(refresh.distinct_silver(orders, history.where(F.col("updated_at") < cut)), path)
    index.write(refresh.index_rows(silver_jobs.read_silver(spark, path)), 1, None)
    late = history.where(F.col("updated_at") >= cut)
    refresh.merge_silver(spark, path, f"{scratch}/st1", orders, late, index, 2)
    refresh.merge_silver(spark, path, f"{scratch}/st2", orders, late, index, 3)
    moved = late.limit(5).withColumn("updated_at", F.lit("2024-02-02 10:00:00").cast("timestamp_ntz"))
    refresh.merge_silver(spark, path, f"{scratch}/st3", orders, moved, index, 4)
    want = refresh.distinct_silver(orders, history.join(moved.select("history_id"), "history_id", "left_anti")
                                   .unionByName(moved))
    assert rows(silver_jobs.read_silver(spark, path)) == rows(want)
