"""Silver, spans and gold on ten hand-checkable orders, plus properties of the gold reports."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.functions.timecols import epoch_micros, epoch_seconds, rounded_mean_days
from orderlake.operators import lifecycle
from orderlake.plans import gold, orders, sequences
from orderlake.plans import lifecycle as silver_jobs
from tests.helpers import T, rows, write_tables

EDGE_ORDERS = [
    (1, T(2024, 1, 1), "north"),          # full path, 2 days
    (2, T(2024, 1, 1, 6), "north"),       # never shipped
    (3, T(2024, 1, 1, 12), "north"),      # still in transit
    (4, T(2024, 1, 2), "east"),           # no history
    (5, T(2024, 1, 2), "east"),           # delivered, no opening event
    (6, T(2024, 1, 3), "north"),          # late opening event, delivered twice
    (7, T(2024, 1, 4), "south"),          # exactly 1.005 days
    (8, T(2024, 1, 5, 0, 0, 0, 900000), "west"),  # 0.2 s across a second boundary
    (9, T(2024, 1, 6), "west"),           # delivered before it was placed
    (10, T(2024, 1, 7), "east"),          # status in the wrong case
]

EDGE_HISTORY = [
    (1, 1, "new", T(2024, 1, 1)), (2, 1, "intransit", T(2024, 1, 2)), (3, 1, "delivered", T(2024, 1, 3)),
    (4, 2, "new", T(2024, 1, 1, 6)),
    (5, 3, "new", T(2024, 1, 1, 12)), (6, 3, "intransit", T(2024, 1, 3, 12)),
    (7, 5, "delivered", T(2024, 1, 4)),
    (8, 6, "new", T(2024, 1, 3, 8)), (9, 6, "delivered", T(2024, 1, 4)), (10, 6, "delivered", T(2024, 1, 7)),
    (11, 7, "new", T(2024, 1, 4)), (12, 7, "intransit", T(2024, 1, 4, 12)),
    (13, 7, "delivered", T(2024, 1, 5, 0, 7, 12)),
    (14, 8, "new", T(2024, 1, 5, 0, 0, 0, 900000)), (15, 8, "delivered", T(2024, 1, 5, 0, 0, 1, 100000)),
    (16, 9, "new", T(2024, 1, 6)), (17, 9, "delivered", T(2024, 1, 5)),
    (18, 10, "new", T(2024, 1, 7)), (19, 10, "InTransit", T(2024, 1, 8)),
]


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("edge")),
                        shop_orders=EDGE_ORDERS, order_history=EDGE_HISTORY)


def test_silver_drops_in_transit_and_orders_without_history(spark, edge):
    silver = silver_jobs.build_silver(spark, edge)
    got = silver.collect()
    assert len(got) == 16
    assert len({r.updated_day for r in got}) == 7
    ids = {r.history_id for r in got}
    assert {2, 6, 12}.isdisjoint(ids) and 19 in ids
    assert 4 not in {r.order_id for r in got}


def test_silver_keeps_unknown_status_and_drops_null_status(spark, scratch):
    root = write_tables(spark, scratch, shop_orders=[(1, T(2024, 1, 1), "a")],
                        order_history=[(1, 1, None, T(2024, 1, 1)), (2, 1, "returned", T(2024, 1, 2)),
                                       (3, 1, "intransit", T(2024, 1, 2)), (4, None, "new", T(2024, 1, 1))])
    assert [r.history_id for r in silver_jobs.build_silver(spark, root).collect()] == [2]


def test_spans_in_days(spark, edge):
    spans = silver_jobs.delivery_spans(spark, edge)
    got = sorted((r.order_id, round(r.delivery_time, 9)) for r in spans.collect())
    assert len(got) == 6
    by_order = {}
    for oid, d in got:
        by_order.setdefault(oid, []).append(d)
    assert by_order[1] == [2.0] and by_order[7] == [1.005] and by_order[9] == [-1.0]
    assert by_order[8] == [round(1 / 86400, 9)]
    assert sorted(by_order[6]) == [1.0, 4.0]  # spans start at order_time, not at the late opening event


def test_gold_reports(spark, edge):
    avg = gold.gold_avg_delivery_time(spark, edge).orderBy("position").collect()
    assert [(r.position, r.branch, r.avg_delivery_time) for r in avg] == [
        (0, "west", -0.5), (1, "south", 1.01), (2, "north", 2.33)]
    cnt = gold.gold_delivery_count(spark, edge).orderBy("position").collect()
    assert [(r.position, r.branch, r.deliveries_count) for r in cnt] == [(0, "north", 3), (1, "west", 2), (2, "south", 1)]


def test_funnel(spark, edge):
    got = {r.branch: tuple(r)[1:] for r in orders.lifecycle_funnel(spark, edge).collect()}
    assert got == {"east": (3, 1, 0, 1), "north": (4, 4, 2, 2), "south": (1, 1, 1, 1), "west": (2, 2, 0, 2)}


def test_lifecycle_audit(spark, edge):
    got = {}
    for r in sequences.audit_lifecycle(spark, edge).collect():
        got.setdefault(r.rule, set()).add(r.history_id)
    assert got["illegal_transition"] == {7, 9, 10, 15, 16, 17, 19}
    assert got["short_gap"] == {9, 12, 13, 15}
    assert got["start_mismatch"] == {8}


def test_report_export_round_trip_keeps_text(spark, edge, odd):
    got = rows(gold.report_export(spark, odd))
    want = rows(gold.gold_avg_delivery_time(spark, odd).select(
        F.lit("deliveries_avg").alias("r"), "position", "branch", "avg_delivery_time"))
    assert {k[1:] for k in want} == {(k[1], k[2], k[3]) for k in got if k[0] == "deliveries_avg"}


def test_gold_counts_sum_to_spans(spark, small):
    n_spans = silver_jobs.delivery_spans(spark, small).count()
    total = gold.gold_delivery_count(spark, small).agg(F.sum("deliveries_count")).first()[0]
    assert total == n_spans


def test_gold_ignores_row_order_and_extra_in_transit(spark, small, scratch):
    o = spark.read.parquet(f"{small}/shop_orders.parquet")
    h = spark.read.parquet(f"{small}/order_history.parquet")
    extra = (h.sample(fraction=0.05, seed=1).withColumn("status", F.lit("intransit"))
             .withColumn("history_id", F.col("history_id") + 10_000_000))
    shuffled_h = h.unionByName(extra).orderBy(F.rand(7))
    shuffled_o = o.orderBy(F.rand(3)).repartition(5)
    shuffled_o.write.parquet(f"{scratch}/shop_orders.parquet")
    shuffled_h.write.parquet(f"{scratch}/order_history.parquet")
    assert rows(gold.gold_avg_delivery_time(spark, scratch)) == rows(gold.gold_avg_delivery_time(spark, small))
    assert rows(gold.gold_delivery_count(spark, scratch)) == rows(gold.gold_delivery_count(spark, small))


def test_pair_free_totals_equal_pairs(spark, odd):
    silver = silver_jobs.build_silver(spark, odd)
    spans = lifecycle.delivery_spans(silver)
    pairs = spans.groupBy("branch").agg(
        F.count(F.lit(1)).alias("n_spans"),
        F.sum((epoch_seconds("end_time") - epoch_seconds("start_time")).cast("decimal(38,0)")).alias("total_seconds"))
    totals = gold.branch_totals(spark, odd)
    assert rows(pairs) == rows(totals.select("branch", "n_spans", "total_seconds"))
    assert rows(lifecycle.silver_span_totals(silver)) == rows(totals)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=20))
def test_rounded_mean_is_half_away_from_zero(spark, cases):
    df = spark.createDataFrame(cases, "s LONG, n LONG")
    got = [r[0] for r in df.select(rounded_mean_days("s", "n")).collect()]
    for (s, n), g in zip(cases, got):
        exact = Decimal(s) / Decimal(n) / Decimal(86400)
        want = float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert g == want


@settings(max_examples=20, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(1960, 1, 1), max_value=dt.datetime(2100, 1, 1)),
                min_size=1, max_size=20))
def test_epoch_arithmetic_is_exact(spark, stamps):
    df = spark.createDataFrame([(s,) for s in stamps], "ts TIMESTAMP_NTZ")
    got = df.select(epoch_seconds("ts"), epoch_micros("ts")).collect()
    for s, (sec, micro) in zip(stamps, got):
        delta = s - dt.datetime(1970, 1, 1)
        whole = delta.days * 86400 + delta.seconds
        assert sec == whole and micro == whole * 1_000_000 + delta.microseconds


def test_preview_is_top_20_in_time_order(spark, small):
    got = silver_jobs.preview_rows(spark, small).orderBy("position").collect()
    silver = silver_jobs.build_silver(spark, small).orderBy("updated_at", "history_id").limit(20).collect()
    assert [r.history_id for r in got] == [r.history_id for r in silver]
    assert [r.position for r in got] == list(range(20))
