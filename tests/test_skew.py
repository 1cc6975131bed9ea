"""Hot keys: detection bounds, and the split paths give exactly the plain-window results."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.operators import patterns, sequences, skew
from orderlake.plans import audits, calendar, changes, sequences as seq_jobs
from orderlake.sources import tables
from tests.helpers import rows

ORDER = ("updated_at", "history_id")


def test_hot_keys_find_the_test_order(spark, small):
    hist = tables.order_history(spark, small)
    total, hot = skew.key_counts(hist.select("order_id"), "order_id", 0.01)
    assert total == hist.count()
    exact = {r[0]: r[1] for r in hist.groupBy("order_id").count().collect() if r[0] is not None}
    want = {k for k, n in exact.items() if n >= 0.01 * total}
    assert {k for k, _ in hot} == want and 7 in want
    for k, n in hot:
        assert exact[k] == n


def test_hot_keys_go_by_share_at_every_size(spark, small):
    assert skew.hot_keys(tables.order_history(spark, small).select("order_id"), "order_id") == [7]


def test_validation_spreads_a_hot_order(spark):
    events = spark.range(4000).selectExpr("id history_id", "if(id % 10 = 0, id, 7) order_id", "'new' status",
                                          "timestamp_ntz'2024-01-01 00:00:00' updated_at")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        checked = audits.validate_history(spark.range(100).selectExpr("id order_id"), events)
        parts = checked.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.count("reason").alias("bad")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(r.n for r in parts) == 4000 and sum(r.bad for r in parts) == 390
    assert max(r.n for r in parts) < 1000


def test_patterns_are_sent_to_the_events_of_a_hot_key(spark, capsys):
    rows_ = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (1, "b", 3), (2, "a", 1), (2, "c", 2)], "key int, value string, at int")
    found = spark.createDataFrame([(1, "a", 1), (2, "a", 1)], "key int, pattern string, end int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        longer = patterns.extended(found, rows_, [1], ">")
        longer.explain()
        assert rows(longer) == {(1, "a>b", 2): 1, (2, "a>c", 2): 1}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == plan.count("SortMergeJoin") == 1


def test_rows_without_a_key_survive_the_split(spark):
    events = spark.createDataFrame([(1, None), (2, 7), (3, 7)], "history_id bigint, order_id bigint").selectExpr(
        "*", "timestamp_ntz'2024-01-01 00:00:00' updated_at", "'new' status")
    assert sequences.with_previous(events, "order_id", ORDER, ["status"], hot=[7]).count() == 3


def test_previous_event_split_equals_plain_window(spark, odd):
    events = tables.order_history(spark, odd).where(F.col("order_id").isNotNull()).distinct()
    plain = sequences.with_previous(events, "order_id", ORDER, ["status"], hot=[])
    split = sequences.with_previous(events, "order_id", ORDER, ["status"], hot=[7])
    assert rows(plain) == rows(split)
    found = sequences.with_previous(events, "order_id", ORDER, ["status"])
    assert rows(found) == rows(plain)


def test_next_event_split_equals_plain_window(spark, odd):
    events = tables.order_history(spark, odd).where(F.col("order_id").isNotNull()).distinct()
    plain = sequences.with_previous(events, "order_id", ORDER, ["status"], hot=[], descending=True)
    split = sequences.with_previous(events, "order_id", ORDER, ["status"], hot=[7], descending=True)
    assert rows(plain) == rows(split)


def test_paths_split_equal_plain(spark, odd):
    events = tables.order_history(spark, odd).where(F.col("order_id").isNotNull() & F.col("status").isNotNull()).distinct()
    plain = sequences.ordered_paths(events, "order_id", ORDER, "status", hot=[])
    split = sequences.ordered_paths(events, "order_id", ORDER, "status", hot=[7])
    assert rows(plain) == rows(split)


def test_jobs_agree_with_hot_splitting(spark, small, monkeypatch):
    for job in (seq_jobs.stage_durations, seq_jobs.audit_lifecycle, seq_jobs.status_transition_matrix,
                seq_jobs.status_path_counts, calendar.daily_status_snapshot, changes.branch_reassignments):
        split = rows(job(spark, small))
        with monkeypatch.context() as patch:
            patch.setattr(skew, "hot_keys", lambda *_, **__: [])
            assert rows(job(spark, small)) == split, job.__name__
