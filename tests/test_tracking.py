"""Jobs that follow single orders, on tables made up for these tests and on the odd ones."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from orderlake.operators import skew
from orderlake.operators.sequences import running_max
from orderlake.plans import tracking
from orderlake.sources import tables
from orderlake.streaming import board, daily
from tests.helpers import T, duck_rows, rows, write_tables


def land(spark, root, name, folder, parts, order=None):
    """Write a table as files that arrive one after another."""
    table = tables.read_table(spark, root, name)
    table = (table.orderBy(order) if order else table).toArrow()
    size = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    return [lambda i=i: pq.write_table(table.slice(i * size, size), os.path.join(folder, f"{name}-{i:03d}.parquet")) for i in range(parts)]


def test_deleted_orders_stay_off_the_board(spark):
    at = lambda hour: T(2025, 1, 1, hour)
    changes = spark.createDataFrame(
        [(2, "D", 7, None, None, at(2)), (1, "I", 7, at(0), "North", at(1))],
        "change_lsn bigint, op string, order_id bigint, order_time timestamp_ntz, branch string, committed_at timestamp_ntz")
    payload = '{"history_id": 5, "order_id": 7, "status": "delivered", "updated_at": "2025-01-09 10:00:00"}'
    feed = spark.createDataFrame([(0, 1, at(9), payload)], "feed_partition int, feed_offset bigint, received_at timestamp_ntz, payload string")
    found = board.latest(board.board_rows(changes, feed)).first()
    assert found["change"]["op"] == "D" and found["message"]["status"] == "delivered"


def test_a_repeated_batch_issues_the_same_days(spark, odd, scratch):
    feed = tables.status_feed(spark, odd)
    middle = T(2025, 3, 1)
    for batch_id, part in enumerate([feed.where(f"received_at < timestamp_ntz '{middle}'"), feed.where(f"received_at >= timestamp_ntz '{middle}'")]):
        daily.day_batch(part, batch_id, scratch)
        daily.day_batch(part, batch_id, scratch)
    assert rows(daily.read_final(spark, scratch).select("updated_day", "status", "n_events")) == duck_rows(odd, tracking.STATUS_STREAM_DAILY_FINAL_SQL)


@pytest.mark.parametrize("hot", [[], [1, 3]])
def test_running_max_of_split_keys_equals_a_plain_window(spark, hot):
    made = [(k % 4, T(2025, 1, 1) + dt.timedelta(minutes=37 * ((k * 29) % 97)), (k * 13) % 31 or None) for k in range(97)]
    found = running_max(spark.createDataFrame([*made, (1, None, 4), (None, T(2025, 1, 1), 2)], "key int, at timestamp_ntz, n int"), "key", ["at"], "n", "best", hot=hot)
    for row in found.where("key is not null and at is not null").collect():
        upto = [n for k, at, n in made if k == row["key"] and at <= row["at"] and n] + [4] * (row["key"] == 1)
        assert row["best"] == max(upto, default=None)


def test_hot_orders_are_found_before_any_rows_are_moved(spark, scratch, monkeypatch, capsys):
    at = lambda n: T(2025, 1, 1) + dt.timedelta(minutes=17 * n)
    events = [(k, k % 40 if k % 4 else 7, "new" if k % 3 else None, at(k % 90)) for k in range(300)] + [(300, None, "new", at(1))]
    changes = [(k, "IUD"[k % 5 % 3], k % 37 if k % 3 else 7, at(0), f"b{k % 6}" if k % 6 else None, at(k)) for k in range(80)]
    orders = [(k % 45, at(0), f"b{k % 4}" if k % 4 else None) for k in range(50)]
    folder = write_tables(spark, scratch, order_history=events * 3, order_changes=changes * 2, shop_orders=orders)
    searched, hot_keys = [], skew.hot_keys
    monkeypatch.setattr(skew, "hot_keys", lambda df, *rest: searched.append((df, found := hot_keys(df, *rest))) or found)
    held = rows(tracking.events_with_branch_at_time(spark, folder))
    assert held == duck_rows(folder, tracking.EVENTS_WITH_BRANCH_AT_TIME_SQL) and sum(held.values()) == 300
    (keys, hot), = searched
    keys.explain()
    assert 7 in hot and "Exchange" not in capsys.readouterr().out


def test_storms_reach_over_slots_and_end_after_the_gap(spark):
    start, gap = T(2025, 1, 1, 0, 9, 59), dt.timedelta(minutes=10)
    times = [start, start + gap, start + 2 * gap, start + 2 * gap, start + 3 * gap + dt.timedelta(microseconds=1)]
    events = [(k, 1, "a" if k else None, at) for k, at in enumerate(times)] * 2 + [(9, None, "a", start), (10, 2, "a", start)]
    frame = spark.createDataFrame(events, "history_id bigint, order_id bigint, status string, updated_at timestamp_ntz")
    assert [tuple(r) for r in tracking.bursts(frame, gap, 3).collect()] == [(1, times[0], times[3], 4, 1)]
    assert tracking.bursts(frame.limit(0), gap, 3).count() == 0
