"""A lake that later runs continue: moved, corrected and deleted orders, repeated runs, stored gold state."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from orderlake.plans import refresh, updates
from orderlake.session import checkpoint_dir, new_work_dir
from orderlake.sources import tables
from tests.helpers import T, duck_rows, rows, write_tables


def files(folder: str) -> dict[str, float]:
    """Data files of a folder with their times."""
    found = [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    return {f: os.stat(f).st_mtime_ns for f in found}


def test_lake_follows_changes_and_leaves_the_rest(spark, scratch):
    orders = [(1, T(2024, 1, 1), "a"), (2, T(2024, 1, 1), "a"), (3, T(2024, 1, 2), "b")]
    history = [(1, 1, "new", T(2024, 1, 1)), (2, 2, "new", T(2024, 1, 1)), (3, 1, "delivered", T(2024, 1, 3)),
               (4, 2, "delivered", T(2024, 1, 5)), (5, 3, "new", T(2024, 1, 2))]
    root = write_tables(spark, f"{scratch}/one", shop_orders=orders, order_history=history, order_changes=[])
    folder = f"{scratch}/lake"
    assert rows(updates.lake_update(spark, root, folder)) == {("a", 2, 3.0): 1}

    before = files(folder)
    assert rows(updates.lake_update(spark, root, folder)) == {("a", 2, 3.0): 1}
    assert files(folder) == before

    later = write_tables(
        spark, f"{scratch}/two", shop_orders=orders, order_history=[*history, (6, 3, "delivered", T(2024, 1, 4))],
        order_changes=[(1, "U", 1, T(2024, 1, 2), "c", T(2024, 2, 1)), (2, "D", 2, None, None, T(2024, 2, 1))])
    want = {("c", 1, 1.0): 1, ("b", 1, 2.0): 1}
    assert rows(updates.lake_update(spark, later, folder)) == want
    silver = spark.read.parquet(f"{folder}/silver/orderevents")
    assert {r.order_id for r in silver.select("order_id").collect()} == {1, 3}
    kept = f"{folder}/silver/orderevents/updated_day=2024-01-02"
    assert files(kept) == {f: t for f, t in before.items() if f.startswith(kept)}
    assert rows(updates.lake_update(spark, later, folder)) == want


def test_rebuilt_days_are_written_once(spark, small):
    staged = lambda: {d for d in os.listdir(f"{checkpoint_dir(spark)}/orderlake") if d.startswith("lake-staging")}
    spark.range(1).write.parquet(new_work_dir(spark, "any"))
    before = staged()
    updates.lake_update(spark, small)
    assert staged() == before


def test_rows_may_reach_the_lake_in_any_split(spark, odd, scratch):
    history, changes = tables.order_history(spark, odd), tables.order_changes(spark, odd)
    orders, third = tables.shop_orders(spark, odd), lambda key, k: F.pmod(F.hash(key), F.lit(3)) >= k
    for k in (2, 1, 0):  # later runs bring rows with lower keys too
        found = updates.update_lake(spark, orders, history.where(third("history_id", k)), changes.where(third("change_lsn", k)), f"{scratch}/lake")
    assert rows(found) == duck_rows(odd, updates.LAKE_UPDATE_SQL)
