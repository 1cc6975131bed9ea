"""Change-data capture over the orders table.

Captured changes (insert ``I``, update ``U``, delete ``D``) carry a commit
sequence number ``change_lsn``; the highest one per order wins, whatever the
row position or commit clock says. Re-delivered changes share an lsn and are
exact copies.

The merged state keeps deletes as tombstones (``deleted = true``) so that
applying batches again, in any order or split, yields the same table: a late
insert with a lower lsn can never resurrect a deleted order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATE_COLUMNS = ("order_id", "order_time", "branch", "last_lsn", "deleted")


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Changes with re-delivered copies (same lsn) removed."""
    return changes.dropDuplicates(["change_lsn"])


def changes_as_state(changes: DataFrame) -> DataFrame:
    """Each change as a candidate state row (a delete becomes a tombstone)."""
    return changes.select("order_id", "order_time", "branch", F.col("change_lsn").alias("last_lsn"),
                          (F.col("op") == "D").alias("deleted"))


def merge_state(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge a batch of changes into a stored state by order key; the highest lsn wins.

    A max over a struct led by the lsn is a partial aggregation, so an order
    with many changes is combined map-side.
    """
    cand = changes_as_state(changes)
    if state is not None:
        cand = state.select(*STATE_COLUMNS).unionByName(cand)
    best = cand.groupBy("order_id").agg(
        F.max(F.struct("last_lsn", "deleted", "order_time", "branch")).alias("w"))
    return best.select("order_id", "w.order_time", "w.branch", "w.last_lsn", "w.deleted")


def current_orders(state: DataFrame) -> DataFrame:
    """Live orders of a merged state: order_id, order_time, branch, last_lsn."""
    return state.where(~F.col("deleted")).select("order_id", "order_time", "branch", "last_lsn")


def last_changes(changes: DataFrame) -> DataFrame:
    """Per order, its change with the highest lsn: order_id, op, order_time, branch, change_lsn."""
    best = changes.groupBy("order_id").agg(F.max(F.struct("change_lsn", "op", "order_time", "branch")).alias("w"))
    return best.select("order_id", "w.op", "w.order_time", "w.branch", "w.change_lsn")
