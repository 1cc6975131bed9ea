"""Jobs over captured order changes: upserts, validity intervals, reconciliation, reassignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import changes as cdc
from orderlake.operators import sequences
from orderlake.session import new_work_dir
from orderlake.sources import lake, tables
from orderlake.sources.state import BucketedState

STATE_SCHEMA = "order_id BIGINT, order_time TIMESTAMP_NTZ, branch STRING, last_lsn BIGINT, deleted BOOLEAN"


def lsn_median(changes: DataFrame) -> int:
    """Median commit sequence number, used to split the log into an earlier and a later batch."""
    return changes.agg(F.percentile_approx("change_lsn", 0.5, 10000)).first()[0]


def apply_batches(spark: SparkSession, batches: list[DataFrame], folder: str) -> DataFrame:
    """Merge each batch into the stored orders state and return the final state.

    The state lives in order-id range buckets; each batch reads and rewrites
    only the buckets of the orders it changes, as a new version.
    """
    state = BucketedState(spark, folder, "order_id", STATE_SCHEMA)
    for i, batch in enumerate(batches, start=1):
        changes = cdc.distinct_changes(batch).persist()
        old = state.read_keys(changes.select("order_id"), i - 1) if i > 1 else None
        state.write(cdc.merge_state(old, changes), i, i - 1 if i > 1 else None)
        changes.unpersist()
    return state.read()


def order_changes_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current orders after applying the captured changes in two batches, then the second again."""
    changes = tables.order_changes(spark, root)
    mid = lsn_median(changes)
    early, late = changes.where(F.col("change_lsn") <= mid), changes.where(F.col("change_lsn") > mid)
    state = apply_batches(spark, [early, late, late], new_work_dir(spark, "orders-state"))
    return cdc.current_orders(state)


ORDER_CHANGES_UPSERT_SQL = """
WITH c AS (SELECT DISTINCT * FROM order_changes),
last AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_lsn DESC) = 1)
SELECT order_id, order_time, branch, change_lsn AS last_lsn FROM last WHERE op IN ('I', 'U')"""


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Validity intervals of each order's attributes from its changes (type-2 history).

    Each insert or update is valid from its commit until the commit of the
    order's next change by lsn (of any op); a delete closes the interval and
    gives no row of its own.
    """
    nxt = sequences.with_previous(changes, "order_id", ["change_lsn"], ["committed_at"],
                                  bucket=F.floor(F.col("change_lsn") / 65536), descending=True)
    rows = nxt.where(F.col("op").isin("I", "U"))
    return rows.select("order_id", "change_lsn", "order_time", "branch",
                       F.col("committed_at").alias("valid_from"), F.col("prev_committed_at").alias("valid_to"),
                       (~F.col("has_prev")).alias("is_current"))


def close_intervals(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge later changes into a stored interval table by closing the current intervals.

    Batches must follow the stored changes in lsn order. Stored rows of orders
    that the batch touches are re-threaded with the batch; rows already closed
    keep their end. Changes that are stored already (delivered again) add nothing.
    """
    batch = batch.join(stored.select("change_lsn"), "change_lsn", "left_anti")
    touched = batch.select("order_id").distinct()
    open_rows = stored.join(touched, "order_id", "left_semi")
    kept = stored.join(touched, "order_id", "left_anti")
    as_changes = open_rows.select("order_id", F.lit("U").alias("op"), "order_time", "branch",
                                  "change_lsn", F.col("valid_from").alias("committed_at"))
    redone = validity_intervals(as_changes.unionByName(
        batch.select("order_id", "op", "order_time", "branch", "change_lsn", "committed_at")))
    closed = open_rows.select("change_lsn", F.col("valid_to").alias("old_to"))
    redone = (redone.join(closed, "change_lsn", "left")
              .withColumn("valid_to", F.coalesce("old_to", "valid_to"))
              .withColumn("is_current", F.col("is_current") & F.col("old_to").isNull())
              .drop("old_to"))
    return kept.unionByName(redone)


def order_changes_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Validity-interval history of orders: built from the earlier changes, then merged with the later."""
    changes = cdc.distinct_changes(tables.order_changes(spark, root))
    mid = lsn_median(changes)
    folder = new_work_dir(spark, "orders-history")
    first = validity_intervals(changes.where(F.col("change_lsn") <= mid))
    lake.parquet_overwrite(first, folder + "/v0")
    stored = spark.read.parquet(folder + "/v0")
    merged = close_intervals(stored, changes.where(F.col("change_lsn") > mid))
    lake.parquet_overwrite(merged, folder + "/v1")
    return spark.read.parquet(folder + "/v1").select(
        "order_id", "change_lsn", "order_time", "branch", "valid_from", "valid_to", "is_current")


ORDER_CHANGES_SCD2_SQL = """
WITH c AS (SELECT DISTINCT * FROM order_changes),
s AS (SELECT *, lead(committed_at) OVER (PARTITION BY order_id ORDER BY change_lsn) AS valid_to FROM c)
SELECT order_id, change_lsn, order_time, branch, committed_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM s WHERE op IN ('I', 'U')"""


def cdc_snapshot_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose state rebuilt from changes disagrees with the orders snapshot."""
    last = cdc.last_changes(cdc.distinct_changes(tables.order_changes(spark, root)))
    snap = (tables.shop_orders(spark, root).where(F.col("order_id").isNotNull())
            .select("order_id", F.col("order_time").alias("s_time"), F.col("branch").alias("s_branch")).distinct())
    both = last.join(snap, "order_id", "left")
    same = F.col("s_time").eqNullSafe(F.col("order_time")) & F.col("s_branch").eqNullSafe(F.col("branch"))
    per = both.groupBy("order_id", "op").agg(F.count("s_time").alias("n_rows"),
                                             F.bool_or(same & F.col("s_time").isNotNull()).alias("equal"))
    live = F.col("op").isin("I", "U")
    issue = (F.when(live & (F.col("n_rows") == 0), "missing")
             .when((F.col("op") == "D") & (F.col("n_rows") > 0), "deleted_present")
             .when(live & ~F.coalesce(F.col("equal"), F.lit(False)), "different"))
    return per.select("order_id", issue.alias("issue")).where(F.col("issue").isNotNull())


CDC_SNAPSHOT_RECONCILE_SQL = """
WITH c AS (SELECT DISTINCT * FROM order_changes),
last AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_lsn DESC) = 1),
j AS (SELECT l.order_id, l.op,
             count(s.order_id) AS n_rows,
             bool_or(s.order_id IS NOT NULL AND s.order_time IS NOT DISTINCT FROM l.order_time
                     AND s.branch IS NOT DISTINCT FROM l.branch) AS equal
      FROM last l LEFT JOIN shop_orders s ON s.order_id = l.order_id GROUP BY l.order_id, l.op)
SELECT order_id, CASE WHEN op IN ('I', 'U') AND n_rows = 0 THEN 'missing'
                      WHEN op = 'D' AND n_rows > 0 THEN 'deleted_present'
                      ELSE 'different' END AS issue
FROM j WHERE (op IN ('I', 'U') AND n_rows = 0) OR (op = 'D' AND n_rows > 0)
          OR (op IN ('I', 'U') AND NOT coalesce(equal, false))"""


def branch_reassignments(spark: SparkSession, root: str) -> DataFrame:
    """Inserts and updates that move an order to a different branch than its previous change."""
    changes = cdc.distinct_changes(tables.order_changes(spark, root)).where(F.col("op").isin("I", "U"))
    seq = sequences.with_previous(changes, "order_id", ["change_lsn"], ["branch"],
                                  bucket=F.floor(F.col("change_lsn") / 65536))
    moved = seq.where(F.col("has_prev") & ~F.col("prev_branch").eqNullSafe(F.col("branch")))
    return moved.select("order_id", "change_lsn", "committed_at", F.col("prev_branch").alias("from_branch"),
                        F.col("branch").alias("to_branch"))


BRANCH_REASSIGNMENTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM order_changes WHERE op IN ('I', 'U')),
s AS (SELECT *, lag(branch) OVER w AS from_branch, row_number() OVER w AS rn
      FROM c WINDOW w AS (PARTITION BY order_id ORDER BY change_lsn))
SELECT order_id, change_lsn, committed_at, from_branch, branch AS to_branch
FROM s WHERE rn > 1 AND from_branch IS DISTINCT FROM branch"""
