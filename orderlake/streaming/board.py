"""One current row per order, kept from two streams: captured order changes and status messages.

Both streams feed one query. Each order keeps its change with the highest lsn and its latest status message, so
the order in which rows arrive doesn't matter and repeats change nothing. A delete is kept as the last change:
later messages don't bring a deleted order back. A batch that is repeated after a failure builds the same version
of the state from the same base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.sources import feed, lake
from orderlake.sources.state import BucketedState

CHANGE = ["change_lsn", "op", "order_time", "branch"]
MESSAGE = ["updated_at", "history_id", "received_at", "feed_partition", "feed_offset", "status"]
SCHEMA = ("order_id BIGINT, "
          "change STRUCT<change_lsn: BIGINT, op: STRING, order_time: TIMESTAMP_NTZ, branch: STRING>, "
          "message STRUCT<updated_at: TIMESTAMP_NTZ, history_id: BIGINT, received_at: TIMESTAMP_NTZ, "
          "feed_partition: INT, feed_offset: BIGINT, status: STRING>")


def board_rows(changes: DataFrame, messages: DataFrame) -> DataFrame:
    """Both streams as one: each row holds a change or a message of an order."""
    told = feed.valid_messages(messages).where("order_id is not null and status is not null")
    return changes.where("order_id is not null").select("order_id", F.struct(*CHANGE).alias("change")).unionByName(
        told.select("order_id", F.struct(*MESSAGE).alias("message")), allowMissingColumns=True)


def latest(rows: DataFrame) -> DataFrame:
    """Per order, the last change and the latest message."""
    return rows.groupBy("order_id").agg(F.max("change").alias("change"), F.max("message").alias("message"))


def board_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Merge a batch into the stored state; only the key ranges of its orders are read and rewritten."""
    state, version = BucketedState(batch.sparkSession, folder, "order_id", SCHEMA), batch_id + 1
    earlier = [v for v in lake.list_versions(batch.sparkSession, f"{folder}/manifest") if v < version]
    base = earlier[-1] if earlier else None
    new = latest(batch).persist()
    merged = new if base is None else latest(state.read_keys(new.select("order_id"), base).unionByName(new))
    state.write(merged, version, base)
    new.unpersist()


def start_board(changes: DataFrame, messages: DataFrame, folder: str) -> StreamingQuery:
    """Update the board in ``folder`` with all rows that wait in the two streams."""
    return (board_rows(changes, messages).writeStream.foreachBatch(lambda df, i: board_batch(df, i, f"{folder}/orders"))
            .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())


def read_board(spark: SparkSession, folder: str) -> DataFrame:
    """(order_id, order_time, branch, status, updated_at) of all orders that aren't deleted."""
    rows = BucketedState(spark, f"{folder}/orders", "order_id", SCHEMA).read()
    return rows.where("change is null or change.op <> 'D'").select(
        "order_id", "change.order_time", "change.branch", "message.status", "message.updated_at")
