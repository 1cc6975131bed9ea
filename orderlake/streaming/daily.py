"""Final counts of each day's status events, issued once when the day closes in the message stream.

A day closes 48 hours after its end, by the time at which messages were received. Messages that come later are kept
apart. Whether a message is in time depends on the message alone, so it doesn't matter where batches are cut.

Layout under the job's folder: ``final`` and ``late`` with one folder per batch, ``open`` with the events of days
that aren't closed yet, and ``clock`` with the latest time of receipt. The clock is written last. A batch that is
repeated before that finds the open days as they were; after that, only the closed days are cleared again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.timecols import epoch_micros
from orderlake.sources import feed, lake

OPEN = "updated_day DATE, status STRING, history_id BIGINT"
FINAL = "updated_day DATE, status STRING, n_events BIGINT"
LATE = "history_id BIGINT, order_id BIGINT, status STRING, updated_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"


def closing(day: str) -> F.Column:
    """When a day closes, in microseconds since 1970 on the wall clock."""
    return (F.unix_date(day).cast("long") + 3) * 86_400_000_000


def day_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Take in a batch and issue the days that it closes."""
    spark, empty = batch.sparkSession, batch.sparkSession.createDataFrame([], OPEN)
    clock, final, waiting = f"{folder}/clock", f"{folder}/final/batch={batch_id}", f"{folder}/open"
    if not lake.path_exists(spark, f"{clock}/v{batch_id}/_SUCCESS"):
        told = feed.classify(batch).withColumn("updated_day", F.to_date("updated_at")).persist()
        before = [v for v in lake.list_versions(spark, clock) if v < batch_id]
        times = [lake.read_marker(spark, f"{clock}/v{before[-1]}") if before else None,
                 told.agg(F.max(epoch_micros("received_at"))).first()[0]]
        now = max((t for t in times if t is not None), default=0)
        valid = told.where("reason is null")
        in_time = epoch_micros("received_at") < closing("updated_day")
        valid.where(~in_time).select("history_id", "order_id", "status", "updated_at", "received_at").write.mode(
            "overwrite").parquet(f"{folder}/late/batch={batch_id}")
        new = valid.where(in_time).select("updated_day", "status", "history_id").distinct()
        stored = spark.read.schema(OPEN).parquet(waiting) if before else empty
        closed = closing("updated_day") <= now
        stored.unionByName(new).where(closed).groupBy("updated_day", "status").agg(
            F.count_distinct("history_id").alias("n_events")).write.mode("overwrite").parquet(final)
        # a repeated batch may store events twice, which their keys make good
        new.where(~closed).write.mode("append").partitionBy("updated_day").parquet(waiting)
        told.unpersist()
        lake.write_marker(spark, f"{clock}/v{batch_id}", now)
    days = spark.read.schema(FINAL).parquet(final).select("updated_day").distinct()
    left = spark.read.schema(OPEN).parquet(waiting).select("updated_day").distinct().join(days, "updated_day")
    for day, in left.collect():  # few: the days that were open before this batch
        empty.drop("updated_day").write.mode("overwrite").parquet(f"{waiting}/updated_day={day}")


def start_daily_counts(messages: DataFrame, folder: str) -> StreamingQuery:
    """Take in all messages that wait in the stream."""
    return (messages.writeStream.foreachBatch(lambda df, i: day_batch(df, i, folder))
            .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())


def read_final(spark: SparkSession, folder: str) -> DataFrame:
    """(updated_day, status, n_events) of all closed days."""
    return spark.read.schema(FINAL).parquet(f"{folder}/final")


def read_late(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that came after their day had closed."""
    return spark.read.schema(LATE).parquet(f"{folder}/late")
