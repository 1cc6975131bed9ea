"""Batch jobs over the status feed: quarantine, lateness, reconciliation and keyed appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.timecols import epoch_micros
from orderlake.session import new_work_dir
from orderlake.sources import feed as fd
from orderlake.sources import lake, tables


def status_feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Store the messages that fail validation, with their first reason, and read them back."""
    path = new_work_dir(spark, "feed") + "/quarantine"
    lake.parquet_overwrite(fd.quarantine(tables.status_feed(spark, root)), path)
    return spark.read.parquet(path).select("feed_partition", "feed_offset", "received_at", "payload", "reason")


# valid feed messages with parsed fields; reason names the first failing rule
FEED_CLASSIFIED_CTE = r"""j AS (
    SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                   THEN payload END AS js FROM status_feed),
k AS (
    SELECT *, json_type(js, '$.history_id') AS th, json_type(js, '$.order_id') AS tor,
           json_type(js, '$.status') AS ts, json_type(js, '$.updated_at') AS tu,
           json_extract_string(js, '$.updated_at') AS ut FROM j),
p AS (
    SELECT *, CASE WHEN tu = 'VARCHAR' AND regexp_full_match(ut, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                   THEN try_strptime(replace(ut, 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
              END AS t FROM k),
classified AS (
    SELECT feed_partition, feed_offset, received_at, payload,
           CAST(json_extract(js, '$.history_id') AS BIGINT) AS history_id,
           CAST(json_extract(js, '$.order_id') AS BIGINT) AS order_id,
           json_extract_string(js, '$.status') AS status, CAST(t AS TIMESTAMP) AS updated_at,
           CASE WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN 'empty'
                WHEN js IS NULL THEN 'malformed'
                WHEN th IS NULL OR th NOT IN ('UBIGINT', 'BIGINT') OR tor IS NULL
                     OR tor NOT IN ('UBIGINT', 'BIGINT', 'NULL') OR ts IS NULL OR ts NOT IN ('VARCHAR', 'NULL')
                     OR tu IS NULL THEN 'bad_field'
                WHEN t IS NULL THEN 'bad_time' END AS reason
    FROM p),
valid AS (SELECT * FROM classified WHERE reason IS NULL),
events AS (SELECT * FROM valid QUALIFY row_number() OVER (
    PARTITION BY history_id ORDER BY received_at, feed_partition, feed_offset) = 1)"""

STATUS_FEED_QUARANTINE_SQL = f"""WITH {FEED_CLASSIFIED_CTE}
SELECT feed_partition, feed_offset, received_at, payload, reason FROM classified WHERE reason IS NOT NULL"""


def feed_lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: messages, late (over a day), earliest-than-event and the worst lateness."""
    msgs = fd.valid_messages(tables.status_feed(spark, root))
    late = F.floor((epoch_micros("received_at") - epoch_micros("updated_at")) / 1_000_000).cast("bigint")
    per = msgs.select(F.to_date("received_at").alias("received_day"), late.alias("l"))
    return per.groupBy("received_day").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("l") > 86400).alias("n_late"),
        F.max("l").alias("max_lateness_s"), F.count_if(F.col("l") < 0).alias("n_early"))


FEED_LATENESS_PROFILE_SQL = f"""WITH {FEED_CLASSIFIED_CTE},
l AS (SELECT CAST(received_at AS DATE) AS received_day,
             CAST(floor(date_diff('microsecond', updated_at, received_at) / 1000000) AS BIGINT) AS lat FROM valid)
SELECT received_day, count(*) AS n_messages, count_if(lat > 86400) AS n_late, max(lat) AS max_lateness_s,
       count_if(lat < 0) AS n_early FROM l GROUP BY received_day"""


def feed_history_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Feed events missing from the history table or disagreeing with every row of their key."""
    events = fd.feed_events(tables.status_feed(spark, root))
    hist = (tables.order_history(spark, root)
            .select("history_id", F.col("order_id").alias("h_order"), F.col("status").alias("h_status"),
                    F.col("updated_at").alias("h_at")).distinct())
    both = events.join(hist, "history_id", "left")
    same = (F.col("h_order").eqNullSafe(F.col("order_id")) & F.col("h_status").eqNullSafe(F.col("status"))
            & F.col("h_at").eqNullSafe(F.col("updated_at")))
    per = both.groupBy("history_id").agg(F.count("h_at").alias("n"), F.bool_or(same).alias("equal"))
    issue = F.when(F.col("n") == 0, "missing").when(~F.col("equal"), "different")
    return per.select("history_id", issue.alias("issue")).where(F.col("issue").isNotNull())


FEED_HISTORY_RECONCILE_SQL = f"""WITH {FEED_CLASSIFIED_CTE},
r AS (SELECT e.history_id, count(h.history_id) AS n,
             bool_or(h.order_id IS NOT DISTINCT FROM e.order_id AND h.status IS NOT DISTINCT FROM e.status
                     AND h.updated_at IS NOT DISTINCT FROM e.updated_at) AS equal
      FROM events e LEFT JOIN order_history h ON h.history_id = e.history_id GROUP BY e.history_id)
SELECT history_id, CASE WHEN n = 0 THEN 'missing' ELSE 'different' END AS issue
FROM r WHERE n = 0 OR NOT equal"""


def dense_number(df: DataFrame, bucket: str, order: list[str], start: int = 0, name: str = "n") -> DataFrame:
    """Number rows 1..N (plus ``start``) in ``order`` without a single-task global window.

    ``bucket`` must not decrease along ``order``. Counts per bucket (a table
    bounded by the number of buckets) give each bucket's offset; rows are then
    numbered inside their own bucket only.
    """
    counts = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(bucket, F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    within = F.row_number().over(Window.partitionBy(bucket).orderBy(*order))
    numbered = df.join(offsets, bucket).withColumn(name, F.col("_off") + within + F.lit(start))
    return numbered.drop("_off")


def number_after(events: DataFrame, max_key: int) -> DataFrame:
    """Give feed events dense keys after ``max_key`` in (updated_at, partition, offset) order."""
    hour = F.floor((epoch_micros("updated_at") / 3_600_000_000)).cast("bigint")
    staged = events.withColumn("_hour", hour)
    out = dense_number(staged, "_hour", ["updated_at", "feed_partition", "feed_offset"], max_key, "new_history_id")
    return out.select(F.col("new_history_id").cast("bigint"), "order_id", "status", "updated_at",
                      "feed_partition", "feed_offset")


def append_with_keys(spark: SparkSession, root: str) -> DataFrame:
    """Number feed events after the highest stored event key and append them to a history table.

    The history table here is a fresh copy of the source history; the job
    returns the numbered rows it appended.
    """
    path = new_work_dir(spark, "history") + "/order_history"
    lake.parquet_overwrite(tables.order_history(spark, root), path)
    stored = lake.parquet_scan(spark, path, tables.ORDER_HISTORY)
    max_key = stored.agg(F.max("history_id")).first()[0] or 0
    numbered = number_after(fd.feed_events(tables.status_feed(spark, root)), max_key)
    out = new_work_dir(spark, "numbered")
    lake.parquet_overwrite(numbered, out)
    rows = spark.read.parquet(out)
    lake.parquet_append(rows.select(F.col("new_history_id").alias("history_id"), "order_id", "status",
                                    "updated_at"), path)
    return rows


APPEND_WITH_KEYS_SQL = f"""WITH {FEED_CLASSIFIED_CTE}
SELECT CAST((SELECT max(history_id) FROM order_history)
            + row_number() OVER (ORDER BY updated_at, feed_partition, feed_offset) AS BIGINT) AS new_history_id,
       order_id, status, updated_at, feed_partition, feed_offset FROM events"""


STATUS_FEED_INGEST_SQL = f"""WITH {FEED_CLASSIFIED_CTE}
SELECT history_id, order_id, status, updated_at, feed_partition, feed_offset, received_at FROM events"""

STREAMING_STATUS_COUNTS_SQL = f"""WITH {FEED_CLASSIFIED_CTE}
SELECT CAST(updated_at AS DATE) AS updated_day, status, count(*) AS n_events FROM events GROUP BY ALL"""

STREAMING_GOLD_DELIVERY_SQL = f"""WITH {FEED_CLASSIFIED_CTE},
spans AS (SELECT o.branch, date_diff('second', o.order_time, d.updated_at) AS secs
          FROM events s JOIN events d ON s.order_id = d.order_id
          JOIN shop_orders o ON o.order_id = s.order_id
          WHERE s.status = 'new' AND d.status = 'delivered'),
t AS (SELECT branch, CAST(sum(secs) AS HUGEINT) AS s, count(*) AS n FROM spans GROUP BY branch)
SELECT branch, CAST(sign(s) * ((2 * abs(s) + 864 * n) // (1728 * n)) AS DOUBLE) / 100 AS avg_delivery_time,
       CAST(n AS BIGINT) AS deliveries_count FROM t"""


def feed_partition_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: messages, offset range and offsets missing inside it (lost messages).

    Messages are counted once per (partition, offset); the count of missing
    offsets needs no ordering, so it is one aggregation.
    """
    feed_df = tables.status_feed(spark, root).select("feed_partition", "feed_offset").distinct()
    agg = feed_df.groupBy("feed_partition").agg(
        F.count(F.lit(1)).alias("n_messages"), F.min("feed_offset").alias("min_offset"),
        F.max("feed_offset").alias("max_offset"))
    return agg.withColumn("n_missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_messages"))


FEED_PARTITION_GAPS_SQL = """
SELECT feed_partition, count(DISTINCT feed_offset) AS n_messages, min(feed_offset) AS min_offset,
       max(feed_offset) AS max_offset,
       max(feed_offset) - min(feed_offset) + 1 - count(DISTINCT feed_offset) AS n_missing
FROM status_feed GROUP BY feed_partition"""
