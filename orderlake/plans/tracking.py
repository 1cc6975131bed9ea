"""Jobs that follow single orders: the branch that held them, bursts of events, and the live board."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.timecols import epoch_seconds
from orderlake.operators import skew
from orderlake.operators.sequences import running_max
from orderlake.plans.feed import FEED_CLASSIFIED_CTE
from orderlake.session import new_work_dir
from orderlake.sources import tables
from orderlake.streaming import board, daily, jobs
from orderlake.streaming.sources import table_stream


def branches_held(events: DataFrame, changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Events (history_id, order_id, status, updated_at) with the branch that held the order at that time.

    An order starts with one base row, the branch before its first captured change or, without any change, the one
    that all its snapshot rows share. Base, changes and events form one timeline per order, on which each event
    takes the change with the highest lsn so far. So there is no join on the order, whose events may be many.
    Copies of an event stand side by side on the timeline, where all but one are left out.
    """
    hot = skew.hot_keys(events.select("order_id").unionByName(changes.select("order_id")), "order_id")
    sources = changes.select("order_id", F.struct("change_lsn", "op", "branch").alias("change")).unionByName(
        orders.select("order_id", "branch", F.lit(1).alias("listed")), allowMissingColumns=True)
    shared = (F.count("listed") == F.count("branch")) & (F.min("branch") == F.max("branch"))
    known = sources.groupBy("order_id").agg(F.min("change").alias("first"), F.when(shared, F.min("branch")).alias("listed"))
    # an order's first events come just before its insert is committed
    base = known.select("order_id", F.when(
        F.col("first").isNull(), F.col("listed")).when(F.col("first.op") == "I", F.col("first.branch")).alias("branch"))
    held = lambda lsn, branch: F.struct(lsn.cast("long").alias("lsn"), branch.alias("branch"))
    steps = base.select("order_id", held(F.lit(None), F.col("branch")).alias("held")).unionByName(changes.select(
        "order_id", F.col("committed_at").alias("updated_at"),
        held(F.col("change_lsn"), F.when(F.col("op") != "D", F.col("branch"))).alias("held")), allowMissingColumns=True)
    timeline = steps.withColumn("is_event", F.lit(False)).unionByName(
        events.withColumn("is_event", F.lit(True)), allowMissingColumns=True)
    found = running_max(timeline, "order_id", ["updated_at", "is_event", "history_id"], "held", "holder", hot=hot, once="history_id")
    return found.where("is_event").select("history_id", "order_id", "status", "updated_at", F.col("holder.branch").alias("branch"))


def events_with_branch_at_time(spark: SparkSession, root: str) -> DataFrame:
    """Each status event with the branch that held its order at that moment."""
    events = tables.order_history(spark, root).where("order_id is not null")
    return branches_held(events, tables.order_changes(spark, root), tables.shop_orders(spark, root))


EVENTS_WITH_BRANCH_AT_TIME_SQL = """
WITH h AS (SELECT DISTINCT history_id, order_id, status, updated_at FROM order_history WHERE order_id IS NOT NULL),
ranked AS (SELECT h.history_id, c.op, c.branch,
                  row_number() OVER (PARTITION BY h.history_id ORDER BY c.change_lsn DESC) AS k
           FROM h JOIN order_changes c ON c.order_id = h.order_id AND c.committed_at <= h.updated_at),
first AS (SELECT order_id, op, branch, row_number() OVER (PARTITION BY order_id ORDER BY change_lsn) AS k FROM order_changes),
listed AS (SELECT order_id, CASE WHEN count(*) = count(branch) AND min(branch) = max(branch) THEN min(branch) END AS branch
           FROM shop_orders GROUP BY order_id)
SELECT h.history_id, h.order_id, h.status, h.updated_at,
       CASE WHEN r.history_id IS NOT NULL THEN CASE WHEN r.op <> 'D' THEN r.branch END
            WHEN f.order_id IS NOT NULL THEN CASE WHEN f.op = 'I' THEN f.branch END
            ELSE l.branch END AS branch
FROM h LEFT JOIN ranked r ON r.history_id = h.history_id AND r.k = 1
LEFT JOIN first f ON f.order_id = h.order_id AND f.k = 1 LEFT JOIN listed l ON l.order_id = h.order_id"""


def bursts(events: DataFrame, max_gap: dt.timedelta, min_events: int) -> DataFrame:
    """Longest runs of an order's events that follow each other within ``max_gap``.

    Events of one slot of ``max_gap`` always belong together, so each slot is counted first, with partial sums.
    Only slots are put in order and joined to runs; an order has few of them however many events it gets.
    """
    gap = int(max_gap.total_seconds())
    slots = events.where("order_id is not null").groupBy("order_id", F.floor(epoch_seconds("updated_at") / gap).alias("slot")).agg(
        F.min("updated_at").alias("from"), F.max("updated_at").alias("to"), F.count_distinct("history_id").alias("n"),
        F.collect_set("status").alias("statuses"))
    in_order = Window.partitionBy("order_id").orderBy("slot")
    opens = F.coalesce(F.col("from") - F.lag("to").over(in_order) <= F.lit(max_gap), F.lit(False))
    runs = slots.withColumn("opens", F.when(opens, 0).otherwise(1)).withColumn("run", F.sum("opens").over(in_order))
    return runs.groupBy("order_id", "run").agg(
        F.min("from").alias("started_at"), F.max("to").alias("ended_at"), F.sum("n").alias("n_events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("statuses")))).cast("long").alias("n_statuses")).where(
        F.col("n_events") >= min_events).drop("run")


def event_storms(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of three or more status events of one order, each at most ten minutes after the one before."""
    return bursts(tables.order_history(spark, root), dt.timedelta(minutes=10), 3)


EVENT_STORMS_SQL = """
WITH h AS (SELECT DISTINCT history_id, order_id, status, updated_at FROM order_history WHERE order_id IS NOT NULL),
g AS (SELECT *, CASE WHEN updated_at - lag(updated_at) OVER w <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS opens
      FROM h WINDOW w AS (PARTITION BY order_id ORDER BY updated_at, history_id)),
r AS (SELECT *, sum(opens) OVER (PARTITION BY order_id ORDER BY updated_at, history_id) AS run FROM g)
SELECT order_id, min(updated_at) AS started_at, max(updated_at) AS ended_at, count(*) AS n_events,
       count(DISTINCT status) AS n_statuses
FROM r GROUP BY order_id, run HAVING count(*) >= 3"""


def live_order_board(spark: SparkSession, root: str, board_root: str | None = None) -> DataFrame:
    """Current branch and status of every order, kept from the streams of order changes and status messages.

    ``board_root`` names a stored board that goes on from its checkpoint; without it a new one is built.
    """
    folder = board_root or new_work_dir(spark, "order-board")
    query = board.start_board(table_stream(spark, root, "order_changes"), table_stream(spark, root, "status_feed"), folder)
    jobs.run_to_end(query)
    return board.read_board(spark, folder)


LIVE_ORDER_BOARD_SQL = f"""WITH {FEED_CLASSIFIED_CTE},
m AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, history_id DESC, received_at DESC,
                                   feed_partition DESC, feed_offset DESC) AS k
      FROM valid WHERE order_id IS NOT NULL AND status IS NOT NULL),
c AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY change_lsn DESC) AS k FROM order_changes)
SELECT coalesce(c.order_id, m.order_id) AS order_id, c.order_time, c.branch, m.status, m.updated_at
FROM (SELECT * FROM c WHERE k = 1) c FULL JOIN (SELECT * FROM m WHERE k = 1) m ON c.order_id = m.order_id
WHERE c.op IS NULL OR c.op <> 'D'"""


def status_stream_daily_final(spark: SparkSession, root: str, counts_root: str | None = None) -> DataFrame:
    """Final status counts of every day that has closed in the message stream.

    ``counts_root`` names a folder of earlier runs that this one goes on from; without it a new one is used.
    """
    folder = counts_root or new_work_dir(spark, "daily-final")
    jobs.run_to_end(daily.start_daily_counts(table_stream(spark, root, "status_feed"), folder))
    return daily.read_final(spark, folder).select("updated_day", "status", "n_events")


STATUS_STREAM_DAILY_FINAL_SQL = f"""WITH {FEED_CLASSIFIED_CTE},
d AS (SELECT *, CAST(updated_at AS DATE) AS updated_day, CAST(CAST(updated_at AS DATE) + 3 AS TIMESTAMP) AS closes FROM valid)
SELECT updated_day, status, count(DISTINCT history_id) AS n_events FROM d
WHERE received_at < closes AND closes <= (SELECT max(received_at) FROM status_feed) GROUP BY updated_day, status"""
