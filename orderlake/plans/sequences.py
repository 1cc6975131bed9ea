"""Status sequences: step durations, transition counts, paths, absorption odds and lifecycle audits."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.timecols import epoch_micros, epoch_seconds, seconds_to_days
from orderlake.operators import sequences, skew
from orderlake.sources import tables

ORDER = ("updated_at", "history_id")


def ordered_events(spark: SparkSession, root: str, with_status_only: bool = False) -> DataFrame:
    """Distinct history rows that have an order (and a status, if asked)."""
    events = tables.order_history(spark, root).where(F.col("order_id").isNotNull())
    if with_status_only:
        events = events.where(F.col("status").isNotNull())
    return events.distinct()


def hot_orders(spark: SparkSession, root: str) -> list:
    """Orders with a large share of all events, from the key column alone; repeated rows don't matter for that."""
    return skew.hot_keys(tables.order_history(spark, root).select("order_id"), "order_id")


def stage_durations(spark: SparkSession, root: str) -> DataFrame:
    """Time between consecutive events of each order, summarised per (from, to) status step."""
    steps = sequences.with_previous(ordered_events(spark, root), "order_id", ORDER, ["status"], hot=hot_orders(spark, root)).where("has_prev")
    gap = epoch_seconds("updated_at") - epoch_seconds("prev_updated_at")
    agg = steps.groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("n"), F.min(gap).alias("mn"), F.sum(gap).alias("sm"), F.max(gap).alias("mx"))
    return agg.select("from_status", "to_status", "n", seconds_to_days("mn").alias("min_days"),
                      (F.col("sm").cast("double") / F.col("n") / 86400.0).alias("avg_days"),
                      seconds_to_days("mx").alias("max_days"))


EVENTS_CTE = """ev AS (SELECT DISTINCT * FROM order_history WHERE order_id IS NOT NULL),
seq AS (SELECT *, lag(status) OVER w AS prev_status, lag(updated_at) OVER w AS prev_at,
               row_number() OVER w AS rn
        FROM ev WINDOW w AS (PARTITION BY order_id ORDER BY updated_at, history_id))"""

STAGE_DURATIONS_SQL = f"""WITH {EVENTS_CTE},
steps AS (SELECT prev_status, status, date_diff('second', prev_at, updated_at) AS g FROM seq WHERE rn > 1)
SELECT prev_status AS from_status, status AS to_status, count(*) AS n,
       CAST(min(g) AS DOUBLE) / 86400 AS min_days, CAST(sum(g) AS DOUBLE) / count(*) / 86400 AS avg_days,
       CAST(max(g) AS DOUBLE) / 86400 AS max_days
FROM steps GROUP BY ALL"""


LEGAL_STEPS = ((None, "new"), ("new", "intransit"), ("intransit", "delivered"))


def audit_lifecycle(spark: SparkSession, root: str, min_gap_days: float = 1.0) -> DataFrame:
    """Events breaking the lifecycle order, following too soon, or opening at the wrong time."""
    events = ordered_events(spark, root)
    seq = sequences.with_previous(events, "order_id", ORDER, ["status"], hot=hot_orders(spark, root))
    legal = F.lit(False)
    for before, after in LEGAL_STEPS:
        prev_ok = ~F.col("has_prev") if before is None else (F.col("has_prev") & (F.col("prev_status") == before))
        legal = legal | (prev_ok & F.coalesce(F.col("status") == after, F.lit(False)))
    legal = F.coalesce(legal, F.lit(False))
    gap = epoch_micros("updated_at") - epoch_micros("prev_updated_at")
    short = F.col("has_prev") & (gap < int(min_gap_days * 86_400_000_000))
    flagged = seq.select("order_id", "history_id", F.array(
        F.when(~legal, F.lit("illegal_transition")),
        F.when(short, F.lit("short_gap"))).alias("rules"))
    flagged = flagged.select("order_id", "history_id", F.explode("rules").alias("rule")).where("rule IS NOT NULL")

    orders = tables.shop_orders(spark, root).where(F.col("order_id").isNotNull())
    known = orders.select("order_id").distinct()
    placed_at = orders.select("order_id", F.col("order_time").alias("updated_at")).distinct()
    opening = events.where(F.col("status") == "new").select("order_id", "history_id", "updated_at")
    mismatch = (opening.join(known, "order_id", "left_semi")
                .join(placed_at, ["order_id", "updated_at"], "left_anti")
                .select("order_id", "history_id", F.lit("start_mismatch").alias("rule")))
    return flagged.unionByName(mismatch)


AUDIT_LIFECYCLE_SQL = f"""WITH {EVENTS_CTE},
rules AS (
  SELECT order_id, history_id, 'illegal_transition' AS rule FROM seq
  WHERE NOT coalesce((rn = 1 AND status = 'new') OR (rn > 1 AND prev_status = 'new' AND status = 'intransit')
                     OR (rn > 1 AND prev_status = 'intransit' AND status = 'delivered'), false)
  UNION ALL
  SELECT order_id, history_id, 'short_gap' FROM seq
  WHERE rn > 1 AND date_diff('microsecond', prev_at, updated_at) < 86400000000
  UNION ALL
  SELECT order_id, history_id, 'start_mismatch' FROM ev e
  WHERE status = 'new' AND EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = e.order_id)
    AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = e.order_id AND o.order_time = e.updated_at))
SELECT * FROM rules"""


def status_steps(events: DataFrame, hot: list | None = None) -> DataFrame:
    """All steps of every order: (from_kind, from_status, to_kind, to_status).

    Starts and ends come from a min and max per order (partial aggregations);
    inner steps from ``with_previous``.
    """
    packed = F.struct("updated_at", "history_id", "status")
    ends = events.groupBy("order_id").agg(F.min(packed).alias("first"), F.max(packed).alias("last"))
    starts = ends.select(F.lit("start").alias("from_kind"), F.lit(None).cast("string").alias("from_status"),
                         F.lit("status").alias("to_kind"), F.col("first.status").alias("to_status"))
    stops = ends.select(F.lit("status").alias("from_kind"), F.col("last.status").alias("from_status"),
                        F.lit("end").alias("to_kind"), F.lit(None).cast("string").alias("to_status"))
    inner = (sequences.with_previous(events, "order_id", ORDER, ["status"], hot=hot)
             .where("has_prev")
             .select(F.lit("status").alias("from_kind"), F.col("prev_status").alias("from_status"),
                     F.lit("status").alias("to_kind"), F.col("status").alias("to_status")))
    return starts.unionByName(inner).unionByName(stops)


def status_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts and shares of each step between consecutive statuses, with starts and ends."""
    steps = status_steps(ordered_events(spark, root, with_status_only=True), hot_orders(spark, root))
    counts = steps.groupBy("from_kind", "from_status", "to_kind", "to_status").agg(F.count(F.lit(1)).alias("n"))
    side = Window.partitionBy("from_kind", "from_status")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(side))


STATUS_EVENTS_CTE = """ev AS (SELECT DISTINCT * FROM order_history WHERE order_id IS NOT NULL AND status IS NOT NULL),
seq AS (SELECT *, lag(status) OVER w AS prev_status, lead(status) OVER w AS next_status,
               row_number() OVER w AS rn, count(*) OVER (PARTITION BY order_id) AS cnt
        FROM ev WINDOW w AS (PARTITION BY order_id ORDER BY updated_at, history_id))"""

STATUS_TRANSITION_MATRIX_SQL = f"""WITH {STATUS_EVENTS_CTE},
steps AS (
  SELECT 'start' AS from_kind, CAST(NULL AS VARCHAR) AS from_status, 'status' AS to_kind, status AS to_status
  FROM seq WHERE rn = 1
  UNION ALL SELECT 'status', prev_status, 'status', status FROM seq WHERE rn > 1
  UNION ALL SELECT 'status', status, 'end', NULL FROM seq WHERE rn = cnt),
counts AS (SELECT from_kind, from_status, to_kind, to_status, count(*) AS n FROM steps GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY from_kind, from_status) AS share FROM counts"""


def status_path_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many orders followed each exact sequence of statuses."""
    paths = sequences.ordered_paths(ordered_events(spark, root, with_status_only=True), "order_id",
                                    ORDER, "status", hot=hot_orders(spark, root))
    return paths.groupBy("path", "n_steps").agg(F.count(F.lit(1)).alias("n_orders"))


STATUS_PATH_COUNTS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM order_history WHERE order_id IS NOT NULL AND status IS NOT NULL),
paths AS (SELECT order_id, string_agg(status, ' > ' ORDER BY updated_at, history_id) AS path,
                 CAST(count(*) AS INTEGER) AS n_steps FROM ev GROUP BY order_id)
SELECT path, n_steps, count(*) AS n_orders FROM paths GROUP BY path, n_steps"""


def absorption_probabilities(steps: pd.DataFrame, target: str = "delivered", end: str = "end") -> pd.DataFrame:
    """Least non-negative solution of h(target)=1, h(end)=0, h(s)=sum_t p(s,t) h(t).

    ``steps`` holds aggregated step counts (src, dst, n), one row per distinct
    step, so its size is bounded by the number of distinct statuses squared.
    States that cannot reach the target get 0; the rest solve (I - Q) h = b.
    """
    states = sorted(set(steps["src"]) | set(steps["dst"]) - {end})
    out = {s: 0.0 for s in states}
    if target in out:
        out[target] = 1.0
    totals = steps.groupby("src")["n"].sum()
    reach = {target}
    changed = True
    while changed:
        changed = False
        for src, dst in zip(steps["src"], steps["dst"]):
            if dst in reach and src not in reach:
                reach.add(src)
                changed = True
    free = [s for s in states if s in reach and s != target]
    if free:
        idx = {s: i for i, s in enumerate(free)}
        q = np.zeros((len(free), len(free)))
        b = np.zeros(len(free))
        for src, dst, n in zip(steps["src"], steps["dst"], steps["n"]):
            if src not in idx:
                continue
            p = n / totals[src]
            if dst == target:
                b[idx[src]] += p
            elif dst in idx:
                q[idx[src], idx[dst]] += p
        h = np.linalg.solve(np.eye(len(free)) - q, b)
        for s, i in idx.items():
            out[s] = float(h[i])
    return pd.DataFrame({"status": list(out), "p_delivered": list(out.values())})


def status_absorption_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Probability that an order in each status eventually reaches delivered.

    The step chain is aggregated in Spark; the small transition matrix (one row
    per distinct step) is solved exactly in one pandas task.
    """
    events = ordered_events(spark, root, with_status_only=True)
    steps = status_steps(events, hot_orders(spark, root)).where(F.col("from_kind") == "status")
    counts = steps.groupBy(F.col("from_status").alias("src"),
                           F.coalesce(F.col("to_status"), F.lit("end")).alias("dst")) \
        .agg(F.count(F.lit(1)).alias("n"))
    solved = counts.groupBy(F.lit(1).alias("g")).applyInPandas(
        lambda pdf: absorption_probabilities(pdf[["src", "dst", "n"]]), "status string, p_delivered double")
    n_events = events.groupBy("status").agg(F.count(F.lit(1)).alias("n_events"))
    return n_events.join(solved, "status", "inner").select("status", "n_events", "p_delivered")


def approx_hot_orders(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Orders holding at least ``min_share`` of all status events, to find skew before joining.

    One ``freqItems`` pass proposes at most ``1 / min_share`` candidates; one
    aggregation counts them exactly against the table total.
    """
    history = tables.order_history(spark, root).select("order_id")
    _, hot = skew.key_counts(history, "order_id", min_share)
    return spark.createDataFrame(hot, "order_id BIGINT, approx_events BIGINT")


APPROX_HOT_ORDERS_SQL = """
SELECT order_id, count(*) AS approx_events FROM order_history WHERE order_id IS NOT NULL GROUP BY order_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_history)"""


STAGE_ORDER = {"new": 1, "intransit": 2, "delivered": 3}


def status_reversals(spark: SparkSession, root: str) -> DataFrame:
    """Events that move an order back to an earlier lifecycle stage (for example delivered, then in transit).

    Only the three lifecycle statuses (exact text) have a stage; the previous
    event is the order's event just before, in (updated_at, history_id) order.
    """
    events = ordered_events(spark, root, with_status_only=True)
    seq = sequences.with_previous(events, "order_id", ORDER, ["status"], hot=hot_orders(spark, root))
    stage = F.create_map(*[x for k, v in STAGE_ORDER.items() for x in (F.lit(k), F.lit(v))])
    back = seq.where(F.col("has_prev") & (stage[F.col("status")] < stage[F.col("prev_status")]))
    return back.select("order_id", "history_id", F.col("prev_status").alias("from_status"),
                       F.col("status").alias("to_status"), "updated_at")


STATUS_REVERSALS_SQL = f"""WITH {STATUS_EVENTS_CTE},
staged AS (SELECT *, CASE status WHEN 'new' THEN 1 WHEN 'intransit' THEN 2 WHEN 'delivered' THEN 3 END AS s,
                  CASE prev_status WHEN 'new' THEN 1 WHEN 'intransit' THEN 2 WHEN 'delivered' THEN 3 END AS ps
           FROM seq)
SELECT order_id, history_id, prev_status AS from_status, status AS to_status, updated_at
FROM staged WHERE rn > 1 AND s < ps"""
