"""Distribution reports over delivery spans: histograms, quantiles, SLA, outliers, trends.

All of them start from ``weighted_spans``: distinct (branch, start, end) span
shapes with their multiplicity, so repeated rows cost nothing extra and no
report materialises the m x n pairs of an order unless it lists spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.timecols import epoch_seconds, rounded_mean_days, seconds_to_days
from orderlake.operators import lifecycle
from orderlake.operators.joins import join_null_safe
from orderlake.operators.quantiles import exact_quantiles, nearest_rank_quantiles
from orderlake.plans.sqlparts import SILVER_CTE, SPANS_CTE, rounded_mean_sql
from orderlake.session import new_work_dir
from orderlake.sources import tables


def branch_spans(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.weighted_spans(tables.shop_orders(spark, root), tables.order_history(spark, root))


def delivery_time_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Spans per branch and whole-day bucket (days rounded down, so -0.5 goes to -1)."""
    ws = branch_spans(spark, root)
    return (ws.groupBy("branch", F.floor(F.col("seconds") / 86400).cast("bigint").alias("bucket"))
            .agg(F.sum("weight").cast("bigint").alias("n_spans")))


DELIVERY_TIME_HISTOGRAM_SQL = f"""WITH {SPANS_CTE}
SELECT branch, CAST(floor(secs / 86400) AS BIGINT) AS bucket, count(*) AS n_spans FROM spans GROUP BY ALL"""


def delivery_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 90th percentile of delivery days per branch, and the maximum."""
    q = exact_quantiles(branch_spans(spark, root), "branch", "seconds", "weight", [(1, 2), (9, 10)])
    return q.select("branch", F.col("n").cast("bigint").alias("n_spans"),
                    seconds_to_days("q1_2").alias("p50_days"), seconds_to_days("q9_10").alias("p90_days"),
                    seconds_to_days("max").alias("max_days"))


QUANTILE_SQL_CTE = SPANS_CTE + """,
ranked AS (SELECT branch, secs, row_number() OVER (PARTITION BY branch ORDER BY secs) AS rn,
                  count(*) OVER (PARTITION BY branch) AS n FROM spans)"""

DELIVERY_TIME_QUANTILES_SQL = f"""WITH {QUANTILE_SQL_CTE}
SELECT branch, n AS n_spans, CAST(min(secs) FILTER (WHERE rn * 2 >= n) AS DOUBLE) / 86400 AS p50_days,
       CAST(min(secs) FILTER (WHERE rn * 10 >= 9 * n) AS DOUBLE) / 86400 AS p90_days,
       CAST(max(secs) AS DOUBLE) / 86400 AS max_days
FROM ranked GROUP BY branch, n"""


def approx_delivery_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of delivery days per branch within a 1% rank error.

    Each answer is an actual span value whose rank (spans at or below it) is
    the nearest to p*n among the candidates around the target rank, which
    keeps the error small even where many spans share a value. The search is
    the bounded two-level one of ``nearest_rank_quantiles``.
    """
    q = nearest_rank_quantiles(branch_spans(spark, root), "branch", "seconds", "weight", [(1, 2), (9, 10)])
    return q.select("branch", F.col("n").cast("bigint").alias("n_spans"),
                    seconds_to_days("q1_2").alias("p50_days"), seconds_to_days("q9_10").alias("p90_days"))


def delivery_sla_breaches(spark: SparkSession, root: str, limit_days: int = 15) -> DataFrame:
    """Share of delivery spans per branch that took longer than ``limit_days``."""
    ws = branch_spans(spark, root)
    late = F.col("seconds") > limit_days * 86400
    agg = ws.groupBy("branch").agg(F.sum("weight").cast("bigint").alias("n_spans"),
                                   F.sum(F.when(late, F.col("weight")).otherwise(0)).cast("bigint").alias("n_late"))
    return agg.withColumn("late_share", F.col("n_late") / F.col("n_spans"))


DELIVERY_SLA_BREACHES_SQL = f"""WITH {SPANS_CTE}
SELECT branch, count(*) AS n_spans, count_if(secs > 15 * 86400) AS n_late,
       count_if(secs > 15 * 86400) / count(*) AS late_share FROM spans GROUP BY branch"""


def delivery_outliers(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Spans with negative days or days above their branch mean plus ``k`` standard deviations.

    Distinct spans with their weights give the branch statistics (population deviation) and tell which
    spans stand out. Only those are joined back to their events, one row per span.
    """
    orders, history = tables.shop_orders(spark, root), tables.order_history(spark, root)
    shapes = branch_spans(spark, root).withColumn("d", seconds_to_days("seconds"))
    stats = shapes.groupBy("branch").agg(
        (F.sum(F.col("weight") * F.col("d")) / F.sum("weight")).alias("mean"),
        (F.sum(F.col("weight") * F.col("d") * F.col("d")) / F.sum("weight")).alias("sq"))
    # stored, so that its size is known and a small table is sent to the spans instead of the reverse
    path = new_work_dir(spark, "branch-limits")
    stats.select("branch", (F.col("mean") + k * F.sqrt(F.greatest(
        F.col("sq") - F.col("mean") * F.col("mean"), F.lit(0.0)))).alias("limit")).coalesce(1).write.parquet(path)
    reason = F.when(F.col("d") < 0, "negative").when(F.col("d") > F.col("limit"), "slow")
    far = join_null_safe(shapes, spark.read.schema("branch string, limit double").parquet(path), ["branch"]).withColumn(
        "reason", reason).where(F.col("reason").isNotNull()).select("order_id", "branch", "start_s", "end_s", "d", "reason")
    silver = lifecycle.silver_events(orders, history)
    starts = lifecycle.select_status(silver, "new").select(
        "order_id", "branch", epoch_seconds("order_time").alias("start_s"), "history_id")
    ends = lifecycle.select_status(silver, "delivered").select("order_id", epoch_seconds("updated_at").alias("end_s"))
    return join_null_safe(far, starts, ["order_id", "branch", "start_s"]).join(ends, ["order_id", "end_s"]).select(
        "order_id", "history_id", "branch", F.col("d").alias("delivery_time"), "reason")


DELIVERY_OUTLIERS_SQL = f"""WITH {SPANS_CTE},
d AS (SELECT *, CAST(secs AS DOUBLE) / 86400 AS delivery_time FROM spans),
stats AS (SELECT branch, avg(delivery_time) + 3 * stddev_pop(delivery_time) AS lim FROM d GROUP BY branch)
SELECT order_id, history_id, d.branch, delivery_time,
       CASE WHEN delivery_time < 0 THEN 'negative' ELSE 'slow' END AS reason
FROM d JOIN stats s ON d.branch IS NOT DISTINCT FROM s.branch
WHERE delivery_time < 0 OR delivery_time > s.lim"""


def rolling_delivery_time_7d(spark: SparkSession, root: str) -> DataFrame:
    """Per branch and delivery day, the trailing seven-day span count and mean days."""
    ws = branch_spans(spark, root)
    daily = ws.groupBy("branch", F.floor(F.col("end_s") / 86400).cast("int").alias("d")).agg(
        F.sum("weight").alias("n"), F.sum(F.col("seconds") * F.col("weight")).alias("s"))
    w = Window.partitionBy("branch").orderBy("d").rangeBetween(-6, 0)
    rolled = daily.select("branch", F.date_from_unix_date("d").alias("day"),
                          F.sum("n").over(w).alias("n_spans"), F.sum("s").over(w).alias("s"))
    return rolled.select("branch", "day", F.col("n_spans").cast("bigint").alias("n_spans"),
                         (F.col("s").cast("double") / F.col("n_spans") / 86400.0).alias("avg_days"))


ROLLING_DELIVERY_TIME_7D_SQL = f"""WITH {SPANS_CTE},
daily AS (SELECT branch, CAST(end_time AS DATE) AS day, count(*) AS n, sum(secs) AS s FROM spans GROUP BY ALL)
SELECT a.branch, a.day, CAST(sum(b.n) AS BIGINT) AS n_spans, CAST(sum(b.s) AS DOUBLE) / sum(b.n) / 86400 AS avg_days
FROM daily a JOIN daily b ON a.branch IS NOT DISTINCT FROM b.branch AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.branch, a.day"""


def branch_speed_rank(spark: SparkSession, root: str) -> DataFrame:
    """Branches ranked by rounded mean delivery days within each month of delivery (dense rank)."""
    totals = lifecycle.span_totals(tables.shop_orders(spark, root), tables.order_history(spark, root),
                                   end_by={"month": F.to_date(F.date_trunc("month", "updated_at"))})
    avg = totals.select("month", "branch", "n_spans",
                        rounded_mean_days("total_seconds", "n_spans").alias("avg_delivery_time"))
    rank = F.dense_rank().over(Window.partitionBy("month").orderBy("avg_delivery_time"))
    return avg.withColumn("speed_rank", rank.cast("int"))


BRANCH_SPEED_RANK_SQL = f"""WITH {SPANS_CTE},
t AS (SELECT CAST(date_trunc('month', end_time) AS DATE) AS month, branch, count(*) AS n_spans,
             CAST(sum(secs) AS HUGEINT) AS s FROM spans GROUP BY ALL),
a AS (SELECT month, branch, n_spans, {rounded_mean_sql('s', 'n_spans')} AS avg_delivery_time FROM t)
SELECT *, CAST(dense_rank() OVER (PARTITION BY month ORDER BY avg_delivery_time) AS INTEGER) AS speed_rank FROM a"""


def delivery_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Span count and rounded mean per (branch, year), per branch and overall."""
    totals = lifecycle.span_totals(tables.shop_orders(spark, root), tables.order_history(spark, root),
                                   end_by={"year": F.year("updated_at")})
    rolled = totals.rollup("branch", "year").agg(
        F.sum("n_spans").alias("n"), F.sum("total_seconds").alias("s"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, "branch_year").when(F.col("gid") == 1, "branch").otherwise("all")
    return rolled.select(level.alias("level"), "branch", F.col("year").cast("int").alias("year"),
                         F.col("n").cast("bigint").alias("n_spans"),
                         rounded_mean_days("s", "n").alias("avg_delivery_time"))


DELIVERY_ROLLUP_SQL = f"""WITH {SPANS_CTE},
t AS (SELECT branch, CAST(year(end_time) AS INTEGER) AS year, count(*) AS n, CAST(sum(secs) AS HUGEINT) AS s
      FROM spans GROUP BY ALL),
r AS (SELECT 'branch_year' AS level, branch, year, n, s FROM t
      UNION ALL SELECT 'branch', branch, NULL, sum(n), sum(s) FROM t GROUP BY branch
      UNION ALL SELECT 'all', NULL, NULL, sum(n), sum(s) FROM t)
SELECT level, branch, CAST(year AS INTEGER) AS year, CAST(n AS BIGINT) AS n_spans,
       {rounded_mean_sql('s', 'n')} AS avg_delivery_time FROM r"""


def span_fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose repeated opening or delivery rows multiply their spans beyond one."""
    orders = tables.shop_orders(spark, root).where(F.col("order_id").isNotNull())
    k = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("k"))
    ev = (tables.order_history(spark, root)
          .where(F.col("order_id").isNotNull() & F.col("status").isin("new", "delivered"))
          .groupBy("order_id").agg(F.count_if(F.col("status") == "new").alias("m"),
                                   F.count_if(F.col("status") == "delivered").alias("n")))
    per = k.join(ev, "order_id").select(
        "order_id", (F.col("k") * F.col("m")).alias("n_new"), (F.col("k") * F.col("n")).alias("n_delivered"))
    per = per.withColumn("n_spans", F.col("n_new") * F.col("n_delivered"))
    return per.where(F.col("n_spans") > 1)


SPAN_FANOUT_AUDIT_SQL = f"""WITH {SILVER_CTE},
c AS (SELECT order_id, count_if(status = 'new') AS n_new, count_if(status = 'delivered') AS n_delivered
      FROM silver GROUP BY order_id)
SELECT order_id, n_new, n_delivered, n_new * n_delivered AS n_spans FROM c WHERE n_new * n_delivered > 1"""


def daily_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Distinct delivery events per branch and day of the event, from the silver pairing."""
    branches = (tables.shop_orders(spark, root).where(F.col("order_id").isNotNull())
                .select("order_id", "branch").distinct())
    events = (tables.order_history(spark, root)
              .where(F.col("order_id").isNotNull() & (F.col("status") == "delivered"))
              .select("order_id", "history_id", F.to_date("updated_at").alias("updated_day")).distinct())
    per = events.join(branches, "order_id")
    return per.groupBy("updated_day", "branch").agg(F.countDistinct("history_id").alias("n_deliveries"))


DAILY_DELIVERIES_SQL = f"""WITH {SILVER_CTE}
SELECT updated_day, branch, count(DISTINCT history_id) AS n_deliveries FROM silver
WHERE status = 'delivered' GROUP BY ALL"""
