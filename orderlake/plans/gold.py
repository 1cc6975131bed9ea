"""Gold delivery reports per branch and their export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.text import branch_key_udf
from orderlake.functions.timecols import rounded_mean_days
from orderlake.operators import lifecycle, reports
from orderlake.plans.sqlparts import SPANS_CTE, rounded_mean_sql
from orderlake.session import new_work_dir
from orderlake.sources import lake, tables


def branch_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per raw branch: exact span count and second sum, from the source tables."""
    return lifecycle.span_totals(tables.shop_orders(spark, root), tables.order_history(spark, root))


def _store_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(spark, "gold") + "/" + name
    lake.parquet_overwrite(df.coalesce(1), path)
    return lake.parquet_scan(spark, path)


def gold_avg_delivery_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean delivery days per branch, fastest first; stored as the gold average table."""
    return _store_and_read(spark, reports.gold_average(branch_totals(spark, root)), "deliveries_avg")


def gold_delivery_count(spark: SparkSession, root: str) -> DataFrame:
    """Delivery spans per branch, busiest first; stored as the gold count table."""
    return _store_and_read(spark, reports.gold_count(branch_totals(spark, root)), "deliveries_count")


GOLD_AVG_DELIVERY_TIME_SQL = f"""WITH {SPANS_CTE},
totals AS (SELECT branch, CAST(sum(secs) AS HUGEINT) AS s, count(*) AS n FROM spans GROUP BY branch),
avgs AS (SELECT branch, {rounded_mean_sql('s', 'n')} AS avg_delivery_time FROM totals)
SELECT CAST(row_number() OVER (ORDER BY avg_delivery_time, branch NULLS FIRST) - 1 AS BIGINT) AS position,
       branch, avg_delivery_time
FROM avgs"""

GOLD_DELIVERY_COUNT_SQL = f"""WITH {SPANS_CTE},
counts AS (SELECT branch, CAST(count(*) AS BIGINT) AS deliveries_count FROM spans GROUP BY branch)
SELECT CAST(row_number() OVER (ORDER BY deliveries_count DESC, branch NULLS FIRST) - 1 AS BIGINT) AS position,
       branch, deliveries_count
FROM counts"""


# branch names come back as they were: null has a mark of its own and quotes are doubled
CSV_TEXT = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
            "nullValue": "\\N", "emptyValue": "", "escape": '"', "quoteAll": True}


def export_reports(totals: DataFrame, folder: str) -> DataFrame:
    """Write both gold reports as header-bearing CSV files in position order.

    Each report is a handful of rows (one per branch), so it is coalesced to one
    sorted file. Returns both reports in one long table.
    """
    avg = reports.gold_average(totals)
    cnt = reports.gold_count(totals)
    for name, df in (("deliveries_avg", avg), ("deliveries_count", cnt)):
        (df.coalesce(1).sortWithinPartitions("position").write.mode("overwrite")
           .options(**CSV_TEXT).csv(f"{folder}/{name}"))
    return (avg.select(F.lit("deliveries_avg").alias("report"), "position", "branch",
                       "avg_delivery_time", F.lit(None).cast("bigint").alias("deliveries_count"))
            .unionByName(cnt.select(F.lit("deliveries_count").alias("report"), "position", "branch",
                                    F.lit(None).cast("double").alias("avg_delivery_time"),
                                    "deliveries_count")))


def read_exported(spark: SparkSession, folder: str) -> DataFrame:
    """Read the two exported report files back into the long report table."""
    reader = spark.read.options(**CSV_TEXT, multiLine=True)
    avg = (reader
           .schema("position BIGINT, branch STRING, avg_delivery_time DOUBLE").csv(f"{folder}/deliveries_avg"))
    cnt = (reader
           .schema("position BIGINT, branch STRING, deliveries_count BIGINT").csv(f"{folder}/deliveries_count"))
    return (avg.select(F.lit("deliveries_avg").alias("report"), "position", "branch", "avg_delivery_time",
                       F.lit(None).cast("bigint").alias("deliveries_count"))
            .unionByName(cnt.select(F.lit("deliveries_count").alias("report"), "position", "branch",
                                    F.lit(None).cast("double").alias("avg_delivery_time"),
                                    "deliveries_count")))


def report_export(spark: SparkSession, root: str) -> DataFrame:
    """Export both gold reports as CSV files with a header and read them back."""
    folder = new_work_dir(spark, "reports")
    totals = branch_totals(spark, root).cache()
    export_reports(totals, folder)
    totals.unpersist()
    return read_exported(spark, folder)


REPORT_EXPORT_SQL = f"""WITH {SPANS_CTE},
totals AS (SELECT branch, CAST(sum(secs) AS HUGEINT) AS s, count(*) AS n FROM spans GROUP BY branch),
avgs AS (SELECT branch, {rounded_mean_sql('s', 'n')} AS avg_delivery_time, CAST(n AS BIGINT) AS n FROM totals)
SELECT 'deliveries_avg' AS report,
       CAST(row_number() OVER (ORDER BY avg_delivery_time, branch NULLS FIRST) - 1 AS BIGINT) AS position,
       branch, avg_delivery_time, CAST(NULL AS BIGINT) AS deliveries_count FROM avgs
UNION ALL
SELECT 'deliveries_count',
       CAST(row_number() OVER (ORDER BY n DESC, branch NULLS FIRST) - 1 AS BIGINT),
       branch, CAST(NULL AS DOUBLE), n FROM avgs"""


def gold_avg_by_branch_key(spark: SparkSession, root: str) -> DataFrame:
    """The delivery report with branch spelling variants merged under one canonical key.

    Totals are first exact per raw branch (few rows), the key is computed on
    those rows only, and the additive totals are summed again per key.
    """
    totals = branch_totals(spark, root)
    keyed = totals.withColumn("branch_key", branch_key_udf(F.col("branch")))
    merged = keyed.groupBy("branch_key").agg(F.sum("n_spans").alias("n_spans"),
                                             F.sum("total_seconds").alias("total_seconds"))
    return merged.select("branch_key", F.col("n_spans").cast("bigint").alias("deliveries_count"),
                         rounded_mean_days("total_seconds", "n_spans").alias("avg_delivery_time"))


GOLD_AVG_BY_BRANCH_KEY_SQL = f"""WITH {SPANS_CTE},
keyed AS (SELECT lower(trim(regexp_replace(nfc_normalize(branch), '\\s+', ' ', 'g'))) AS branch_key, secs FROM spans),
totals AS (SELECT branch_key, CAST(sum(secs) AS HUGEINT) AS s, count(*) AS n FROM keyed GROUP BY branch_key)
SELECT branch_key, CAST(n AS BIGINT) AS deliveries_count, {rounded_mean_sql('s', 'n')} AS avg_delivery_time
FROM totals"""
