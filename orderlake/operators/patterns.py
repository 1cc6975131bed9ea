"""Frequent patterns in event sequences, grown event by event."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators import skew
from orderlake.session import new_work_dir


def extended(found: DataFrame, rows: DataFrame, hot: list, separator: str) -> DataFrame:
    """(key, pattern, end): every pattern with each value that follows its end, at the earliest place.

    The events of ``hot`` keys are not gathered by key: the few patterns of these keys are sent to them.
    """
    def grown(found: DataFrame, rows: DataFrame) -> DataFrame:
        return found.join(rows, "key").where(F.col("at") > F.col("end")).groupBy(
            "key", F.concat_ws(separator, "pattern", "value").alias("pattern")).agg(F.min("at").alias("end"))

    if not hot:
        return grown(found, rows)
    is_hot = F.col("key").isin(hot)
    return grown(found.where(~is_hot), rows.where(~is_hot)).unionByName(
        grown(F.broadcast(found.where(is_hot)), rows.where(is_hot)))


def frequent_patterns(events: DataFrame, key: str, value: str, order: list[str], least: int, separator: str = " > ") -> DataFrame:
    """(pattern, n_steps, n_keys): lists of two or more values that at least ``least`` keys have in this order.

    Other events may stand between the values. Each step keeps, for every key and frequent pattern, the earliest
    place where the pattern can end, and extends it by the first event of each value after that place. Only the
    earliest places are kept, so a key with very many events adds no more rows than others, and no sequence is
    ever gathered in one row.
    """
    spark, folder = events.sparkSession, new_work_dir(events.sparkSession, "patterns")
    rows = events.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(
        F.col(key).alias("key"), F.col(value).alias("value"), F.struct(*order).alias("at")).distinct()
    usual = rows.groupBy("value").agg(F.count_distinct("key").alias("n")).where(F.col("n") >= least).select("value")
    rows.join(usual, "value").write.parquet(f"{folder}/events")
    rows = spark.read.parquet(f"{folder}/events")
    hot = skew.hot_keys(rows.select("key"), "key")
    found = rows.groupBy("key", F.col("value").alias("pattern")).agg(F.min("at").alias("end"))
    counts, steps = [], 1
    while True:
        steps += 1
        longer = extended(found, rows, hot, separator)
        longer.write.parquet(f"{folder}/{steps}")
        found = spark.read.parquet(f"{folder}/{steps}")
        often = found.groupBy("pattern").agg(F.count("*").alias("n_keys")).where(F.col("n_keys") >= least)
        counts.append(often.select("pattern", F.lit(steps).alias("n_steps"), "n_keys"))
        if often.isEmpty():
            return reduce(DataFrame.unionByName, counts)
        found = found.join(often.select("pattern"), "pattern")
