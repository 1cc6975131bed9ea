"""Exact weighted quantiles per group without sorting a whole group in one task.

The p-quantile of a group is the smallest value v such that at least p*n of
its n weighted values are <= v. Values are integer seconds. The search runs in
two levels: counts per (group, day bucket) locate the bucket holding the target
rank (a window over at most one row per day of the value range), then only the
distinct values of that bucket are ranked (at most 86,400 per bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.joins import join_null_safe

BUCKET = 86400


def exact_quantiles(values: DataFrame, group: str, value: str, weight: str,
                    probs: Sequence[tuple[int, int]]) -> DataFrame:
    """Per group: n (total weight), max, and ``q<num>_<den>`` for each p = num/den.

    ``values`` holds (group, value, weight) rows; equal values may repeat.
    """
    vals = values.groupBy(group, value).agg(F.sum(weight).alias("w"))
    vals = vals.withColumn("_b", F.floor(F.col(value) / BUCKET))
    buckets = vals.groupBy(group, "_b").agg(F.sum("w").alias("bw"))
    per_group = Window.partitionBy(group)
    upto = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    buckets = buckets.select(group, "_b", "bw", F.sum("bw").over(upto).alias("cum"),
                             F.sum("bw").over(per_group).alias("n"))
    out = None
    for num, den in probs:
        rank = F.expr(f"(n * {num} + {den} - 1) div {den}")
        hit = (buckets.withColumn("r", rank).where(F.col("cum") >= F.col("r"))
               .groupBy(group).agg(F.min(F.struct("_b", "cum", "bw", "r")).alias("t"))
               .select(group, F.col("t._b").alias("_b"), (F.col("t.cum") - F.col("t.bw")).alias("prior"),
                       F.col("t.r").alias("r")))
        inside = join_null_safe(vals, hit, [group, "_b"])
        cum = F.sum("w").over(Window.partitionBy(group).orderBy(value)
                              .rowsBetween(Window.unboundedPreceding, 0))
        found = (inside.withColumn("c", F.col("prior") + cum).where(F.col("c") >= F.col("r"))
                 .groupBy(group).agg(F.min(value).alias(f"q{num}_{den}")))
        out = found if out is None else join_null_safe(out, found, [group])
    totals = vals.groupBy(group).agg(F.sum("w").alias("n"), F.max(value).alias("max"))
    return join_null_safe(totals, out, [group], "left")


def nearest_rank_quantiles(values: DataFrame, group: str, value: str, weight: str,
                           probs: Sequence[tuple[int, int]]) -> DataFrame:
    """Per group: n and, for each p = num/den, the value whose rank is nearest p*n.

    The rank of v is the weight of values <= v. Candidates are the exact
    p-quantile and the distinct value just below it; with many equal values at
    the target rank, the lower one can be far closer. Columns: group, n,
    ``q<num>_<den>``.
    """
    vals = values.groupBy(group, value).agg(F.sum(weight).alias("w"))
    vals = vals.withColumn("_b", F.floor(F.col(value) / BUCKET))
    buckets = vals.groupBy(group, "_b").agg(F.sum("w").alias("bw"), F.max(value).alias("bmax"))
    upto = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    buckets = buckets.select(group, "_b", "bw", F.sum("bw").over(upto).alias("cum"),
                             F.sum("bw").over(Window.partitionBy(group)).alias("n"),
                             F.lag("bmax").over(Window.partitionBy(group).orderBy("_b")).alias("pmax"))
    out = None
    for num, den in probs:
        rank = F.expr(f"(n * {num} + {den} - 1) div {den}")
        hit = (buckets.withColumn("r", rank).where(F.col("cum") >= F.col("r"))
               .groupBy(group).agg(F.min(F.struct("_b", "cum", "bw", "r", "n", "pmax")).alias("t"))
               .select(group, F.col("t._b").alias("_b"), (F.col("t.cum") - F.col("t.bw")).alias("prior"),
                       F.col("t.r").alias("r"), F.col("t.n").alias("n"), F.col("t.pmax").alias("pmax")))
        inside = join_null_safe(vals, hit, [group, "_b"])
        cum = F.sum("w").over(Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
        ranked = inside.withColumn("c", F.col("prior") + cum)
        above = ranked.where(F.col("c") >= F.col("r")).groupBy(group).agg(
            F.min(F.struct(value, "c")).alias("a"), F.first("n").alias("n"), F.first("prior").alias("prior"),
            F.first("pmax").alias("pmax"))
        below = ranked.where(F.col("c") < F.col("r")).groupBy(group).agg(F.max(F.struct(value, "c")).alias("b"))
        both = join_null_safe(above, below, [group], "left")
        # candidate below the quantile: inside the bucket, else the previous bucket's largest value
        b_val = F.coalesce(F.col(f"b.{value}"), F.when(F.col("prior") > 0, F.col("pmax")))
        b_cum = F.coalesce(F.col("b.c"), F.col("prior"))
        dist_a = F.abs(F.col("a.c") * den - F.col("n") * num)
        dist_b = F.abs(b_cum * den - F.col("n") * num)
        pick = F.when(b_val.isNotNull() & (dist_b < dist_a), b_val).otherwise(F.col(f"a.{value}"))
        found = both.select(group, pick.alias(f"q{num}_{den}"), "n")
        out = found if out is None else join_null_safe(out, found.drop("n"), [group])
    return out
