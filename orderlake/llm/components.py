"""Connected components of links between rows, by the smallest key that each can reach."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import new_work_dir

LINK_SCHEMA = "a bigint, b bigint"


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links ``a``-``b`` that reaches a smaller one.

    Every round hangs the larger neighbours of each node on its smallest one, then does the same among the
    smaller neighbours, until all components are stars. Rounds grow with the logarithm of the longest
    path. Each is stored in the shared folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")

    def stored(edges: DataFrame, k: int) -> tuple[DataFrame, tuple]:
        edges.write.parquet(f"{folder}/{k}")
        kept = spark.read.schema("u bigint, v bigint").parquet(f"{folder}/{k}")
        state = kept.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        return kept, tuple(state)

    larger, smaller = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    edges, state = stored(links.where("a <> b").select(larger, smaller).distinct(), 0)
    k, before = 0, None
    while state != before and state[0]:
        k, before = k + 1, state
        both = edges.union(edges.select("v", "u"))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        hung = both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = hung.groupBy("u").agg(F.min("v").alias("m"))
        rest = hung.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges, state = stored(rest.union(lowest).distinct(), k)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def join_pairs(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of linked positions; a label is the smallest position of a group."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != (up := label[label])).any():
            label = up


def blocked(rows: DataFrame, key: list[str], block: int) -> DataFrame:
    """Cut large groups of nodes into blocks; a row enters one task for each block that its own must meet.

    Rows get their block, ``own``, and the two blocks that meet, ``low`` and ``high``.
    """
    large = rows.groupBy(key).count().where(F.col("count") > block).select(
        *key, F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    cut = rows.join(large, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = cut.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other", "blocks")


def whole_runs(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Regroup batches of rows sorted by ``keys`` so that rows with equal keys come together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        other = np.zeros(batch.num_rows, bool)
        for c in columns:
            other |= c != c[-1]
        start = int(np.flatnonzero(other)[-1]) + 1 if other.any() else 0
        goes_on = not start and held and all(held[0].column(k)[0].as_py() == c[0] for k, c in zip(keys, columns))
        if start:
            held.append(batch.slice(0, start))
        if held and not goes_on:
            yield pa.concat_batches(held)
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.concat_batches(held)


def run_numbers(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Number of each row's run in a sorted batch."""
    new = np.zeros(batch.num_rows, bool)
    for k in keys:
        c = batch.column(k).to_numpy()
        new[1:] |= c[1:] != c[:-1]
    return np.cumsum(new)
