"""Vectors with whole-number components, and exact best lists over their inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Components of a larger size have inner products that may not fit a long.
LARGEST = 1 << 26
#: Stands for the score of a place that is still free; no inner product is as low.
NONE = -np.iinfo(np.int64).max


def whole_vector(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, cut down to a whole number.

    Null for vectors that take no part: null or empty ones, and those with null, non-finite or too large components.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    return F.when((F.size(vector) > 0) & sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def in_shards(rows: DataFrame, group: list[str], order: str, shard_rows: int) -> tuple[DataFrame, DataFrame]:
    """Deal the rows of each ``group`` to numbered shards of about ``shard_rows``, and tell each group's number of shards.

    Shards are ranges of ``order``. Rows with one value of it are spread evenly over the range they take up, so a
    value that a large share of all rows has fills several shards.
    """
    counts = rows.groupBy(*group, order).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.withColumn("_from", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    place = F.col("_from") + F.pmod(F.xxhash64("vec_id"), F.col("_n"))
    shards = counts.groupBy(*group).agg(F.ceil(F.sum("_n") / shard_rows).cast("int").alias("shards"))
    return rows.join(ranges, [*group, order]).withColumn("shard", F.floor(place / shard_rows).cast("int")).drop("_n", "_from"), shards


def matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    """The vectors of a column, which are of one size, as rows."""
    values = table.column(column).combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    return values.astype(np.int64)


def without_repeats(keys: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and vectors with repeated rows left out."""
    if len(np.unique(keys)) == len(keys):
        return keys, vectors
    once = np.unique(np.column_stack([keys, vectors]), axis=0)
    return once[:, 0], once[:, 1:]


def exact_type(*parts: np.ndarray) -> type:
    """double if all inner products between rows of the parts are exact in it, else long."""
    largest = max((float(np.abs(p).max(initial=0)) for p in parts), default=0.0)
    return np.float64 if largest ** 2 * parts[0].shape[1] < 1 << 52 else np.int64


class BestLists:
    """The ``k`` highest scores of each of ``n`` searches so far; ties go to the smaller key."""

    def __init__(self, n: int, k: int, least: np.ndarray | None = None):
        self.scores, self.keys = np.full((n, k), NONE), np.full((n, k), np.iinfo(np.int64).max)
        self.least = np.full(n, NONE) if least is None else least

    def needed(self) -> np.ndarray:
        """The score that a row needs at least to enter each list."""
        return np.maximum(self.scores[:, -1], self.least)

    def add(self, search: np.ndarray, scores: np.ndarray, keys: np.ndarray) -> None:
        """Offer a row of scores to each given search (each stands once); keys are those of the columns."""
        useful = (scores >= self.needed()[search, None]).any(axis=1)
        search, scores = search[useful], scores[useful]
        k = self.scores.shape[1]
        both = np.hstack([self.scores[search], scores])
        names = np.hstack([self.keys[search], np.broadcast_to(keys, scores.shape)])
        order = np.lexsort((names, -both), axis=1)[:, :k]
        self.scores[search], self.keys[search] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(search, key, score) of all places that are taken and reach the least score."""
        search, place = np.nonzero((self.scores > NONE) & (self.scores >= self.least[:, None]))
        return search, self.keys[search, place], self.scores[search, place]


def ranked(found: DataFrame, search: list[str], k: int) -> DataFrame:
    """The best ``k`` rows of each search over the lists of all shards, with their ``rank`` from 1."""
    order = Window.partitionBy(*search).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
