"""Exact search for the rows with the highest inner products, block by block.

Rows are ordered by their strongest component and cut into shards and blocks. A block keeps the highest and
lowest value of every component, and their sum over a query's weights bounds all scores in the block. Each query
visits the blocks in the order of these bounds and scores whole blocks until the next bound falls below its k-th
best score. It starts in the shard where its own vector belongs, so the other shards know a k-th score beforehand.

Components become whole numbers first, so all scores are exact. A query never finds its own key. Vectors of
different sizes don't meet. Null or empty vectors and those with null, non-finite or too large components (the
inner product must fit a long) take no part, nor do rows without a key. Repeated rows count once. An empty table
gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.vectors import NONE, BestLists, exact_type, in_shards, matrix, ranked, whole_vector, without_repeats
from orderlake.session import new_work_dir

SHARD_ROWS, SHARD_QUERIES, BLOCK = 2048, 4096, 64
FOUND = "query_id bigint, vec_id bigint, score bigint"


def strongest(vector):
    """Number of the largest component, from 1; negative if that component is."""
    largest = F.array_max(F.transform(vector, F.abs))
    above = F.array_position(vector, largest)
    return F.when(above > 0, above).otherwise(-F.array_position(vector, -largest))


def vectors_of(rows: DataFrame, vec_id: str, embedding: str, scale: int) -> DataFrame:
    """(vec_id, size, vector, axis) of the rows that take part."""
    return rows.select(F.col(vec_id).cast("long").alias("vec_id"), whole_vector(F.col(embedding), scale).alias("vector")).where(
        "vec_id is not null and vector is not null").select("vec_id", F.size("vector").alias("size"), "vector", strongest(F.col("vector")).alias("axis"))


def search_blocks(queries: np.ndarray, own: np.ndarray, least: np.ndarray, rows: np.ndarray, keys: np.ndarray,
                  k: int, block: int = BLOCK) -> BestLists:
    """Best rows for each query among ``rows``, without its ``own`` key and those that score below ``least``."""
    exact = exact_type(queries, rows)
    queries, rows = queries.astype(exact), rows.astype(exact)
    # rows with one strongest component stand together, which keeps the maxima of a block low
    top = np.abs(rows).argmax(axis=1)
    order = np.lexsort((rows[np.arange(len(rows)), top], top))
    rows, keys = rows[order], keys[order]
    starts = np.arange(0, len(rows), block)
    high, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bound = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bound, axis=1, kind="stable")
    best, going = BestLists(len(queries), k, least), np.arange(len(queries))
    for step in range(len(starts)):
        going = going[bound[going, visits[going, step]] >= best.needed()[going]]
        if not len(going):
            break
        wanted = visits[going, step]
        for b in np.unique(wanted).tolist():
            asking, part = going[wanted == b], slice(b * block, (b + 1) * block)
            scores = (queries[asking] @ rows[part].T).astype(np.int64)
            scores[own[asking, None] == keys[part]] = NONE
            best.add(asking, scores, keys[part])
    return best


def top_scores(queries: DataFrame, rows: DataFrame, k: int, scale: int = 256, vec_id: str = "vec_id", embedding: str = "embedding",
               shard_rows: int = SHARD_ROWS, shard_queries: int = SHARD_QUERIES) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the highest inner products for each query, ties by key.

    Of a query key that has several vectors, the smallest vector asks.
    """
    folder = new_work_dir(rows.sparkSession, "block-search")
    dealt, shards = in_shards(vectors_of(rows, vec_id, embedding, scale), ["size"], "axis", shard_rows)
    dealt.write.parquet(f"{folder}/rows")
    stored = rows.sparkSession.read.parquet(f"{folder}/rows")
    asked = vectors_of(queries, vec_id, embedding, scale).groupBy("size", "vec_id").agg(F.min("vector").alias("vector")).withColumn(
        "axis", strongest(F.col("vector")))
    # about equally many queries in each part, which the rows of a shard meet in a task of their own
    parts = asked.groupBy("size").agg(F.ceil(F.count("*") / shard_queries).cast("int").alias("parts"))
    homes = stored.groupBy("size", "axis").agg(F.min("shard").alias("home"))
    # parts and shards have one row for each size of vectors: there can't be many without far more components
    asked = asked.join(F.broadcast(parts), "size").join(F.broadcast(shards), "size").join(homes, ["size", "axis"], "left").select(
        F.col("vec_id").alias("query_id"), "size", "vector", "shards", F.coalesce("home", F.lit(0)).alias("home"),
        F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part"))
    candidates = stored.join(F.broadcast(parts), "size").select(
        "vec_id", "size", "shard", "vector", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    key = ["size", "shard", "part"]

    def search(asking: pa.Table, there: pa.Table) -> pa.Table:
        names = asking.column("query_id").to_numpy()
        if not asking.num_rows or not there.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names=["query_id", "vec_id", "score"])
        keys, vectors = without_repeats(there.column("vec_id").to_numpy(), matrix(there))
        best = search_blocks(matrix(asking), names, asking.column("least").to_numpy(), vectors, keys, k)
        query, found, score = best.found()
        return pa.table([names[query], found, score], names=["query_id", "vec_id", "score"])

    def searched(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(*key).cogroup(candidates.groupBy(*key)).applyInArrow(search, FOUND)

    home = asked.select("query_id", "size", "part", "vector", F.col("home").alias("shard"), F.lit(NONE).alias("least"))
    searched(home).write.parquet(f"{folder}/home")
    first = rows.sparkSession.read.schema(FOUND).parquet(f"{folder}/home")
    least = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    others = asked.join(least, "query_id", "left").select(
        "query_id", "size", "part", "vector", "home", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
        F.coalesce("least", F.lit(NONE)).alias("least")).where("shard <> home").drop("home")
    return ranked(first.union(searched(others)), ["query_id"], k).select("query_id", "rank", "vec_id", "score")
