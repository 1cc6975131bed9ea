"""Hard negatives for contrastive training, found in cover trees.

An anchor's positives are the rows of its own label with the highest inner products. For each positive, its hard
negatives are the best rows of other labels whose score lies within a window below the positive's score.

Every shard of a label's rows forms a cover tree. One more component gives all rows of a shard the same norm, so
the inner product with an anchor falls as the distance grows. A node covers its rows within a radius, which bounds
their scores from both sides. A search opens the most promising nodes first, skips those whose scores all lie
outside its window or below its last place, and scores the rows of the leaves it reaches exactly.

Components become whole numbers first, so all scores are exact; ties go to the smaller key. Vectors of different
sizes don't meet. Rows without a key or a label, null or empty vectors and those with null, non-finite or too
large components take no part. Repeated rows count once. An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.vectors import NONE, BestLists, exact_type, in_shards, matrix, ranked, whole_vector, without_repeats
from orderlake.session import new_work_dir

TREE_ROWS, TREE_SEARCHES, CHILDREN, LEAF_ROWS = 2048, 4096, 12, 48
HIGHEST = np.iinfo(np.int64).max
FOUND = "anchor_id bigint, low bigint, high bigint, vec_id bigint, score bigint"


@dataclass
class CoverTree:
    """Nodes by number, the root first: a centre (a row), the radius that covers the node's rows, and what it holds.

    ``first`` to ``last`` are a node's children, or its rows if ``leaf``.
    """

    centre: np.ndarray
    radius: np.ndarray
    first: np.ndarray
    last: np.ndarray
    leaf: np.ndarray
    rows: np.ndarray


def lifted(rows: np.ndarray) -> np.ndarray:
    """Rows in double precision with one more component that gives all of them the norm of the longest."""
    norms = np.einsum("ij,ij->i", rows, rows)
    return np.column_stack([rows, np.sqrt(norms.max() - norms)])


def build_tree(rows: np.ndarray, children: int = CHILDREN, leaf_rows: int = LEAF_ROWS) -> CoverTree:
    """Cover tree of lifted rows.

    The children of a node are chosen farthest first: each centre lies farther from all before it than any row
    lies from its own centre. They end when half the node's radius covers all rows, or at ``children``.
    """
    order, nodes, at = np.arange(len(rows)), [[0, 0.0, 0, len(rows), True]], 0
    while at < len(nodes):
        centre, _, start, stop, _ = nodes[at]
        part = order[start:stop]
        near = np.linalg.norm(rows[part] - rows[centre], axis=1)
        nodes[at][1] = radius = float(near.max())
        if stop - start > leaf_rows and radius > 0:
            owner, centres = np.zeros(len(part), np.int64), [centre]
            while len(centres) < children and near.max() > radius / 2:
                centres.append(int(part[near.argmax()]))
                away = np.linalg.norm(rows[part] - rows[centres[-1]], axis=1)
                owner[away < near] = len(centres) - 1
                near = np.minimum(near, away)
            order[start:stop] = part[np.argsort(owner, kind="stable")]
            ends = start + np.cumsum(np.bincount(owner, minlength=len(centres)))
            begins = np.append(start, ends[:-1])
            nodes[at][2:] = len(nodes), len(nodes) + len(centres), False
            nodes += [[c, 0.0, int(a), int(e), True] for c, a, e in zip(centres, begins, ends, strict=True)]
        at += 1
    columns = [np.array(c) for c in zip(*nodes, strict=True)]
    return CoverTree(*columns, order)


def search_tree(anchors: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray, rows: np.ndarray, keys: np.ndarray,
                k: int) -> BestLists:
    """Best ``k`` rows for each anchor that score from ``low`` to ``high``, without the anchor's ``own`` key."""
    exact, wide = exact_type(anchors, rows), lifted(rows.astype(float))
    tree, best = build_tree(wide), BestLists(len(anchors), k, low)
    # |a - x|^2 = |a|^2 + |x|^2 - 2 ax, where |x| is the same for all lifted rows
    fixed = np.einsum("ij,ij->i", anchors.astype(float), anchors.astype(float))[:, None] + float(wide[0] @ wide[0])
    away = np.sqrt(np.maximum(fixed - 2 * (anchors.astype(float) @ rows[tree.centre].astype(float).T), 0))
    slack = 1 + 1e-9 * fixed
    most = (fixed - np.maximum(away - tree.radius, 0) ** 2) / 2 + slack
    least = (fixed - (away + tree.radius) ** 2) / 2 - slack
    anchors, rows = anchors.astype(exact), rows.astype(exact)

    search, node, width = np.arange(len(anchors)), np.zeros(len(anchors), np.int64), 1
    while len(search):
        hopeful = (most[search, node] >= best.needed()[search]) & (least[search, node] <= high[search])
        search, node = search[hopeful], node[hopeful]
        order = np.lexsort((-most[search, node], search))
        search, node = search[order], node[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        # each search opens its most promising nodes, more of them in every step
        now, width = place < width, width * 2
        asking, opened = search[now], node[now]
        search, node = search[~now], node[~now]
        leaf = tree.leaf[opened]
        for n in np.unique(opened[leaf]).tolist():
            who, part = asking[leaf & (opened == n)], tree.rows[tree.first[n]:tree.last[n]]
            scores = (anchors[who] @ rows[part].T).astype(np.int64)
            scores[(own[who, None] == keys[part]) | (scores > high[who, None]) | (scores < low[who, None])] = NONE
            best.add(who, scores, keys[part])
        asking, opened = asking[~leaf], opened[~leaf]
        count = tree.last[opened] - tree.first[opened]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        search = np.append(search, np.repeat(asking, count))
        node = np.append(node, np.repeat(tree.first[opened], count) + within)
    return best


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 3, low_percent: int = 50,
                   high_percent: int = 95, scale: int = 256, vec_id: str = "vec_id", embedding: str = "embedding",
                   label: str = "label", tree_rows: int = TREE_ROWS, tree_searches: int = TREE_SEARCHES) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor and positive.

    A negative scores ``low_percent`` to ``high_percent`` of its positive; those of a positive are ranked from 1.
    Of an anchor key that has several labels or vectors, the smallest one asks.
    """
    spark, folder = rows.sparkSession, new_work_dir(rows.sparkSession, "hard-negatives")

    def usable(table: DataFrame) -> DataFrame:
        return table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"),
                            whole_vector(F.col(embedding), scale).alias("vector")).where(
            "vec_id is not null and label is not null and vector is not null").withColumn("size", F.size("vector"))

    dealt, trees = in_shards(usable(rows).withColumn("order", F.lit(0)), ["size", "label"], "order", tree_rows)
    dealt.drop("order").write.parquet(f"{folder}/rows")
    stored = spark.read.parquet(f"{folder}/rows")
    asking = usable(anchors).groupBy("vec_id").agg(F.min(F.struct("size", "label", "vector")).alias("a")).select(
        F.col("vec_id").alias("anchor_id"), "a.*")
    parts = asking.groupBy("size").agg(F.ceil(F.count("*") / tree_searches).cast("int").alias("parts"))
    asking = asking.join(F.broadcast(parts), "size").withColumn("part", F.pmod(F.xxhash64("anchor_id"), F.col("parts")).cast("int"))
    # one row for each size of vectors: there can't be many without far more components
    candidates = stored.join(F.broadcast(parts), "size").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    key = ["size", "label", "shard", "part"]

    def searched(searches: DataFrame, k: int) -> DataFrame:
        """The best ``k`` rows of every tree for each window of the anchors that are sent to it."""
        def search(asked: pa.Table, there: pa.Table) -> pa.Table:
            if not asked.num_rows or not there.num_rows:
                return pa.table([pa.array([], pa.int64())] * 5, names=["anchor_id", "low", "high", "vec_id", "score"])
            windows = asked.column("windows").combine_chunks()
            row = np.repeat(np.arange(asked.num_rows), windows.value_lengths().to_numpy())
            low, high = (windows.flatten().field(f).to_numpy() for f in ("low", "high"))
            names, (keys, vectors) = asked.column("anchor_id").to_numpy()[row], without_repeats(
                there.column("vec_id").to_numpy(), matrix(there))
            which, found, score = search_tree(matrix(asked)[row], names, low, high, vectors, keys, k).found()
            return pa.table([names[which], low[which], high[which], found, score],
                            names=["anchor_id", "low", "high", "vec_id", "score"])

        sent = searches.select("anchor_id", "size", "label", "part", "vector", "windows",
                               F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"))
        return sent.groupBy(*key).cogroup(candidates.groupBy(*key)).applyInArrow(search, FOUND)

    anywhere = F.array(F.struct(F.lit(NONE).alias("low"), F.lit(HIGHEST).alias("high")))
    ranked(searched(asking.join(trees, ["size", "label"]).withColumn("windows", anywhere), positives), ["anchor_id"], positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(f"{folder}/positives")
    lowest, highest = f"positive_score * {low_percent}", f"positive_score * {high_percent}"
    chosen = spark.read.parquet(f"{folder}/positives").withColumn("window", F.struct(  # rounded up and down in whole numbers
        F.expr(f"({lowest} + pmod(-({lowest}), 100)) div 100").alias("low"),
        F.expr(f"({highest} - pmod({highest}, 100)) div 100").alias("high")))
    windows = chosen.where("window.low <= window.high").groupBy("anchor_id").agg(F.collect_set("window").alias("windows"))
    others = trees.withColumnRenamed("label", "other")
    searches = asking.join(windows, "anchor_id").join(others, "size").where("label <> other").drop("label").withColumnRenamed("other", "label")
    found = ranked(searched(searches, negatives), ["anchor_id", "low", "high"], negatives)
    return chosen.select("*", "window.*").join(found, ["anchor_id", "low", "high"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
