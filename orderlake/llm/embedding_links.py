"""Near-duplicate embeddings by cross-polytope hashing.

Every vector is rotated pseudo-randomly, by sign flips and fast Hadamard transforms, and hashed to the
nearest axis. Two such hashes name a bucket of a table. A vector also enters the buckets of its next
nearest axes (multiprobe), so a few tables find all close pairs. Pairs that meet are verified by their
cosine in double precision, and each is counted in the smallest bucket that both share.

Copies are compared once. Large buckets are cut into blocks, and blocks meet in pairs in tasks of their
own, so no bucket has to fit one task. Vectors that are null, empty or zero, that hold null or non-finite
components, or that have no label link with nothing. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import blocked, join_pairs, run_numbers, smallest_reachable, whole_runs
from orderlake.session import new_work_dir

LEAST_COSINE = 0.98
TABLES, PROBES, BLOCK = 4, 4, 4096


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, width // (2 * half), 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return rows / np.sqrt(width)


def bucket_codes(units: np.ndarray, tables: int = TABLES, probes: int = PROBES, seed: int = 98) -> np.ndarray:
    """Buckets of each unit vector: ``probes`` numbers for each of ``tables`` tables, the nearest first."""
    n, size = units.shape
    width = 1 << max(1, size - 1).bit_length()
    padded = np.zeros((n, width))
    padded[:, :size] = units
    random = np.random.default_rng(seed)
    codes, rows = np.empty((n, tables, probes), np.int64), np.arange(n)[:, None]
    for table in range(tables):
        axes, costs = [], []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * random.choice([-1.0, 1.0], width))
            near = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :min(probes, width)]
            value = turned[rows, near]
            axes.append(near * 2 + (value < 0))
            costs.append(np.abs(value[:, :1]) - np.abs(value))
        both = (costs[0][:, :, None] + costs[1][:, None]).reshape(n, -1)
        best = np.argsort(both, axis=1, kind="stable")[:, :probes]
        k = axes[0].shape[1]
        codes[:, table] = axes[0][rows, best // k] * (2 * width) + axes[1][rows, best % k]
    return codes


def prepared(vectors: DataFrame, vec_id: str, embedding: str, label: str, kind: str) -> DataFrame:
    """(vec_id, label, size, vector, content): components as bytes and their digest; null if they can't link."""
    def run(batches):
        for batch in batches:
            rows, digests, sizes = [], [], []
            for found in batch.column(2):
                vector = found.values.cast(pa.float64()) if found.is_valid and len(found.values) else None
                values = vector.to_numpy(zero_copy_only=False) if vector is not None and not vector.null_count else None
                good = values is not None and np.isfinite(values).all() and values.any()
                raw = (values + 0.0).astype(kind).tobytes() if good else None
                rows.append(raw)
                digests.append(hashlib.blake2b(raw, digest_size=16).hexdigest() if good else None)
                sizes.append(len(values) if good else 0)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(sizes, pa.int32()),
                                   pa.array(rows, pa.binary()), pa.array(digests, pa.string())],
                                  names=["vec_id", "label", "size", "vector", "content"])

    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), embedding)
    return rows.mapInArrow(run, "vec_id bigint, label bigint, size int, vector binary, content string")


def unit_vectors(batch: pa.RecordBatch, kind: str) -> np.ndarray:
    """Vectors of equal size, scaled to length one in double precision."""
    rows = np.frombuffer(b"".join(batch.column("vector").to_pylist()), kind).reshape(batch.num_rows, -1).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucketed(nodes: DataFrame, tables: int, probes: int, kind: str) -> DataFrame:
    """Each distinct vector once for each of its buckets, with the list of all of them."""
    def run(batches):
        for batch in batches:
            size = batch.column("size").to_numpy()
            for width in np.unique(size):
                part = batch.filter(pa.array(size == width))
                codes = bucket_codes(unit_vectors(part, kind), tables, probes)
                yield part.append_column("codes", pa.array(list(codes.reshape(len(codes), -1)), pa.list_(pa.int64())))

    found = nodes.mapInArrow(run, "node bigint, label bigint, size int, vector binary, copies bigint, codes array<bigint>")
    return found.select("*", F.posexplode("codes").alias("place", "code")).withColumn(
        "table", F.floor(F.col("place") / probes).cast("int")).drop("place")


def compare_run(batch: pa.RecordBatch, least_cosine: float, tables: int, probes: int, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector of one bucket that it counts, and the star of its group in the bucket."""
    n, table, code = batch.num_rows, batch.column("table")[0].as_py(), batch.column("code")[0].as_py()
    units = unit_vectors(batch, kind)
    codes = np.array(batch.column("codes").to_pylist(), np.int64).reshape(n, tables, probes)
    copies, own = batch.column("copies").to_numpy(), batch.column("own").to_numpy()
    across = batch.column("low")[0].as_py() != batch.column("high")[0].as_py()
    links, label = np.zeros(n, np.int64), np.arange(n)
    for at in range(0, n, 512):
        a, b = np.nonzero(units[at:at + 512] @ units[at:].T >= least_cosine)
        a, b = a + at, b + at
        real = (a < b) & ((own[a] != own[b]) if across else True)
        a, b = a[real], b[real]
        label = join_pairs(label, a, b)
        for part in range(0, len(a), 100_000):
            x, y = a[part:part + 100_000], b[part:part + 100_000]
            # the first table with a common bucket counts the pair, in the smallest: rows may come in any order
            same = (codes[x][:, :, :, None] == codes[y][:, :, None, :]).any(axis=3)
            first = same.any(axis=2).argmax(axis=1)
            smallest = np.where(same[:, table], codes[x, table], np.iinfo(np.int64).max).min(axis=1)
            here = (first == table) & (smallest == code)
            np.add.at(links, x[here], copies[y[here]])
            np.add.at(links, y[here], copies[x[here]])
    return links, label


def embedding_groups(vectors: DataFrame, least_cosine: float = LEAST_COSINE, tables: int = TABLES, probes: int = PROBES,
                     block: int = BLOCK, vec_id: str = "vec_id", embedding: str = "embedding",
                     label: str = "label") -> DataFrame:
    """One row per vector: number of direct links, smallest key within reach, and whether that is its own."""
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "embeddings")
    # components keep the width in which they are stored
    kind = "<f4" if vectors.schema[embedding].dataType.elementType.typeName() == "float" else "<f8"
    prepared(vectors, vec_id, embedding, label, kind).write.parquet(f"{folder}/vectors")
    kept = spark.read.parquet(f"{folder}/vectors")
    sound = kept.where("vector is not null and label is not null and vec_id is not null")
    nodes = sound.groupBy("label", "content").agg(
        F.min("vec_id").alias("node"), F.first("size").alias("size"), F.first("vector").alias("vector"),
        F.count("*").alias("copies"))
    key = ["label", "size", "table", "code", "low", "high"]
    rows = blocked(bucketed(nodes.select("node", "label", "size", "vector", "copies"), tables, probes, kind), key[:4], block)

    def compare(batches):
        for batch in whole_runs(batches, key):
            starts = np.flatnonzero(np.diff(run_numbers(batch, key), prepend=-1))
            sizes, out = np.diff(np.append(starts, batch.num_rows)), []
            node = batch.column("node").to_numpy()
            for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
                links, group = compare_run(batch.slice(start, size), least_cosine, tables, probes, kind)
                told = np.flatnonzero((links > 0) | (group != np.arange(size)))
                out.append((node[start + told], node[start + group[told]], links[told]))
            if out:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], names=["a", "b", "links"])

    rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(
        compare, "a bigint, b bigint, links bigint").write.parquet(f"{folder}/links")
    found = spark.read.schema("a bigint, b bigint, links bigint").parquet(f"{folder}/links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = nodes.select("label", "content", "node", "copies").join(counts, "node", "left").join(
        smallest_reachable(found), "node", "left").select(
        "label", "content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    return kept.join(groups, ["label", "content"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"))
