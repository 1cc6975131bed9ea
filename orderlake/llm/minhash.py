"""MinHash fingerprints of whole texts, and what they tell about the likeness of texts.

Every word shingle is hashed once; a family of universal hash functions then permutes the hashes in
vectorised blocks, and a fingerprint keeps the smallest value of each permutation. The share of equal
values in two fingerprints estimates the Jaccard similarity of the shingle sets.

Near-duplicates are found by bands of smallest values: documents that agree on a whole band meet in Spark,
and their exact Jaccard similarity decides. Texts with one fingerprint are compared once.

Null texts are taken as empty; all texts without words share one fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import LINK_SCHEMA, blocked, join_pairs, run_numbers, smallest_reachable, whole_runs
from orderlake.llm.key_bits import marked
from orderlake.llm.shingles import shingle_hashes
from orderlake.session import new_work_dir

SHINGLE_WORDS = 5
PERMUTATIONS = 128
#: A pair with similarity 0.8 misses all bands twice in 1,000 times.
BANDS, BAND_VALUES = 16, 5
#: Fingerprints of a pair may tell so much less than its similarity, over three standard errors.
ALLOWANCE = 0.12
#: Texts that one task compares with each other, or with as many others.
BLOCK = 512


class MinHash:
    """Fingerprints of one width; 16 bits of every smallest value are kept."""

    def __init__(self, permutations: int = PERMUTATIONS, words: int = SHINGLE_WORDS, seed: int = 10):
        random = np.random.default_rng(seed)
        self.words = words
        self.factor = random.integers(0, 1 << 63, permutations, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
        self.shift = random.integers(0, 1 << 64, permutations, np.uint64)[:, None]

    def smallest(self, hashes: np.ndarray) -> np.ndarray:
        """Smallest value of every permutation over the hashes."""
        low = np.full(len(self.factor), 0xFFFFFFFFFFFFFFFF, np.uint64)
        for at in range(0, len(hashes), 512):
            values = hashes[at:at + 512] * self.factor
            values += self.shift
            np.minimum(low, values.min(axis=1), out=low)
        return low

    def hashes(self, text: str | None) -> np.ndarray:
        return shingle_hashes(text, self.words)

    def pair(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Smallest values for two texts; what their beginnings share is permuted once."""
        n = min(len(first), len(second))
        other = first[:n] != second[:n]
        shared = int(other.argmax()) if other.any() else n
        common = self.smallest(first[:shared])
        return np.minimum(common, self.smallest(first[shared:])), np.minimum(common, self.smallest(second[shared:]))


def fingerprint(low: np.ndarray) -> bytes:
    """The kept bits of the smallest values."""
    return (low >> np.uint64(8)).astype("<u2").tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Share of equal values of two fingerprints."""
    return float((np.frombuffer(a, "<u2") == np.frombuffer(b, "<u2")).mean())


def comparison_fields(others: list[str]) -> list[str]:
    """Columns that a comparison with ``others`` adds, with their types."""
    fields = ["fingerprint string"]
    for other in others:
        fields += [f"`{other}_fingerprint` string", f"`near_{other}` double"]
    return fields


def compare_batches(batches: Iterable[pa.RecordBatch], keep: list[str], text: str, others: list[str], words: int = SHINGLE_WORDS,
                    permutations: int = PERMUTATIONS) -> Iterator[pa.RecordBatch]:
    """``compare_texts`` within a task; texts aren't null."""
    names = [*keep, "fingerprint", *(n.format(o) for o in others for n in ("{}_fingerprint", "near_{}"))]
    family = MinHash(permutations, words)
    # texts often come again in the next row
    seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        columns = []
        for own, *compared in zip(*(batch.column(c).to_pylist() for c in (text, *others)), strict=True):
            hashes, low = seen.get(own) or (family.hashes(own), None)
            now, out = {}, []
            for other in compared:
                theirs, other_low = seen.get(other) or (family.hashes(other), None)
                if other_low is None and low is None:
                    low, other_low = family.pair(hashes, theirs)
                elif other_low is None:
                    other_low = family.smallest(theirs)
                now[other] = theirs, other_low
                out.append(fingerprint(other_low))
            low = family.smallest(hashes) if low is None else low
            seen = now | {own: (hashes, low)}
            mine = fingerprint(low)
            columns.append([mine.hex(), *(v for o in out for v in (o.hex(), likeness(mine, o)))])
        found = [pa.array(c, pa.string() if isinstance(c[0], str) else pa.float64()) for c in zip(*columns, strict=True)]
        if found:
            yield pa.record_batch([*(batch.column(c) for c in keep), *found], names=names)


def compare_texts(rows: DataFrame, keep: list[str], text: str, others: list[str], words: int = SHINGLE_WORDS,
                  permutations: int = PERMUTATIONS) -> DataFrame:
    """Fingerprints of ``text`` and of ``others``, texts to compare it with in the same row.

    Returns the columns ``keep``, ``fingerprint``, and ``<other>_fingerprint`` and ``near_<other>`` (the
    likeness to ``text``, 0 to 1) for each other text.
    """
    source = rows.select(*keep, *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (text, *others)])
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.select(*keep).schema] + comparison_fields(others)
    return source.mapInArrow(lambda batches: compare_batches(batches, keep, text, others, words, permutations), ", ".join(fields))


def band_hashes(fingerprint: str, bands: int, band_values: int) -> Column:
    """One number for each band of a binary fingerprint; equal bands in the same place have equal numbers."""
    size = 2 * band_values
    return F.array(*[F.xxhash64(F.lit(b), F.substring(fingerprint, b * size + 1, size)) for b in range(bands)])


def alike(prints: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of fingerprints that share at least ``least`` of their values."""
    found = [np.empty((2, 0), np.int64)]
    for at in range(0, len(prints), 64):
        same = (prints[at:at + 64, None] == prints[None, at:]).mean(axis=2) >= least
        a, b = np.nonzero(same)
        found.append(np.stack([a, b])[:, a < b] + at)
    a, b = np.hstack(found)
    return a, b


def similar_sets(sets: list[np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of sets whose Jaccard similarity is at least ``least``."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, member, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1  # what only one set has is shared with none
    kept = times[member] > 1
    owner, member = owner[kept], number[member[kept]]
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(member[-1]) + 1 if len(member) else 0, 4096):
        a, b = np.searchsorted(member, [at, at + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], member[a:b] - at] = 1
        shared += has @ has.T
    either = sizes[:, None] + sizes - shared
    a, b = np.nonzero(np.where(either > 0, shared / np.maximum(either, 1), 1) >= least)
    return a[a < b], b[a < b]


def near_duplicate_groups(docs: DataFrame, prints: DataFrame, least: float = 0.8, words: int = SHINGLE_WORDS, bands: int = BANDS,
                          band_values: int = BAND_VALUES, block: int = BLOCK, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(content, component_id): groups of documents that reach each other over texts at least ``least`` alike.

    ``prints`` holds the ``doc_id`` and binary ``fingerprint`` of all documents. ``content`` is the ``content_hash``
    of a fingerprint; ``component_id`` is the smallest key of the group. Contents of single documents are left out.

    Fingerprints that agree on a band are compared in whole. Those that may belong together, with some allowance,
    form candidate groups, and only their texts are read: their exact Jaccard similarity decides. Large bands and
    groups are cut into blocks that meet in tasks of their own. Each task names a group of links as a star.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "minhash")
    told = prints.where(F.col("doc_id").isNotNull())
    told.select(content_hash("fingerprint").alias("content"), "doc_id", band_hashes("fingerprint", bands, band_values).alias("bands")).groupBy(
        "content").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("bands").alias("bands")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    keyed = nodes.select("node", F.explode("bands").alias("band"))
    keyed.join(keyed.groupBy("band").count().where("count > 1").select("band"), "band").write.parquet(f"{folder}/bands")
    shared = spark.read.schema("band bigint, node bigint").parquet(f"{folder}/bands")
    known = marked(told.select("doc_id", "fingerprint"), F.col("doc_id"), shared, F.col("node")).where("maybe")
    key = ["band", "low", "high"]

    def stars(batches, key, pairs):
        """Links of each run of rows as stars around the first row of each group."""
        for batch in whole_runs(batches, key):
            starts = np.flatnonzero(np.diff(run_numbers(batch, key), prepend=-1))
            node, out = batch.column("node").to_numpy(), [np.empty((2, 0), np.int64)]
            for start, size in zip(starts.tolist(), np.diff(np.append(starts, batch.num_rows)).tolist(), strict=True):
                if size > 1:
                    label = join_pairs(np.arange(size), *pairs(batch.slice(start, size)))
                    member = np.flatnonzero(label != np.arange(size))
                    out.append(np.stack([node[start + member], node[start + label[member]]]))
            a, b = np.hstack(out)
            yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    def by_fingerprint(batches):
        read = lambda run: np.frombuffer(b"".join(run.column("fingerprint").to_pylist()), "<u2").reshape(run.num_rows, -1)
        return stars(batches, key, lambda run: alike(read(run), least - ALLOWANCE))

    met = blocked(shared.join(known.select(F.col("doc_id").alias("node"), "fingerprint").dropDuplicates(["node"]), "node"), ["band"], block)
    met.repartition(*key).sortWithinPartitions(*key).mapInArrow(by_fingerprint, LINK_SCHEMA).write.parquet(f"{folder}/candidates")
    reach = smallest_reachable(spark.read.schema(LINK_SCHEMA).parquet(f"{folder}/candidates"))
    groups = reach.unionByName(reach.select(F.col("component").alias("node"), "component").distinct())

    group_key = ["component", "low", "high"]

    def by_text(batches):
        family = MinHash(1, words)
        sets = lambda run: [np.unique(family.hashes(t.as_py())) for t in run.column("text")]
        return stars(batches, group_key, lambda run: similar_sets(sets(run), least))

    texts = marked(docs.select(F.col(doc_id).cast("long").alias("node"), F.col(text).cast("string").alias("text")), F.col("node"), groups, F.col("node"))
    asked = blocked(groups, ["component"], block).groupBy("node").agg(F.collect_list(F.struct(*group_key)).alias("meets"))
    meeting = texts.where("maybe").drop("maybe").join(asked, "node").select("node", "text", F.inline("meets"))
    meeting.repartition(*group_key).sortWithinPartitions(*group_key).mapInArrow(by_text, LINK_SCHEMA).write.parquet(f"{folder}/links")
    final = smallest_reachable(spark.read.schema(LINK_SCHEMA).parquet(f"{folder}/links"))
    linked = final.select("component").distinct().withColumnRenamed("component", "root")
    return nodes.select("content", "node", "copies").join(final, "node", "left").join(linked, F.col("node") == F.col("root"), "left").where(
        "copies > 1 or component is not null or root is not null").select("content", F.coalesce("component", "node").alias("component_id"))


def content_hash(fingerprint: str) -> Column:
    """Number of a fingerprint; texts with equal shingles have equal ones."""
    return F.xxhash64(fingerprint)


def with_groups(prints: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``prints`` with ``component_id``, their own key if they have no near-duplicate.

    Only rows that may be in a group are shuffled.
    """
    rows = marked(prints, content_hash("fingerprint"), groups, F.col("content"))
    found = rows.where("maybe").join(groups, content_hash("fingerprint") == F.col("content"), "left").drop("content")
    alone = rows.where("not maybe").withColumn("component_id", F.lit(None).cast("long"))
    return found.unionByName(alone).withColumn("component_id", F.coalesce("component_id", "doc_id")).drop("maybe")
