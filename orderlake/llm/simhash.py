"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint takes the majority of every bit over the hashes of a text's word shingles. Fingerprints that
differ in few bits must agree on whole slices of bits, so those that agree on any two slices meet in one
run of sorted rows. There a table of Hamming distances to reference fingerprints (pivots) discards pairs:
by the triangle inequality the distances of a linked pair to any pivot differ by no more than its own
distance. Runs are sorted by the first pivot's distance, which ends a sweep early; the largest difference
over the other pivots discards most of the rest, and the survivors are verified bit by bit.

Copies share a fingerprint and are compared once. Null texts are taken as empty and have fingerprint zero,
which links like any other. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import LINK_SCHEMA, blocked, join_pairs, run_numbers, smallest_reachable, whole_runs
from orderlake.llm.shingles import shingle_hashes
from orderlake.session import new_work_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
BLOCK = 16_384
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 16, np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """64 bits, each set if it is set in over half of the hashes."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255):  # counts of a block fit a byte
        block = hashes[at:at + 255].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.add.reduce(np.unpackbits(block, axis=1), axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, bits): the fingerprint of each whole text as a signed 64-bit number."""
    def run(batches):
        for batch in batches:
            bits = [majority_bits(shingle_hashes(t.as_py(), words)) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(bits, pa.int64())], names=["doc_id", "bits"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, bits bigint")


def close_links(nodes: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links that connect all distinct fingerprints (node, bits) which differ in ``max_bits`` bits or fewer.

    Of ``max_bits`` + 2 slices a linked pair shares two at least. A run gives each of its groups as a star,
    so large groups yield as many links as members instead of all pairs. Runs of over ``block`` fingerprints
    are cut into blocks, and every two of them meet in a run of their own.
    """
    cuts = np.linspace(0, 64, max_bits + 3).round().astype(int).tolist()
    slices = [sum(1 << b for b in range(a, e)) for a, e in zip(cuts[:-1], cuts[1:])]
    masks = [x | y for x, y in combinations(slices, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    first = int(PIVOTS[0].astype(np.int64))
    keyed = nodes.select(
        "node", "bits", F.bit_count(F.col("bits").bitwiseXOR(F.lit(first))).alias("away"),
        F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in signed])).alias("pair", "shared"))
    key = ["pair", "shared", "low", "high"]
    runs = blocked(keyed, key[:2], block).repartition(*key).sortWithinPartitions(*key, "away")

    def compare(batches):
        for batch in whole_runs(batches, key):
            yield linked(run_numbers(batch, key), batch.column("node").to_numpy(),
                         batch.column("bits").to_numpy(), max_bits)

    return runs.mapInArrow(compare, LINK_SCHEMA)


def linked(run: np.ndarray, node: np.ndarray, bits: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Stars of the fingerprints of sorted runs that are close to each other."""
    bits = bits.view(np.uint64)
    table = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
    label, left, step = np.arange(len(bits)), np.arange(len(bits)), 0
    while len(left):
        step += 1
        left = left[left + step < len(bits)]
        left = left[(run[left] == run[left + step]) & (table[left + step, 0] - table[left, 0] <= max_bits)]
        near = left[np.abs(table[left + step] - table[left]).max(axis=1, initial=0) <= max_bits]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= max_bits]
        if len(near):
            label = join_pairs(label, near, near + step)
    member = np.flatnonzero(label != np.arange(len(bits)))
    return pa.record_batch([pa.array(node[member]), pa.array(node[label[member]])], names=["a", "b"])


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, bits, component_id): the smallest key that a document reaches over close fingerprints."""
    spark = docs.sparkSession
    path = f"{new_work_dir(spark, 'simhash')}/fingerprints"
    fingerprints(docs, words, doc_id, text).write.parquet(path)
    found = spark.read.schema("doc_id bigint, bits bigint").parquet(path)
    nodes = found.groupBy("bits").agg(F.min("doc_id").alias("node"))
    groups = smallest_reachable(close_links(nodes.where("node is not null"), max_bits))
    named = nodes.join(groups, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id"))
    return found.join(named, "bits").select("doc_id", "bits", "component_id")


def hex_fingerprint(bits: str = "bits"):
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(bits)), 16, "0")


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                            doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that have the smallest key of their group, with all their columns.

    A row without a key stays only if its group has no row with one.
    """
    groups = near_duplicate_groups(docs, words, max_bits, doc_id, text)
    firsts = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(firsts, docs[doc_id].cast("long").eqNullSafe(F.col("_kept")), "left_semi")
