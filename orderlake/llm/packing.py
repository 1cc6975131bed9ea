"""Packing of tokenized documents into as few fixed-size training sequences as possible.

Only the histogram of piece lengths decides how sequences are filled, and it has at most as many entries
as a sequence has tokens. A configuration (a multiset of lengths that fits one sequence) is a column of a
covering linear program. Multiplicative weights solve it from the best-fit packing on: a knapsack dynamic
program finds the best configurations at the current prices of the lengths, and weights of configurations
and prices are adjusted until both agree. The fractional solution is rounded to whole sequences, and best
fit places the few pieces that remain. Spark then deals every piece its place by its rank among the pieces
of its length.

Null texts are taken as empty. Every document, also an empty one, gets at least its end token. An empty
table gives an empty result.
"""

from __future__ import annotations

import uuid
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.encoding import byte_level_store, token_ids
from orderlake.llm.token_files import split_rows
from orderlake.session import new_work_dir

CAPACITY = 2048
#: Lengths in one sequence, each with its number of pieces.
Configuration = tuple[tuple[int, int], ...]
PIECE_SCHEMA = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
                "task string, task_rank bigint")


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode documents, end each with ``end_id`` and cut those longer than ``capacity``.

    All pieces of a long document are full but the first. ``task_rank`` numbers the pieces of one length
    that one task made; it becomes a global rank by adding the counts of other tasks.
    """
    def cut(batches):
        store, task, seen = byte_level_store(tokenizer_path), uuid.uuid4().hex, np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in split_rows(batch):
                ids, ends = token_ids(store, part.column(1))
                counts = np.diff(ends) + 1
                stream = np.insert(ids, ends[1:], end_id)
                pieces = -(-counts // capacity)
                row = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = counts - (pieces - 1) * capacity
                start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
                length = np.where(piece == 0, first[row], capacity)
                at = (ends[:-1] + np.arange(len(counts)))[row] + start
                raw = memoryview(stream.astype("<u4").tobytes())
                crc = [zlib.crc32(raw[a * 4:b * 4]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
                yield pa.record_batch([
                    part.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                    pa.array(length), pa.array(crc, pa.int64()), pa.array([task] * len(row), pa.string()),
                    pa.array(running_rank(length, seen))], names=[c.split()[0] for c in PIECE_SCHEMA.split(", ")])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(cut, PIECE_SCHEMA)


def running_rank(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Rank of every value among equal ones so far; ``seen`` carries the counts on."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(values) else np.empty(0, np.int64)
    sizes = np.diff(np.append(starts, len(values)))
    rank = np.empty(len(values), np.int64)
    rank[order] = np.arange(len(values)) - np.repeat(starts, sizes) + seen[ordered]
    seen[ordered[starts]] += sizes
    return rank


def knapsack(weights: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best total weight of lengths that fit each capacity, and the last length taken (0: none)."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    if not len(lengths):
        return best, last
    for room in range(int(lengths[0]), capacity + 1):
        fits = np.searchsorted(lengths, room, "right")
        value = best[room - lengths[:fits]] + weights[:fits]
        k = int(value.argmax())
        best[room], last[room] = value[k], lengths[k]
    return best, last


def filled(length: int, last: np.ndarray, capacity: int) -> Configuration:
    """The best configuration with a piece of ``length``, by a knapsack's last lengths."""
    config, room = {length: 1}, capacity - length
    while last[room]:
        config[int(last[room])] = config.get(int(last[room]), 0) + 1
        room -= int(last[room])
    return tuple(sorted(config.items()))


@dataclass
class Plan:
    """Places of pieces by length and rank: runs of equal configurations.

    Row i serves the ``slots[i]`` pieces of length ``length[i]`` from rank ``rank[i]`` on. ``copies[i]`` of
    them lie in each sequence, from ``offset[i]`` on; ``sequence[i]`` is the first sequence.
    """

    length: np.ndarray
    rank: np.ndarray
    copies: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces with the given lengths and ranks."""
        wide = np.int64(1) << 48
        row = np.searchsorted(self.length * wide + self.rank, length * wide + rank, "right") - 1
        within = rank - self.rank[row]
        return (self.sequence[row] + within // self.copies[row],
                self.offset[row] + within % self.copies[row] * length)


def covering_shares(need: np.ndarray, shares: dict[Configuration, float], capacity: int,
                    phases: int = 60, patience: int = 15, step: float = 0.7, most: float = 0.5) -> dict[Configuration, float]:
    """Fractional numbers of configurations that hold ``need`` pieces of each length in few sequences.

    Starts from a solution, ``shares``. Every phase prices the lengths, adds the configurations that a
    knapsack finds worth a sequence at those prices, and runs rounds of multiplicative weights: a
    configuration grows with what its pieces are worth beyond one sequence, and a length's price grows
    while too few of its pieces are placed. No solution needs less than all pieces are worth over the best
    sequence's worth, so phases end once that is within one sequence of the solution, or after ``patience``
    phases without a better one.
    """
    lengths = np.flatnonzero(need)
    place, asked = np.cumsum(need > 0) - 1, need[lengths].astype(float)
    found, total, least = dict(shares), sum(shares.values()), 0.0
    price = steady = lengths / capacity
    better = 0
    for phase in range(phases):
        for worth in (0.8 * steady + 0.2 * price, price):  # prices near the best known ones change less
            best, last = knapsack(worth, lengths, capacity)
            bound = worth @ asked / best[capacity]
            if bound > least:
                least, steady = bound, worth / best[capacity]
            for i in np.flatnonzero(worth + best[capacity - lengths] > 0.98 * best[capacity]).tolist():
                config = filled(int(lengths[i]), last, capacity)
                if config not in shares:
                    shares[config] = 0.1 * min(int(need[k]) / n for k, n in config)
        if total - least <= 1 or phase - better > patience:
            break
        configs, share = list(shares), np.fromiter(shares.values(), float, len(shares))
        sizes = np.array([len(c) for c in configs])
        starts, column = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(configs)), sizes)
        length, copies = np.array([part for c in configs for part in c]).T
        row = place[length]
        part = copies / asked[row]
        placed = np.bincount(row, part * share[column], len(lengths))
        share_sum, price_sum, rounds = np.zeros(len(share)), np.zeros(len(lengths)), int(min(400, 30 * 1.1 ** phase))
        for _ in range(rounds):
            gain = np.add.reduceat(copies * price[row], starts) - 1
            share = share * np.exp(np.clip(step * gain, -most, most))
            before, placed = placed, np.bincount(row, part * share[column], len(lengths))
            price = price * np.exp(np.clip(step * (1 - 2 * placed + before), -most, most))
            share_sum += share
            price_sum += price
        share, price = share_sum / rounds, price_sum / rounds
        missing = np.maximum(0, 1 - np.bincount(row, part * share[column], len(lengths))) * asked
        now = float(share.sum() + (missing / (capacity // lengths)).sum())
        if now < total:
            better = phase if now < total - 0.5 else better
            total, found = now, dict(zip(configs, share.tolist()))
        kept = share > 1e-5 * np.minimum.reduceat(1 / part, starts)
        shares = {c: x for c, x, keep in zip(configs, share.tolist(), kept) if keep}
    return found


def rounded(shares: dict[Configuration, float], need: np.ndarray) -> list[tuple[Configuration, int]]:
    """Take whole sequences out of ``need``: all shares rounded down, then one more of those cut by half or more."""
    used = []
    ordered = sorted(shares.items(), key=lambda item: -item[1])
    for config, times in [(c, int(x)) for c, x in ordered] + [(c, round(x % 1)) for c, x in ordered]:
        times = min(times, *(int(need[k]) // n for k, n in config))
        if times > 0:
            used.append((config, times))
            for k, n in config:
                need[k] -= n * times
    return used


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Fill sequences for a histogram {length: number of pieces}."""
    need = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        need[length] = n
    simple, shares = best_fit(need, capacity), Counter()
    for config, times in simple:
        shares[config] += times
    planned = rounded(covering_shares(need, dict(shares), capacity), need) if simple else []
    planned += best_fit(need, capacity)
    return as_plan(min(planned, simple, key=lambda used: sum(times for _, times in used)))


def best_fit(need: np.ndarray, capacity: int) -> list[tuple[Configuration, int]]:
    """Place pieces, longest first, where the least room is left over; equal sequences are filled together."""
    rooms: list[list[tuple[Configuration, int]]] = [[] for _ in range(capacity + 1)]
    open_rooms = np.zeros(capacity + 1, bool)
    for length in np.flatnonzero(need)[::-1].tolist():
        left = int(need[length])
        while left:
            room = length + int(open_rooms[length:].argmax())
            if open_rooms[room]:
                (config, times), copies = rooms[room].pop(), 1
            else:
                room, copies = capacity, min(left, capacity // length)
                config, times = (), left // copies
            taken = min(times, left)
            if taken < times:
                rooms[room].append((config, times - taken))
            open_rooms[room] = bool(rooms[room]) and room > 0
            rest = room - copies * length
            held = dict(config)
            held[length] = held.get(length, 0) + copies
            rooms[rest].append((tuple(sorted(held.items())), taken))
            open_rooms[rest] = rest > 0
            left -= taken * copies
    return [group for groups in rooms for group in groups]


def as_plan(used: list[tuple[Configuration, int]]) -> Plan:
    rows, ranks, sequence = [], {}, 0
    for config, times in used:
        offset = 0
        for length, copies in config:
            rank = ranks.get(length, 0)
            rows.append((length, rank, copies, sequence, offset))
            ranks[length] = rank + copies * times
            offset += copies * length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return Plan(*table.T.copy(), sequence)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every piece of every document a sequence and a gapless place in it."""
    spark = docs.sparkSession
    path = f"{new_work_dir(spark, 'packing')}/pieces"
    tokenized_pieces(docs, tokenizer_path, end_id, capacity, doc_id, text).write.parquet(path)
    pieces = spark.read.parquet(path)
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    # at most one row per possible length reaches the driver
    plan = plan_sequences({r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()},
                          capacity)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("others"))
    ranked = pieces.join(offsets, ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("task_rank") + F.col("others")).alias("rank"))

    def place(batches):
        for batch in batches:
            sequence, offset = plan.place(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            yield pa.record_batch([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                  names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                    "sequence_id bigint, offset bigint")
