"""The prefix trie of conversations: what they share from their first turn on.

Conversations are dealt to shards by key range. A shard indexes every (position, turn) as a vertical bitmap, the
set of its conversations that have this turn there. Starting with all conversations, the bitmap of a node is
intersected with those of the next position; what is left are its children, and conversations without a next turn
end at the node. Nodes of all shards are merged by a digest of their path.

Sums over subtrees are taken in the shards too: each node counts in the shard of its smallest member, whose
conversation also passes through all nodes above. So neither a popular beginning nor a long conversation multiplies
rows. The list of the conversations that end at a node is digested as a stream, shard by shard.

Turns are equal if role and text are (null is taken as empty); rows of one conversation with equal ``turn`` are
ordered by a digest of both, and a null ``turn`` comes first. Repeated rows are turns of their own. Rows without a
conversation key are left out. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import new_work_dir

#: Conversation keys of a shard: a range of so many numbers.
SHARD_KEYS = 64
NODES = ("shard bigint, place bigint, parent bigint, path binary, depth bigint, n_chars bigint, members bigint, "
         "smallest bigint, inner boolean, ends string")
SUMS = ("path binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
        "n_leaves bigint, saved_tokens bigint")


def shard_nodes(convs: list[int], turns: list[list[tuple[bytes, int]]]) -> list[tuple]:
    """Trie of a shard's conversations (keys ascending), depth first: the columns of ``NODES`` without the shard."""
    postings: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for i, said in enumerate(turns):
        for turn in enumerate(t for t, _ in said):
            postings[turn] = postings.get(turn, 0) | 1 << i
        ending[len(said)] = ending.get(len(said), 0) | 1 << i
    nodes, open_nodes = [], [(None, b"", 0, 0, (1 << len(convs)) - 1)]
    while open_nodes:
        parent, path, depth, n_chars, members = open_nodes.pop()
        place, ended = len(nodes), members & ending.get(depth, 0)
        rest = members & ~ended
        nodes.append((place, parent, path, depth, n_chars, members.bit_count(), convs[lowest(members)], rest > 0,
                      ",".join(str(convs[i]) for i in positions(ended)) if ended else None))
        while rest:
            turn, size = turns[lowest(rest)][depth]
            child = members & postings[depth, turn]
            open_nodes.append((place, hashlib.blake2b(path + turn, digest_size=16).digest(), depth + 1, size, child))
            rest &= ~child
    return nodes


def lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def positions(bits: int):
    while bits:
        yield lowest(bits)
        bits &= bits - 1


def local_nodes(table: pa.Table) -> pa.Table:
    """Nodes of one shard from its turns; a row without a digest only names a conversation."""
    names, shard = [c.split()[0] for c in NODES.split(", ")], table.column("shard")[0].as_py()
    table = table.sort_by([(c, "ascending") for c in ("conv_id", "numbered", "turn", "digest")])
    convs: dict[int, list] = {}
    for conv, digest, size in zip(*(table.column(c).to_pylist() for c in ("conv_id", "digest", "n_chars")), strict=True):
        said = convs.setdefault(conv, [])
        if digest is not None:
            said.append((digest, size))
    columns = list(zip(*shard_nodes(list(convs), list(convs.values())), strict=True))
    kinds = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4, pa.bool_(), pa.string()]
    return pa.table([pa.array([shard] * len(columns[0]), pa.int64()),
                     *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=names)


def local_sums(table: pa.Table) -> pa.Table:
    """What one shard adds to the sums of its nodes."""
    table = table.sort_by("place")
    own, leaf, parent, conv, n, size = (table.column(c).to_pylist() for c in (
        "own", "leaf", "parent", "conv_id", "n_convs", "n_chars"))
    children, leaves = [0] * len(own), [int(o and end) for o, end in zip(own, leaf, strict=True)]
    saved = [(members - 1) * chars if o else 0 for o, members, chars in zip(own, n, size, strict=True)]
    for i in range(len(own) - 1, 0, -1):  # parents stand before their children
        up = parent[i]
        children[up] += own[i]
        leaves[up] += leaves[i]
        saved[up] += saved[i]
    above = [None if up is None else conv[up] for up in parent]
    return pa.table([table.column("path"), table.column("conv_id"), table.column("depth"), pa.array(above, pa.int64()),
                     table.column("n_convs"), *(pa.array(c, pa.int64()) for c in (children, leaves, saved))],
                    names=[c.split()[0] for c in SUMS.split(", ")])


def end_digests(nodes: DataFrame) -> DataFrame:
    """(path, ends_sha256): SHA-256 of the ascending, comma-joined keys that end at a node, read as a stream."""
    def run(batches):
        path, state = None, None
        for batch in batches:
            done = []
            for next_path, ends in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if next_path != path or state is None:
                    if state is not None:
                        done.append((path, state.hexdigest()))
                    path, state = next_path, hashlib.sha256(ends.encode())
                else:
                    state.update(b"," + ends.encode())
            if done:
                yield told(done)
        if state is not None:
            yield told([(path, state.hexdigest())])

    def told(rows):
        paths, digests = zip(*rows, strict=True)
        return pa.record_batch([pa.array(paths, pa.binary()), pa.array(digests, pa.string())], names=["path", "ends_sha256"])

    return nodes.where("ends is not null").select("path", "shard", "ends").repartition("path").sortWithinPartitions(
        "path", "shard").mapInArrow(run, "path binary, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text", shard_keys: int = SHARD_KEYS) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``conv_id`` is the smallest conversation that begins so and names the node together with ``depth``, the number of
    turns; ``parent_conv_id`` names its parent. ``n_convs`` conversations begin so, ``n_children`` turns follow,
    ``n_leaves`` nodes of the subtree have no children, and ``saved_tokens`` characters of the subtree needn't be
    stored or computed again. ``ends_sha256`` digests the keys of the conversations that end here.
    ``conversations`` may name further keys, of conversations without turns.
    """
    spark, folder = turns.sparkSession, new_work_dir(turns.sparkSession, "prefix-trie")
    said, by = F.coalesce(F.col(text).cast("string"), F.lit("")), F.coalesce(F.col(role).cast("string"), F.lit(""))
    rows = turns.select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).isNotNull().alias("numbered"), F.col(turn).cast("long").alias("turn"),
        F.substring(F.unhex(F.sha2(F.concat(F.length(by).cast("string"), F.lit(" "), by, said), 256)), 1, 16).alias("digest"),
        F.length(said).cast("long").alias("n_chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv_id).cast("long").alias("conv_id")), allowMissingColumns=True)
    shard = F.floor(F.col("conv_id") / shard_keys)
    rows.where("conv_id is not null").withColumn("shard", shard).groupBy("shard").applyInArrow(
        local_nodes, NODES).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    merged = nodes.groupBy("path").agg(F.sum("members").alias("n_convs"), F.min("smallest").alias("conv_id"), F.max("inner").alias("inner"))
    told = nodes.drop("members", "smallest", "inner", "ends").join(merged, "path").withColumn(
        "own", F.floor(F.col("conv_id") / shard_keys) == F.col("shard")).withColumn("leaf", ~F.col("inner")).drop("inner")
    sums = told.groupBy("shard").applyInArrow(local_sums, SUMS).groupBy("path").agg(
        *[F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")],
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    return sums.join(end_digests(nodes), "path", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).drop("path")
