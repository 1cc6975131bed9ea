"""Searches over vectors and the conversation trie, against brute force over rows made up for these tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from orderlake.llm.block_search import search_blocks, top_scores
from orderlake.llm.cover_tree import build_tree, hard_negatives, lifted, search_tree
from orderlake.llm.prefix_trie import prefix_nodes
from orderlake.llm.vectors import NONE

VECTORS = "vec_id bigint, embedding array<double>, label int, score string"
TURNS = "conv_id bigint, turn int, role string, text string, path string"
TRIE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def made_vectors(n: int = 400, size: int = 12) -> list[tuple]:
    """Clustered vectors; a third are copies of one, some take no part."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, size))
    found = [(i, (centres[i % 6] + random.normal(size=size) * 0.4).tolist(), int(random.integers(4)), "x") for i in range(n)]
    found = [(i, found[1][1] if i % 3 == 1 else v, label, s) for i, v, label, s in found]
    odd = [(n, None, 1, "x"), (n + 1, [None] + [1.0] * (size - 1), 1, "x"), (n + 2, [float("nan")] * size, 1, "x"),
           (n + 3, [float("inf")] * size, 1, "x"), (n + 4, [], 1, "x"), (None, [1.0] * size, 1, "x"), (n + 6, [1.0] * size, None, "x"),
           (n + 7, [1e30] * size, 2, "x"), (n + 8, [2.0] * (size - 1), 2, "x")]
    return found + odd + found[:5]


def sound(rows: list[tuple], size: int = 12) -> dict[int, tuple[np.ndarray, int]]:
    return {i: (np.floor(np.array(v) * 256).astype(np.int64), label) for i, v, label, _ in rows
            if i is not None and v and len(v) == size and None not in v and np.isfinite(v).all() and max(map(abs, v)) < 1e6}


def best(rows: dict, query: int, keep) -> list[tuple[int, int]]:
    """(key, score) of all other rows that ``keep`` takes, best first."""
    scores = [(-int(v @ rows[query][0]), i) for i, (v, _) in rows.items() if i != query and keep(i)]
    return [(i, -s) for s, i in sorted(scores)]


def test_top_scores_equal_brute_force(spark):
    made = made_vectors()
    table, rows = spark.createDataFrame(made, VECTORS), sound(made)
    found = top_scores(table.where("vec_id % 10 = 0"), table, k=5, shard_rows=64, shard_queries=7)
    want = {(q, rank, i, s) for q in rows if q % 10 == 0 for rank, (i, s) in enumerate(best(rows, q, lambda _: True)[:5], 1)}
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_top_scores_of_few_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], 1, ""), (50, [1.0, 1.0], 1, "")], VECTORS)
    assert {tuple(r) for r in top_scores(table.where("vec_id = 0"), table, k=5).collect()} == {(0, 1, 50, 3 * 256 * 256)}
    assert top_scores(table, table.limit(0), k=5).count() == 0
    assert top_scores(table.limit(0), table, k=5).count() == 0


def test_block_search_skips_blocks_but_no_result():
    random = np.random.default_rng(1)
    rows = np.repeat(np.eye(8, dtype=np.int64) * 100, 200, axis=0) + random.integers(0, 3, (1600, 8))
    queries = rows[::100]
    found = search_blocks(queries, np.full(16, -1), np.full(16, NONE), rows, np.arange(1600), 3, block=16)
    for q, scores, keys in zip(queries, found.scores, found.keys, strict=True):
        want = sorted(zip(-(rows @ q), range(1600)))[:3]
        assert [(-s, k) for s, k in want] == list(zip(scores.tolist(), keys.tolist()))


def test_scores_beyond_double_precision_stay_exact():
    rows = np.array([[(1 << 26) - 1, 1], [(1 << 26) - 1, 2], [(1 << 26) - 2, 3]], np.int64)
    found = search_blocks(rows[:1], np.array([0]), np.array([NONE]), rows, np.arange(3), 2)
    assert found.scores.tolist() == [[int(rows[0] @ rows[1]), int(rows[0] @ rows[2])]]


def test_hard_negatives_equal_brute_force(spark):
    made = made_vectors()
    table = spark.createDataFrame(made, VECTORS)
    rows = {i: r for i, r in sound(made).items() if r[1] is not None}
    want = set()
    for a in (i for i in rows if i % 10 == 0):
        for p, s in best(rows, a, lambda i: rows[i][1] == rows[a][1])[:5]:
            near = [(i, t) for i, t in best(rows, a, lambda i: rows[i][1] != rows[a][1]) if 50 * s <= 100 * t <= 95 * s]
            want |= {(a, p, rank, i, s, t) for rank, (i, t) in enumerate(near[:3], 1)}
    found = hard_negatives(table.where("vec_id % 10 = 0"), table, tree_rows=40, tree_searches=9)
    assert len(want) > 200
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)
    assert hard_negatives(table.limit(0), table).count() == hard_negatives(table, table.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [0.0, 0.1, 3.0])
def test_cover_tree_holds_every_row_within_its_radius(spread):
    random = np.random.default_rng(2)
    rows = lifted(np.round(random.normal(size=(5, 6)) * 100)[random.integers(5, size=700)] + np.round(random.normal(size=(700, 6)) * 100 * spread))
    tree, held = build_tree(rows), []
    assert np.allclose(np.linalg.norm(rows, axis=1), np.linalg.norm(rows[0]))

    def under(n: int) -> np.ndarray:
        part = tree.rows[tree.first[n]:tree.last[n]] if tree.leaf[n] else np.concatenate([under(c) for c in range(tree.first[n], tree.last[n])])
        assert np.linalg.norm(rows[part] - rows[tree.centre[n]], axis=1).max() <= tree.radius[n] + 1e-6
        held.extend(part if tree.leaf[n] else [])
        return part

    assert sorted(under(0)) == sorted(held) == list(range(700))


def test_tree_search_keeps_to_windows():
    random = np.random.default_rng(3)
    rows, low, high = random.integers(-50, 50, (900, 5)), np.full(9, 1000), np.full(9, 4000)
    found = search_tree(rows[:9], np.arange(9), low, high, rows, np.arange(900), 4)
    for q in range(9):
        inside = sorted((-s, k) for k, s in enumerate((rows @ rows[q]).tolist()) if k != q and 1000 <= s <= 4000)[:4]
        assert [(-s, k) for s, k in inside] == [(s, k) for s, k in zip(found.scores[q].tolist(), found.keys[q].tolist()) if s > NONE]


def trie_by_hand(rows: list[tuple], further: list[int]) -> set[tuple]:
    said = defaultdict(list, {c: [] for c in further})
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in said.items()}
    members = defaultdict(list)
    for conv in sorted(said):
        for depth in range(len(said[conv]) + 1):
            members[said[conv][:depth]].append(conv)
    found = set()
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        ends = ",".join(str(c) for c in convs if len(said[c]) == len(path))
        found.add((convs[0], len(path), members[path[:-1]][0] if path else None, len(convs),
                   sum(len(p) == len(path) + 1 for p in below), len(leaves),
                   sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return found


def test_prefix_trie_equals_one_built_by_hand(spark):
    random = np.random.default_rng(4)
    # made-up turns; many conversations begin alike, and a third are the same
    rows = [(c, t, ("user", "assistant")[t % 2], "hello" if c % 3 == 0 else "é" * int(random.integers(1, 4)), "x")
            for c in range(-20, 70) for t in range(3 if c % 3 == 0 else int(random.integers(1, 6)))]
    rows += [(200, None, None, None, None), (200, 1, "user", "", None), (201, None, "", "", None), (201, 5, "user", None, None),
             (None, 1, "user", "lost", None), (1 << 40, 0, "user", "hello", None)] + rows[:2]
    rows += [(300, t, "user", "again", None) for t in range(300)]
    found = prefix_nodes(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(500,), (69,), (None,)], "conv_id bigint"), shard_keys=16)
    assert sorted(map(str, (tuple(r) for r in found.select(TRIE).collect()))) == sorted(map(str, trie_by_hand(rows, [500, 69])))


def test_prefix_trie_tells_role_from_text_and_takes_empty_tables(spark):
    rows = [(1, 0, "a", "b c", None), (2, 0, "a b", "c", None)]
    found = prefix_nodes(spark.createDataFrame(rows, TURNS))
    assert sorted(r["n_convs"] for r in found.collect()) == [1, 1, 2]
    assert prefix_nodes(spark.createDataFrame([], TURNS)).count() == 0
