"""Near-duplicate operators against brute force on rows made up for the test."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from orderlake.llm import embedding_links, line_chunks, minhash, simhash
from orderlake.llm.components import smallest_reachable


def groups_of(n: int, linked) -> list[int]:
    label = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b):
                x, y = sorted((label[a], label[b]))
                label = [x if v == y else v for v in label]
    return label


def test_components_of_paths_stars_and_cycles(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 140)] + [(201, 202), (202, 203), (203, 201), (300, 300)]
    random.Random(1).shuffle(links)
    found = {r["node"]: r["component"] for r in smallest_reachable(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{k: 1 for k in range(2, 41)}, **{k: 100 for k in range(101, 140)}, 202: 201, 203: 201}


@pytest.mark.parametrize("size", [64, 384])
@pytest.mark.parametrize("cosine", [0.98, 0.99])
def test_close_vectors_share_a_bucket(size, cosine):
    chance = np.random.default_rng(size)
    a, other = chance.normal(size=(2, 2000, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    other -= (other * a).sum(axis=1, keepdims=True) * a
    b = cosine * a + np.sqrt(1 - cosine ** 2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    x, y = embedding_links.bucket_codes(a), embedding_links.bucket_codes(b)
    assert (x[:, :, :, None] == y[:, :, None, :]).any(axis=(1, 2, 3)).mean() >= 0.999


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def edited_texts() -> list[str | None]:
    chance, texts = random.Random(3), [None, "", "\x85 A\xa0b", "One", "one two THREE", "\t\n"]
    for _ in range(12):
        words = [chance.choice("abcdefgh") * chance.randint(1, 6) for _ in range(300)]
        for _ in range(12):
            copy = list(words)
            for _ in range(chance.choice((0, 1, 1, 2, 5))):
                copy[chance.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    return texts


def test_simhash_groups(spark):
    texts = edited_texts()
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id bigint, text string, bits int").repartition(7)
    bits = [reference_fingerprint(t) for t in texts]
    label = groups_of(len(texts), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 4)
    assert len(set(label)) < len(set(bits))
    rows = simhash.near_duplicate_groups(docs).select("doc_id", simhash.hex_fingerprint(), "component_id").collect()
    assert sorted(tuple(r) for r in rows) == [(k, f"{b:016x}", label[k]) for k, b in enumerate(bits)]
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(label))


def test_simhash_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.near_duplicate_groups(docs).count() == simhash.without_near_duplicates(docs).count() == 0


@pytest.mark.parametrize("block", [16_384, 8])
def test_close_fingerprints_lose_no_link(spark, block):
    chance, bits = random.Random(8), []
    for _ in range(40):
        start = chance.getrandbits(64)
        for _ in range(10):
            start ^= sum(1 << b for b in chance.sample(range(64), chance.choice((1, 3, 4, 5))))
            bits.append(start)
    centre = chance.getrandbits(64)  # one group holds a third of all and shares most of its slices
    bits += {centre ^ (1 << a) ^ (1 << b) for a, b in (chance.sample(range(64), 2) for _ in range(200))}
    nodes = spark.createDataFrame([(k, b - (1 << 64) * (b >> 63)) for k, b in enumerate(bits)], "node bigint, bits bigint")
    found = {r["node"]: r["component"] for r in smallest_reachable(simhash.close_links(nodes, block=block)).collect()}
    label = groups_of(len(bits), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 4)
    assert [found.get(k, k) for k in range(len(bits))] == label


@pytest.mark.parametrize("block", [4096, 16])
def test_embedding_groups(spark, block):
    chance = np.random.default_rng(2)
    rows = []
    for _ in range(40):
        centre = chance.normal(size=24)
        for _ in range(6):
            rows.append((centre + chance.normal(size=24) * chance.choice((0.0, 0.08, 0.2))).astype("f4").tolist())
    rows += [rows[0]] * 30 + [(np.array(rows[1]) * 3).tolist()]
    labels = [int(v) for v in chance.integers(0, 2, len(rows))]
    rows += [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, rows[2], rows[3][:12]]
    labels += [0, 0, 0, 0, 0, None, 0]
    vectors = spark.createDataFrame([(k + 5, v, c, 1) for k, (v, c) in enumerate(zip(rows, labels))],
                                    "vec_id bigint, embedding array<float>, label int, node int").repartition(5)

    def sound(v):
        return v and None not in v and np.isfinite(v).all() and any(v)

    def linked(a, b):
        if labels[a] is None or labels[a] != labels[b] or not (sound(rows[a]) and sound(rows[b])) or len(rows[a]) != len(rows[b]):
            return False
        x, y = np.float32(rows[a]).astype(float), np.float32(rows[b]).astype(float)
        return x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98

    label = groups_of(len(rows), linked)
    links = [sum(linked(a, b) for b in range(len(rows)) if a != b) for a in range(len(rows))]
    found = embedding_links.embedding_groups(vectors, block=block).collect()
    assert sorted(tuple(r) for r in found) == [
        (k + 5, links[k], label[k] + 5, label[k] == k) for k in range(len(rows))]
    assert embedding_links.embedding_groups(vectors.limit(0)).count() == 0


def test_links_count_once_in_whatever_order_rows_arrive():
    codes = {1: [7, 8, 3, 4], 2: [8, 7, 4, 3]}
    vector = np.ones(4, "<f4").tobytes()
    for orders in itertools.product(([1, 2], [2, 1]), repeat=4):
        links = {1: 0, 2: 0}
        for (table, code), nodes in zip([(0, 7), (0, 8), (1, 3), (1, 4)], orders):
            batch = pa.RecordBatch.from_pylist([{
                "node": n, "table": table, "code": code, "vector": vector, "codes": codes[n], "copies": 1,
                "own": 0, "low": 0, "high": 0} for n in nodes])
            found, _ = embedding_links.compare_run(batch, 0.98, tables=2, probes=2, kind="<f4")
            for n, count in zip(nodes, found.tolist()):
                links[n] += count
        assert links == {1: 1, 2: 1}


def test_repeated_passages_go_wherever_they_stand(spark):
    chance = random.Random(4)
    line = lambda: " ".join("".join(chance.choices("abcdefgh", k=5)) for _ in range(8))
    passage = [line() for _ in range(40)]
    texts = ["\n".join([line() for _ in range(k % 7)] + passage + [line() for _ in range(k % 5)]) for k in range(20)]
    clean = ["\n".join([line(), "All rights reserved."]) for _ in range(20)]
    texts += [*clean, None, "", "\n\n\n\n", "\n\n\n\n", "one line", "one line"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id bigint, text string, place int").repartition(6)
    rows = sorted(line_chunks.without_repeated_chunks(docs).collect())
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    assert rows[0]["text"] == texts[0] and rows[0]["n_removed"] == 0
    for k in range(1, 20):
        left = rows[k]["text"].split("\n")
        assert set(texts[k].split("\n")) - set(passage) <= set(left)
        assert len(set(left) & set(passage)) < 15
    assert [r["text"] for r in rows[20:]] == texts[20:]
    assert line_chunks.without_repeated_chunks(docs.limit(0)).count() == 0


def test_short_passages_go_whole(spark):
    chance = random.Random(5)
    line = lambda: " ".join("".join(chance.choices("abcdefgh", k=5)) for _ in range(8))
    texts, wanted = [], []
    for k in range(70):
        passage = [line() for _ in range(2 + k % 7)]
        if k % 3 == 0:
            passage.insert(1, "")
        for copy in range(2):
            above, below = [line() for _ in range(chance.randint(0, 3))], [line() for _ in range(chance.randint(0, 3))]
            texts.append("\n".join(above + passage + below))
            wanted.append(("\n".join(above + below), len(passage)) if copy else (texts[-1], 0))
    again, alone = "\n".join(["so"] * 3), f"{line()}\n{texts[0].split(chr(10))[0]}\n{line()}"
    texts += [again, alone, "la\nli\nla\nli"]
    wanted += [(again, 0), (alone, 0), ("la\nli", 2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(6)
    rows = sorted(line_chunks.without_repeated_chunks(docs).collect())
    assert [(r["text"], r["n_removed"]) for r in rows] == wanted


def without_repeated_windows(texts: dict[int, str]) -> dict[int, str]:
    """Brute force: take out the lines of all two-line windows that stand before, but none that another one refers to."""
    lines, first, repeated = {k: t.split("\n") for k, t in texts.items()}, {}, set()
    windows = [(k, i, tuple(lines[k][i:i + 2])) for k in sorted(lines) for i in range(len(lines[k]) - 1)]
    gone = set()
    for k, i, window in windows:
        a, b = first.setdefault(window, (k, i))
        if (a, b) != (k, i):
            repeated.add((a, b))
            if a != k or i > b + 1:
                gone |= {(k, i), (k, i + 1)}
    gone -= {(k, i + step) for k, i in repeated for step in (0, 1)}
    return {k: "\n".join(line for i, line in enumerate(lines[k]) if (k, i) not in gone) for k in lines}


def test_removed_passages_stand_whole_elsewhere(spark):
    chance = random.Random(6)
    texts = {k: "\n".join(chance.choices("abcdefghijklmnopqrst", k=chance.randint(1, 9))) for k in range(150)}
    texts |= {200: "A\nB", 201: "A\nB\nC", 202: "B\nC\nown", **{k: texts[3] for k in range(300, 340)}}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(6)
    found = {r["doc_id"]: r["text"] for r in line_chunks.without_repeated_chunks(docs).collect()}
    assert found == without_repeated_windows(texts)
    assert (found[200], found[201], found[202]) == ("A\nB", "B\nC", "own")
    pairs = lambda some: Counter(pair for t in some.values() for pair in itertools.pairwise(t.split("\n")))
    assert {pair for pair, n in pairs(texts).items() if n > 1} <= set(pairs(found))


def test_line_removal_keeps_columns_and_tells_rows_of_one_key_apart(spark):
    rows = [(1, "a\nb", 7, "x", "y"), (2, "a\nb\nc", 8, "x", "y"), (2, "d\na", 9, "x", "y"), (None, "a\nb", 9, "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_removed int, content string, row string")
    found = line_chunks.without_repeated_chunks(docs)
    assert found.columns == ["doc_id", "text", "content", "row", "n_removed"]
    assert sorted((r["text"], r["n_removed"]) for r in found.collect()) == [("a\nb", 0), ("a\nb", 0), ("c", 2), ("d\na", 0)]
    kept = line_chunks.without_repeated_chunks(docs, count=None)
    assert kept.columns == docs.columns and sorted(r["n_removed"] for r in kept.collect()) == [7, 8, 9, 9]


def test_likeness_follows_the_jaccard_similarity(spark):
    words = [f"w{k}" for k in range(900)]
    rows = [(k, " ".join(words[:600]), " ".join(words[k:600 + k])) for k in (0, 30, 100, 300, 600)] + [(-1, None, ""), (-2, "a", None)]
    found = minhash.compare_texts(spark.createDataFrame(rows, "doc_id bigint, text string, other string"), ["doc_id"], "text", ["other"])
    near = {r["doc_id"]: r["near_other"] for r in found.collect()}
    for k in (0, 30, 100, 300, 600):
        shared = max(0, 596 - k)
        assert abs(near[k] - shared / (2 * 596 - shared)) < 0.15
    assert near[0] == near[-1] == 1 and near[-2] < 0.1


@pytest.mark.parametrize("block", [512, 5])
def test_near_duplicate_groups_equal_brute_force(spark, block):
    texts = edited_texts()
    docs = spark.createDataFrame([(k + 1, t, 1) for k, t in enumerate(texts)], "doc_id bigint, text string, node int").repartition(6)
    prints = minhash.compare_texts(docs, ["doc_id"], "text", []).withColumn("fingerprint", F.unhex("fingerprint"))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append(frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset())
    alike = lambda a, b: sets[a] == sets[b] or len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    found = minhash.with_groups(prints, minhash.near_duplicate_groups(docs, prints, block=block))
    got = {r["doc_id"]: r["component_id"] for r in found.collect()}
    assert got == {k + 1: c + 1 for k, c in enumerate(groups_of(len(texts), alike))}
    assert len(set(got.values())) < len(texts) and found.columns == [*prints.columns, "component_id"]
    none = prints.limit(0)
    assert minhash.with_groups(none, minhash.near_duplicate_groups(docs.limit(0), none)).count() == 0


def test_similar_sets_equal_brute_force():
    chance = np.random.default_rng(7)
    sets = [np.unique(chance.integers(0, 12, chance.integers(0, 12))) for _ in range(80)]
    want = {(a, b) for a in range(80) for b in range(a + 1, 80) if len(x := set(sets[a]) | set(sets[b])) == 0
            or len(set(sets[a]) & set(sets[b])) / len(x) >= 0.8}
    assert set(zip(*(p.tolist() for p in minhash.similar_sets(sets, 0.8)), strict=True)) == want

