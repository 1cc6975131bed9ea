"""Token files, packing, encodings and counts against the tokenizers library on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from orderlake.llm import packing, token_counts, token_files, trie_bpe
from orderlake.llm.encoding import byte_level_store, load_tokenizer, token_ids

BITS = [" ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\xa0", "　", "\x85", "▁", "Word", "é", "é", "ΑΣ", "İ", "ß", "½",
        "'s", "don't", "'re", ",", ".", "...", "!?", "12", "<|endoftext|>", "<|", "漢字", "🙂", "—", "the", "ing", "aaaa"]
SCHEMA = "text string, doc_id bigint, start string, piece int"  # columns that clash with results


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(n: int = 400) -> list[str | None]:
    chance = random.Random(7)
    return [None, "", " ", "long " * 5000, "same text", "same text",
            *("".join(chance.choices(BITS, k=chance.randint(1, 14))) for _ in range(n))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(t, 3 * i, "x", 1) for i, t in enumerate(odd_texts())], SCHEMA).repartition(5)


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_ids_equal_the_library(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    texts, library = odd_texts(3000), load_tokenizer(path)
    ids, ends = token_ids(byte_level_store(path), pa.array(texts))
    for k, text in enumerate(texts):
        assert ids[ends[k]:ends[k + 1]].tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_token_files_round_trip(spark, docs, scratch):
    path = tokenizer_path("byte_bpe_50k.json")
    library = load_tokenizer(path)
    token_files.write_token_files(docs, f"{scratch}/files", path, end_id=2, length=64)
    found = {r["doc_id"]: r for r in token_files.read_token_files(spark, f"{scratch}/files").collect()}
    start = 0
    for k, text in enumerate(odd_texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        row = found.pop(3 * k)
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), crc(ids))
        start += len(ids)
    assert not found


def test_token_files_of_no_documents(spark, docs, scratch):
    path = tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(docs.limit(0), f"{scratch}/none", path, end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_packing_is_gapless_and_complete(spark, docs):
    path, capacity = tokenizer_path("byte_bpe_50k.json"), 256
    library = load_tokenizer(path)
    rows = packing.pack_documents(docs, path, end_id=0, capacity=capacity).collect()
    pieces, places = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    total = 0
    for k, text in enumerate(odd_texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        total += len(ids)
        own = sorted(pieces[3 * k], key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(-(-len(ids) // capacity)))
        assert all(r["length"] == capacity for r in own[1:])
        at = 0
        for r in own:
            assert r["start"] == at and r["ids_crc32"] == crc(ids[at:at + r["length"]])
            at += r["length"]
        assert at == len(ids)
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(places) <= -(-total // capacity) + 1


@pytest.mark.parametrize("histogram", [{}, {2048: 5}, {1: 3}, {1025: 7}, {700: 9, 1400: 4, 600: 11}])
def test_plans_of_small_histograms(histogram):
    plan = packing.plan_sequences(histogram)
    least = -(-sum(k * n for k, n in histogram.items()) // 2048)
    assert least <= plan.sequences <= max(least + 2, histogram.get(1025, 0))
    taken = np.zeros((plan.sequences, 2048), int)
    for length, n in histogram.items():
        for sequence, offset in zip(*plan.place(np.full(n, length), np.arange(n))):
            taken[sequence, offset:offset + length] += 1
    assert taken.max(initial=0) <= 1 and taken.sum() == sum(k * n for k, n in histogram.items())


@pytest.mark.parametrize("times", [500, 500_000])
def test_few_lengths_that_never_fill_a_sequence(times):
    plan = packing.plan_sequences({1038: times, 549: times, 529: times, 469: 2 * times})
    assert plan.sequences <= 1.5 * times + 4 and len(plan.length) < 40


def test_many_lengths_of_which_two_or_three_fit():
    plan = packing.plan_sequences({k: 2000 for k in range(625, 1026)})
    assert plan.sequences <= 362_235  # best fit needs 372,000 and no packing fewer than 362,220


def test_best_fit_work_follows_lengths_not_pieces():
    need = np.zeros(2049, np.int64)
    need[300:1900] = 10 ** 9
    groups = packing.best_fit(need, 2048)
    assert len(groups) < 5000
    assert sum(times * n for config, times in groups for _, n in config) == need.sum()
    assert max(sum(k * n for k, n in config) for config, _ in groups) <= 2048


def test_large_histogram_packs_close_to_the_bound():
    chance = np.random.default_rng(5)
    lengths = np.minimum(2048, chance.lognormal(6, 1, 200_000).astype(int) + 1)
    plan = packing.plan_sequences(dict(zip(*(c.tolist() for c in np.unique(lengths, return_counts=True)))))
    assert plan.sequences <= lengths.sum() / 2048 * 1.002


def test_word_bpe_round_trip(spark, docs):
    path = tokenizer_path("word_bpe_49k.json")
    library = load_tokenizer(path)
    found = {r["doc_id"]: r for r in trie_bpe.encode_documents(docs, path, with_ids=True).collect()}
    for k, text in enumerate(odd_texts()):
        ids, row = library.encode(text or "", add_special_tokens=False).ids, found.pop(3 * k)
        assert row["ids"] == ids and row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert not found


def test_unigram_counts(spark, docs):
    path = tokenizer_path("piece_bpe_32k.model")
    library = Tokenizer(models.Unigram(token_counts.ranked_vocabulary(path), 0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(replacement=token_counts.SPACE, prepend_scheme="always", split=True)
    found = {r["doc_id"]: (r["n_tokens"], r["n_chars"]) for r in token_counts.count_tokens(docs, path).collect()}
    assert found == {3 * k: (len(library.encode(t or "").ids), len(t or "")) for k, t in enumerate(odd_texts())}


def test_ties_take_the_longest_last_piece():
    vocabulary = [("?", -9.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("aba", -3.0)]
    library = Tokenizer(models.Unigram(vocabulary, 0))
    counter = token_counts.PieceCounter(vocabulary)
    for word in ("ab", "aba", "abab", "babab", "abaabab"):
        assert counter.count(word) == len(library.encode(word).ids)


def test_jobs_take_tables_without_documents(spark, docs):
    none = docs.limit(0)
    assert packing.pack_documents(none, tokenizer_path("byte_bpe_50k.json"), end_id=0).count() == 0
    assert trie_bpe.encode_documents(none, tokenizer_path("word_bpe_49k.json")).count() == 0
    assert token_counts.count_tokens(none, tokenizer_path("piece_bpe_32k.model")).count() == 0
