"""Byte-pair encoding that shares the work of common prefixes, and the way back to text.

The distinct words of a block are visited in sorted order, which is the depth-first order of their trie.
Every trie node keeps one state: the last token of the encoding of its prefix. The last token of a longer
prefix is the one token that ends there and stands next to its predecessor's last token without a merge
across the border, so a word's encoding is read back from the states on its path, and words with a common
prefix compute that prefix once.

Null texts are taken as empty and have no tokens.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.encoding import load_tokenizer, special_strings
from orderlake.llm.pieces import PieceStore
from orderlake.llm.token_files import split_rows

NEVER = 1 << 60


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in shown}
    letters |= {b: chr(256 + n) for n, b in enumerate(b for b in range(256) if b not in letters)}
    return [letters[b] for b in range(256)]


class PrefixEncoder:
    """Encodes words with the merges of a BPE vocabulary whose tokens end words by a suffix."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        self.vocabulary, self.suffix = vocabulary, suffix
        self.merge_rank: dict[tuple[str, str], int] = {}
        made: dict[str, tuple[str, str, int]] = {}
        for rank, (left, right) in enumerate(merges):
            self.merge_rank[left, right] = rank
            made.setdefault((left[:-len(suffix)] if suffix and left.endswith(suffix) else left) + right, (left, right, rank))
        self.made = made
        self.longest = max(len(t.removesuffix(suffix)) for t in vocabulary)
        self.fits: dict[tuple[str, str], bool] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """Tokens at one end of a token from its first symbol up to itself, each with the rank of the merge that ends it."""
        chain, until = [], NEVER
        while True:
            chain.append((token, until))
            parts = self.made.get(token)
            if parts is None:
                return chain[::-1]
            token, until = parts[side], parts[2]

    def adjacent(self, left: str, right: str) -> bool:
        """Whether two tokens can stand side by side: no merge joins them before they are complete."""
        known = self.fits.get((left, right))
        if known is None:
            a, b, i, j, known = self._edge(left, 1), self._edge(right, 0), 0, 0, True
            while True:
                (x, x_until), (y, y_until) = a[i], b[j]
                rank = self.merge_rank.get((x, y), NEVER)
                # equal merges happen from left to right
                if rank < x_until and rank <= y_until and rank < NEVER:
                    known = False
                    break
                if x_until == y_until == NEVER:
                    break
                if x_until <= y_until:
                    i += 1
                else:
                    j += 1
            self.fits[left, right] = known
        return known

    def last_token(self, word: str, end: int, states: list[str], final: bool) -> str:
        """The last token of the encoding of ``word[:end]``."""
        suffix, vocabulary = self.suffix if final else "", self.vocabulary
        for start in range(max(0, end - self.longest), end):
            token = word[start:end] + suffix
            if token in vocabulary and (start == 0 or states[start] is not None and self.adjacent(states[start], token)):
                return token
        return None

    def encode(self, words: list[str]) -> dict[str, list[int]]:
        """Token ids of distinct words, written in the vocabulary's letters."""
        found, states, before = {}, [None], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del states[min(shared, len(word) - 1, len(states) - 1) + 1:]
            for end in range(len(states), len(word)):
                states.append(self.last_token(word, end, states, False))
            ids, end, token = [], len(word), self.last_token(word, len(word), states, True)
            while token is not None:
                ids.append(self.vocabulary[token])
                end -= len(token) - (len(self.suffix) if end == len(word) else 0)
                token = states[end] if end else None
            found[word] = ids[::-1]
            before = word
        return found


@lru_cache(maxsize=2)
def word_store(path: str) -> PieceStore:
    """Store of token ids for a tokenizer file that lower-cases, drops white space and marks word ends.

    Plain words are normalised here; pieces with other characters pass the file's own normaliser and
    word splitter first. Pieces with special tokens are left to the tokenizer itself.
    """
    tokenizer, special = load_tokenizer(path), special_strings(path)
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    encoder = PrefixEncoder(model["vocab"], merges, model["end_of_word_suffix"])
    letters = dict(enumerate(byte_letters()))

    def words_of(piece: str) -> list[str]:
        word = piece.strip(" \n")
        if word.isalpha() and word.isascii():
            return [word.lower()]
        if word.isalpha() and "Σ" not in word and "İ" not in word:
            return [unicodedata.normalize("NFC", word).lower().encode().decode("latin-1").translate(letters)]
        return [w for w, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(piece))]

    def compute(pieces: list[str]) -> list[bytes]:
        split = [None if any(s in p for s in special) else words_of(p) for p in pieces]
        ids = encoder.encode(list({w for words in split if words for w in words}))
        if len(encoder.fits) > 2_000_000:
            encoder.fits.clear()
        return [np.array(tokenizer.encode(p, add_special_tokens=False).ids if words is None
                         else [i for w in words for i in ids[w]], "<u4").tobytes()
                for p, words in zip(pieces, split, strict=True)]

    return PieceStore(compute, pa.large_binary(), special)


@lru_cache(maxsize=2)
def token_strings(path: str) -> pa.Array:
    """The text of every token, with the space that decoding puts behind it."""
    tokenizer = load_tokenizer(path)
    return pa.array([f"{tokenizer.id_to_token(i) or ''} " for i in range(tokenizer.get_vocab_size())], pa.large_string())


def decode(path: str, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """UTF-8 texts of consecutive runs of ids that end at ``ends``, for files without a decoder of their own."""
    words = token_strings(path).take(pa.array(ids))
    if not len(ids):
        return [b""] * (len(ends) - 1)
    offsets = np.frombuffer(words.buffers()[1], np.int64)[ends]
    data = memoryview(words.buffers()[2])
    return [bytes(data[a:max(a, b - 1)]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]


def encode_documents(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text",
                     with_ids: bool = False) -> DataFrame:
    """Token count and checksums of the ids and of the decoded text of each document; on request the ids."""
    def run(batches):
        store = word_store(tokenizer_path)
        for batch in batches:
            for part in split_rows(batch):
                data, ends = store.joined(part.column(1))
                ids, ends = data.view("<u4"), ends // 4
                raw = memoryview(data)
                bounds = list(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True))
                columns = [part.column(0), pa.array(np.diff(ends)),
                           pa.array([hashlib.sha256(raw[a * 4:b * 4]).hexdigest() for a, b in bounds], pa.string()),
                           pa.array([hashlib.sha256(t).hexdigest() for t in decode(tokenizer_path, ids, ends)], pa.string())]
                if with_ids:
                    columns.append(pa.array([ids[a:b].astype(np.int32) for a, b in bounds], pa.list_(pa.int32())))
                yield pa.record_batch(columns, names=names)

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    names = [c.split()[0] for c in schema.split(", ")]
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, schema)
