"""Exact token ids of whole columns of text with a public tokenizer file."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orderlake.llm.pieces import PieceStore


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file without truncation and padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def special_strings(path: str) -> list[str]:
    """Strings that the tokenizer takes as one token wherever they stand."""
    with open(path, encoding="utf-8") as f:
        return [t["content"] for t in json.load(f).get("added_tokens") or []]


@lru_cache(maxsize=2)
def byte_level_store(path: str) -> PieceStore:
    """Store of token ids (little-endian unsigned 32-bit) for a byte-level BPE tokenizer file.

    Such a tokenizer splits text at white space and punctuation before it merges bytes, so the ids of
    a text are the ids of its pieces, one after the other.
    """
    tokenizer = load_tokenizer(path)
    special = special_strings(path)
    # a token's text has one character for each byte it stands for
    widths = np.array([len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())], np.int64)

    def one_by_one(pieces: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def compute(pieces: list[str]) -> list[bytes]:
        """Words are encoded in runs, which costs far less than a call each; byte counts tell them apart."""
        found: dict[str, bytes] = {}
        words = [p for p in pieces if len(p) > 1 and p[0] in " \n" and not p[1].isspace()
                 and not any(s in p for s in special)]
        runs = [words[at:at + 200] for at in range(0, len(words), 200)]
        for at in range(0, len(runs), 50):
            encoded = tokenizer.encode_batch_fast(["".join(r) for r in runs[at:at + 50]], add_special_tokens=False)
            for run, e in zip(runs[at:at + 50], encoded, strict=True):
                ids = np.array(e.ids, "<u4")
                ends = np.cumsum(widths[ids])
                wanted = np.cumsum([len(p) if p.isascii() else len(p.encode()) for p in run])
                last = np.minimum(np.searchsorted(ends, wanted), len(ends) - 1)
                if (ends[last] != wanted).any():
                    found.update(zip(run, one_by_one(run), strict=True))
                    continue
                raw, start = ids.tobytes(), 0
                for piece, end in zip(run, ((last + 1) * 4).tolist(), strict=True):
                    found[piece] = raw[start:end]
                    start = end
        rest = [p for p in pieces if p not in found]
        found.update(zip(rest, one_by_one(rest), strict=True))
        return [found[p] for p in pieces]

    return PieceStore(compute, pa.large_binary(), special)


def token_ids(store: PieceStore, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a block of texts end to end, and the n + 1 offsets of the texts in them."""
    data, ends = store.joined(texts)
    return data.view("<u4"), ends // 4
