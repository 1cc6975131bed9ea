"""Hashes of word shingles of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

WHITE = b" \t\n\v\f\r"


def runs(text: bytes, words: int, size: int) -> Iterator[list[bytes]]:
    """Words of a text in runs of about ``size`` bytes that share ``words`` - 1 words with the next."""
    start, kept = 0, []
    while start < len(text):
        end = start + size
        while end < len(text) and text[end] not in WHITE:
            end += 1
        found = kept + text[start:end].split()
        start = end
        if len(found) < words and start < len(text):
            kept = found
            continue
        yield found
        kept = found[1 - words:] if words > 1 else []


def shingle_hashes(text: str | None, words: int, seed: int = 42, size: int = 4 << 20) -> np.ndarray:
    """XXH64 of every run of ``words`` consecutive words, A-Z in lower case, words joined by a space.

    Words are separated by ASCII white space. A text with fewer words has one shingle, all of it; a text
    without words (or null) has none.
    """
    parts = []
    digest = xxhash.xxh64_intdigest
    for found in runs((text or "").encode().lower(), words, size):
        if len(found) < words:
            if found and not parts:
                parts.append(np.array([digest(b" ".join(found), seed)], np.uint64))
            continue
        joined = b" ".join(found)
        widths = np.fromiter(map(len, found), np.int64, len(found))
        ends = np.cumsum(widths + 1) - 1
        starts = (ends - widths)[:len(found) - words + 1].tolist()
        parts.append(np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts, ends[words - 1:].tolist())),
                                 np.uint64, len(starts)))
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)
