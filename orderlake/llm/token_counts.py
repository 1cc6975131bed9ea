"""Token counts of a unigram tokenizer without building its tokens.

A unigram tokenizer takes the segmentation with the highest sum of piece scores. An Aho-Corasick automaton
finds every vocabulary piece inside a word in one pass; dynamic programming over the word's positions
carries the best score and its number of pieces, and nothing else. Ties go to the longest last piece and
characters outside the vocabulary cost a fixed penalty and count one token for each UTF-8 byte, as the
tokenizers library's Unigram model has it.

Null texts are taken as empty and count 0.
"""

from __future__ import annotations

import math
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.pieces import PieceStore
from orderlake.llm.token_files import split_rows

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def ranked_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a vocabulary file with log-probabilities by Zipf's law.

    Files list their pieces by falling frequency and may hold ranks instead of probabilities, so a piece's
    probability is taken as inversely proportional to its place among the ordinary pieces. Control and
    byte pieces share the last place.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    place, vocabulary = 0, []
    scale = math.log(sum(1 / n for n in range(1, len(model) + 1)))
    for i in range(len(model)):
        ordinary = not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        place += ordinary
        vocabulary.append((model.id_to_piece(i), -math.log(place if ordinary else len(model)) - scale))
    return vocabulary


class PieceCounter:
    """Counts the pieces of the best segmentation of words."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.found = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        """Number of pieces of a word in which spaces are already marked."""
        best, pieces = [0.0] + [None] * len(word), [0] * (len(word) + 1)
        matches = self.found.iter(word)
        end, match = next(matches, (len(word), None))
        for at, letter in enumerate(word):
            score, number = None, 0
            while end == at:  # the longest piece that ends here comes first
                start = at + 1 - match[0]
                candidate = match[1] + best[start]
                if score is None or candidate > score:
                    score, number = candidate, pieces[start] + 1
                end, match = next(matches, (len(word), None))
            if letter not in self.single:
                candidate = self.unknown + best[at]
                if score is None or candidate > score:
                    score, number = candidate, pieces[at] + len(letter.encode())
            best[at + 1], pieces[at + 1] = score, number
        return pieces[-1]


@lru_cache(maxsize=2)
def count_store(path: str) -> PieceStore:
    """Store of piece counts; words start at spaces and no piece reaches over a space."""
    counter = PieceCounter(ranked_vocabulary(path))

    def compute(parts: list[str]) -> list[int]:
        counts = []
        for part in parts:
            words = part.replace(SPACE, " ").split(" ")
            counts.append(sum(counter.count(SPACE + w) for w in (words[1:] if part[0] in (" ", SPACE) else words)))
        return counts

    return PieceStore(compute, pa.int64(), punctuation=False, lines=False)


def count_tokens(docs: DataFrame, vocabulary_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of unigram tokens and of characters of each document."""
    def run(batches):
        store = count_store(vocabulary_path)
        for batch in batches:
            for part in split_rows(batch):
                counts = np.zeros(len(part), np.int64)
                for values, first in store.column(part.column(1)):
                    total = np.append(0, np.cumsum(values.to_numpy()))
                    counts += np.diff(total[first])
                yield pa.record_batch([part.column(0), pa.array(counts), part.column(2)], names=["doc_id", "n_tokens", "n_chars"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    sized = rows.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))
    return sized.mapInArrow(run, "doc_id bigint, n_tokens bigint, n_chars bigint")
