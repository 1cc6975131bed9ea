"""Toxicity of documents and of their sentences, learned from document labels alone.

Labels say that a document is toxic, not where. Each sentence gets a probability from its words, and a
document is toxic if any of its sentences is: the probabilities are combined by noisy-or. Training pushes
that combined probability towards the document label, so the sentences that explain the label learn to
stand out, and the model can point at them.

Null and empty texts have no sentence and score 0. Rows with a null label are not used for training. If no
labelled document remains, or all have one label, every score is the same.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.pieces import PieceStore, piece_starts, text_buffer
from orderlake.llm.token_files import split_rows

#: Words are told apart by so many buckets; bucket 0 holds pieces without letters.
BUCKETS = 1 << 18
#: Labelled documents that training reads at most, taken in the order of a hash of their key.
TRAINING_DOCUMENTS = 8_000
SCHEMA = pa.schema([("text", pa.string()), ("toxic", pa.int32())])
ENDS, STARTS = 1 << 40, 1 << 41
MARKS = "\"'()[]{}<>.,;:!?¡¿…«»„“”‘’*_-–—"


def word_codes(pieces: list[str]) -> list[int]:
    """Bucket of each piece's word, with flags for pieces that end or start a sentence."""
    codes = []
    for piece in pieces:
        bare = piece.rstrip(" \"')]»”’")
        word = bare.strip().strip(MARKS).lower()
        code = 1 + zlib.crc32(word.encode()) % (BUCKETS - 1) if any(c.isalpha() for c in word) else 0
        codes.append(code | ENDS * bare.endswith((".", "!", "?", "…")) | STARTS * ("\n" in piece))
    return codes


@lru_cache(maxsize=1)
def code_store() -> PieceStore:
    return PieceStore(word_codes, pa.int64(), punctuation=False)


def sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block of texts: bucket and sentence of each, first piece and document of each sentence."""
    codes, firsts = [], np.zeros(len(texts) + 1, np.int64)
    for values, first in code_store().column(texts):
        codes.append(values.to_numpy())
        firsts += first
    codes = np.concatenate(codes)
    starts = np.append(True, (codes[:-1] & ENDS) != 0)[:len(codes)] | ((codes & STARTS) != 0)
    starts[firsts[:-1][firsts[:-1] < firsts[1:]]] = True
    first = np.flatnonzero(starts)
    return codes & (BUCKETS - 1), np.cumsum(starts) - 1, first, np.searchsorted(firsts, first, "right") - 1


@dataclass
class SentenceModel:
    """Weights of word buckets and the bias of a sentence's log-odds."""

    weights: np.ndarray
    bias: float

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """-log(1 - probability) of every sentence, its document and its first piece."""
        bucket, sentence, first, document = sentences(texts)
        odds = np.bincount(sentence, self.weights[bucket], len(first)) + self.bias
        return np.logaddexp(0, odds), document, first


def fit(texts: pa.Array, toxic: np.ndarray, steps: int = 300, rate: float = 0.2, decay: float = 0.02,
        least_documents: int = 4, least_score: float = 3.0) -> SentenceModel:
    """Train on whole texts and their labels by gradient steps on the noisy-or likelihood.

    Only words take part whose documents have one label more often than chance explains, by
    ``least_score`` standard deviations. ``decay`` pulls weights to zero.
    """
    bucket, sentence, first, document = sentences(texts)
    documents = max(1, len(toxic))
    share = float(np.clip(toxic.mean() if len(toxic) else 0, 1e-3, 1 - 1e-3))
    pairs = np.unique(document[sentence] * np.int64(BUCKETS) + bucket)
    held = np.bincount(pairs % BUCKETS, minlength=BUCKETS)
    of_toxic = np.bincount(pairs % BUCKETS, toxic[pairs // BUCKETS], BUCKETS)
    score = (of_toxic - held * share) / np.sqrt(np.maximum(held, 1) * share * (1 - share))
    telling = (held >= least_documents) & (np.abs(score) >= least_score)
    telling[0] = False
    keep = telling[bucket]
    used, feature = np.unique(bucket[keep], return_inverse=True)
    # sentences without such words are alike: only their number in each document counts
    active, row = np.unique(sentence[keep], return_inverse=True)
    owner = document[active]
    plain = np.bincount(document, minlength=documents) - np.bincount(owner, minlength=documents)
    toxic = toxic if len(toxic) else np.zeros(1)
    weights = np.append(np.zeros(len(used)), np.log(share * documents / max(1, len(first))))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        odds = np.bincount(row, weights[feature], len(active)) + weights[-1]
        none = np.bincount(owner, np.logaddexp(0, odds), documents) + plain * np.logaddexp(0, weights[-1])
        # derivative of the loss by the summed evidence: 1 for clean documents, -(1 - P) / P for toxic ones
        pull = np.where(toxic == 1, -1 / np.expm1(np.clip(none, 1e-3, 50)), 1.0)
        by_sentence = pull[owner] * np.exp(-np.logaddexp(0, -odds))
        gradient = np.append(np.bincount(feature, by_sentence[row], len(used)) + decay * weights[:-1],
                             by_sentence.sum() + (pull * plain).sum() * np.exp(-np.logaddexp(0, -weights[-1])))
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-3)
    full = np.zeros(BUCKETS)
    full[used] = weights[:-1]
    return SentenceModel(full, float(weights[-1]))


def training_rows(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS,
                  doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """(text, toxic) of at most ``documents`` labelled documents."""
    known = labels.where(F.col(label).isin(0, 1)).select(
        F.col(doc_id).cast("long").alias("_key"), F.col(label).cast("int").alias("toxic")).dropDuplicates(["_key"])
    chosen = known.orderBy(F.xxhash64("_key"), "_key").limit(documents)
    rows = docs.select(F.col(doc_id).cast("long").alias("_key"), F.col(text).cast("string").alias("text"))
    return rows.join(F.broadcast(chosen), "_key").select("text", "toxic")


def train(examples: DataFrame) -> SentenceModel:
    """Fit the model in one task over the bounded rows of ``training_rows``; only weights come back."""
    def run(batches):
        rows = pa.Table.from_batches(list(batches), SCHEMA)
        model = fit(rows["text"].combine_chunks(), rows["toxic"].to_numpy().astype(float))
        used = np.flatnonzero(model.weights)
        yield pa.record_batch([pa.array(np.append(used, -1)), pa.array(np.append(model.weights[used], model.bias))],
                              names=["bucket", "weight"])

    weights, bias = np.zeros(BUCKETS), -20.0
    for row in examples.repartition(1).mapInArrow(run, "bucket bigint, weight double").collect():
        if row["bucket"] < 0:
            bias = row["weight"]
        else:
            weights[row["bucket"]] = row["weight"]
    return SentenceModel(weights, bias)


def score_documents(docs: DataFrame, model: SentenceModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score of each whole text with its most suspicious sentence.

    ``worst_score`` is that sentence's own probability and ``worst_piece`` the number of words before it.
    """
    used = np.flatnonzero(model.weights)
    small, bias = (used, model.weights[used]), model.bias  # only what is not zero travels to the tasks

    def run(batches):
        weights = np.zeros(BUCKETS)
        weights[small[0]] = small[1]
        own = SentenceModel(weights, bias)
        for batch in batches:
            for part in split_rows(batch):
                evidence, document, first = own.evidence(part.column(1))
                score = -np.expm1(-np.bincount(document, evidence, len(part)))
                order = np.lexsort((first, -evidence, document))
                top = order[np.append(True, document[order][1:] != document[order][:-1])[:len(order)]]
                worst, place = np.zeros(len(part)), np.zeros(len(part), np.int64)
                worst[document[top]] = -np.expm1(-evidence[top])
                start = np.full(len(part), np.iinfo(np.int64).max)
                np.minimum.at(start, document, first)
                place[document[top]] = first[top] - start[document[top]]
                yield pa.record_batch([part.column(0), pa.array(score), pa.array(worst), pa.array(place)],
                                      names=["doc_id", "score", "worst_score", "worst_piece"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, score double, worst_score double, worst_piece bigint")
