"""Corpus jobs over a folder of tables: each takes (spark, root) and returns a DataFrame.

``root`` holds ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. Tokenizer files are
looked up in ``tokenizers``, by default the folder that the environment variable TOKENIZER_DIR names; it
must exist under the same path on all machines.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import block_search, embedding_links, line_chunks, packing, secret_scan, simhash, token_counts, token_files, toxicity, trie_bpe
from orderlake.session import new_work_dir

#: One in so many labelled documents is held out of training, to measure the model.
FOLDS = 5


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of one label that point the same way."""
    return embedding_links.embedding_groups(table(spark, root, "embeddings"))


def best_matches(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches by inner product of every fiftieth embedding among all others."""
    rows = table(spark, root, "embeddings")
    return block_search.top_scores(rows.where("vec_id % 50 = 0"), rows, k=5)


def held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept from training."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a model of its sentences that never saw the held-out labels."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = toxicity.train(toxicity.training_rows(docs, labels.where(~held_out(F.col("doc_id")))))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "worst_score", "worst_piece")


def repeated_lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages of several lines that stand in the corpus before."""
    return line_chunks.without_repeated_chunks(table(spark, root, "documents"))


def token_file_index(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the corpus as files of equal token sequences and list every document as read from them."""
    folder = new_work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, root, "documents"), folder, tokenizer_file("byte_bpe_50k.json", tokenizers), end_id=2)
    return token_files.read_token_files(spark, folder)


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Places of all documents' tokens in as few training sequences as possible."""
    return packing.pack_documents(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers), end_id=0)


def bpe_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Checksums of every document's token ids and of the text they decode to."""
    return trie_bpe.encode_documents(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))


def unigram_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens and characters of every document under a unigram vocabulary."""
    return token_counts.count_tokens(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the smallest key among its near-duplicates."""
    groups = simhash.near_duplicate_groups(table(spark, root, "documents"))
    return groups.select("doc_id", simhash.hex_fingerprint().alias("fingerprint"), "component_id")


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Possible credentials in all documents with the forest's verdict."""
    return secret_scan.scan(table(spark, root, "documents"))
