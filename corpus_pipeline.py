"""From raw documents to packed training sequences, in stages that are stored one after the other.

    python corpus_pipeline.py TABLES    # the folder that holds documents.parquet and labels.parquet

Every stage takes (spark, docs, root) and returns a DataFrame; all but the last keep the columns of
``documents``. Null and empty texts, repeated rows and extra columns pass through.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import jobs, line_chunks, packing, secret_scan, simhash, toxicity
from orderlake.session import new_work_dir


def with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, trained on their labels, does not reject.

    Rows without a key are told apart by their texts.
    """
    model = toxicity.train(toxicity.training_rows(docs, jobs.table(spark, root, "labels")))
    key = F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(docs["text"]))
    toxic = toxicity.score_documents(docs.withColumn("doc_id", key), model).where("score >= 0.5").select(F.col("doc_id").alias("_toxic")).distinct()
    return docs.join(toxic, key == F.col("_toxic"), "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of several lines that stand in the corpus before."""
    return with_length(line_chunks.without_repeated_chunks(docs, count=None))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with credentials masked."""
    return with_length(secret_scan.redacted(docs))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places of the documents' tokens in training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json", None), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-dedup", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before has stored."""
    folder, docs = new_work_dir(spark, "corpus"), jobs.table(spark, root, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs


if __name__ == "__main__":
    from orderlake.session import build_session

    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).show()
