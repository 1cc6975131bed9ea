"""Lake layer storage: Parquet tables, day-partitioned tables and run markers.

Writers replace whole tables (static overwrite) or only the partitions a batch
touches (dynamic overwrite). Partitioned writes rebalance by the partition
column first so a day is written as few files rather than one per task and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(path)


def parquet_append(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table."""
    df.write.mode("append").parquet(path)


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def partitioned_overwrite(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace a whole table with one folder per value of ``by``.

    Static overwrite: partitions absent from ``df`` disappear. A rebalance by
    the folder columns groups each folder's rows into few files; adaptive
    execution splits an oversized folder over several tasks and merges small ones.
    """
    (df.hint("rebalance", *by).write.mode("overwrite")
       .option("partitionOverwriteMode", "static")
       .partitionBy(*by).parquet(path))


def replace_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Rewrite only the folders of ``by`` values present in ``df`` (dynamic overwrite)."""
    (df.hint("rebalance", *by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*by).parquet(path))


def replace_touched(df: DataFrame, path: str, by: str, touched: Sequence) -> None:
    """Replace the folders of the ``touched`` values by the rows of ``df``; those without rows become empty.

    Rows are written once, straight to their place, so ``df`` must not read from ``path``.
    """
    written = Observation()
    replace_partitions(df.observe(written, F.collect_set(F.col(by).cast("string")).alias("values")), path, [by])
    for value in sorted({str(v) for v in touched} - set(written.get["values"])):
        df.drop(by).limit(0).write.mode("overwrite").parquet(f"{path}/{by}={value}")


def swap_partitions(spark: SparkSession, staging: str, path: str, schema: T.StructType, by: str, touched: Sequence) -> None:
    """Replace the folders of the ``touched`` values by the staged ones; those without staged rows become empty.

    A dynamic overwrite alone would leave the latter as they were.
    """
    staged = partitioned_scan(spark, staging, schema)
    replace_partitions(staged, path, [by])
    for value in sorted({str(v) for v in touched} - folder_values(spark, staging, by)):
        staged.drop(by).limit(0).write.mode("overwrite").parquet(f"{path}/{by}={value}")


def folder_values(spark: SparkSession, path: str, by: str) -> set[str]:
    """Values of ``by`` that a table has folders for, as text (dates, numbers and the like)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return {n.removeprefix(f"{by}=") for n in names if n.startswith(f"{by}=")}


def partitioned_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder-partitioned table; partition values come from folder names.

    The schema is required so that an empty table still reads, and so that the
    partition column keeps its declared type.
    """
    return spark.read.schema(schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str, value: int | None) -> None:
    """Store a one-row high-water mark table, replacing the previous one."""
    schema = T.StructType([T.StructField("value", T.LongType())])
    spark.createDataFrame([(value,)], schema).coalesce(1).write.mode("overwrite").parquet(path)


def read_marker(spark: SparkSession, path: str, default: int | None = None) -> int | None:
    """Read a one-row mark stored by ``write_marker``; ``default`` when absent."""
    if not path_exists(spark, path):
        return default
    rows = spark.read.parquet(path).take(1)
    return rows[0][0] if rows else default


def list_versions(spark: SparkSession, folder: str, prefix: str = "v") -> list[int]:
    """Integers ``n`` of the ``<prefix><n>`` sub-folders of ``folder``, sorted (empty when absent).

    Serves both version folders (``v3``) and integer partition folders (``bucket=-1``).
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].lstrip("-").isdigit():
            found.append(int(name[len(prefix):]))
    return sorted(found)
