"""Data-quality audits derived from the source database's constraints.

The source declares primary keys, a foreign key, NOT NULL columns and
VARCHAR lengths; the lake keeps none of them. These operators find the rows
that break each rule, each in a single aggregation or join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by more than one row, plus one row for null keys.

    Columns: table_name, key_value, n_rows. Counting is a partial aggregation,
    so a hot key is summed map-side before the shuffle.
    """
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
    bad = counts.where(F.col("key_value").isNull() | (F.col("n_rows") > 1))
    return bad.select(F.lit(table_name).alias("table_name"), "key_value", "n_rows")


def audit_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null key matches no parent row (a left anti join)."""
    parent_keys = parent.select(key).where(F.col(key).isNotNull()).distinct()
    return child.where(F.col(key).isNotNull()).join(parent_keys, key, "left_anti")


def audit_columns(df: DataFrame, table_name: str, not_null: Sequence[str],
                  max_length: Mapping[str, int]) -> DataFrame:
    """Count NOT NULL and length violations of several columns in one scan.

    Lengths are counted in Unicode code points. Returns one row per
    (table_name, column_name, rule) with n_violations, zero included.
    """
    aggs, labels = [], []
    for c in not_null:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"v{len(labels)}"))
        labels.append((c, "not_null"))
    for c, limit in max_length.items():
        aggs.append(F.count_if(F.char_length(F.col(c)) > limit).alias(f"v{len(labels)}"))
        labels.append((c, "max_length"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', '{rule}', v{i}" for i, (c, rule) in enumerate(labels))
    long = wide.selectExpr(f"stack({len(labels)}, {stack}) AS (column_name, rule, n_violations)")
    return long.select(F.lit(table_name).alias("table_name"), "column_name", "rule",
                       F.col("n_violations").cast("bigint").alias("n_violations"))
