"""Equi-joins whose keys may be null and must still match (a null branch is a group)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null-safe equality (``<=>``); keys appear once, from ``left``.

    Spark plans ``<=>`` keys as ordinary equi-join keys (hash or sort-merge).
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])
