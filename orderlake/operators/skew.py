"""Hot-key detection.

A single key (a test order receiving tracking pings, say) may hold a large
share of a table. Aggregations survive that through map-side combining, but
windows and grouped collections put a whole key into one task. ``hot_keys``
finds the keys holding at least a given share of rows: ``freqItems`` proposes a
bounded candidate set in one pass (every key above the support is included,
false positives possible), and one aggregation counts the candidates exactly.
The result has at most ``1 / min_share`` keys, which bounds what callers
broadcast or inline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with a hundredth of all rows would outlast a hundred equal tasks.
HOT_SHARE = 0.01


def key_counts(df: DataFrame, key: str, min_share: float) -> tuple[int, list[tuple[object, int]]]:
    """Total rows and exact counts of the keys holding at least ``min_share`` of them.

    Rows with a null key count towards the total but are never reported.
    """
    support = max(min(min_share, 1.0), 1e-4)
    cands = df.stat.freqItems([key], support=support).collect()[0][0]
    cands = [c for c in cands if c is not None]
    if not cands:
        return df.count(), []
    tagged = df.select(F.when(F.col(key).isin(cands), F.col(key)).alias("k"))
    rows = tagged.groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()
    total = sum(r["n"] for r in rows)
    hot = [(r["k"], r["n"]) for r in rows if r["k"] is not None and r["n"] >= min_share * total]
    return total, sorted(hot, key=lambda kv: (-kv[1], kv[0]))


def hot_keys(df: DataFrame, key: str, min_share: float = HOT_SHARE) -> list:
    """Keys that hold at least ``min_share`` of all rows, whatever the size of the table.

    Returns a Python list of at most ``1 / min_share`` keys.
    """
    return [k for k, _ in key_counts(df, key, min_share)[1]]
