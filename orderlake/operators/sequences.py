"""Event sequences per key: the previous event, paths and step counts.

``with_previous`` gives every event the columns of the event before it in its
key's order (a ``lag`` window). A plain window puts each key into one task, so
keys found hot by ``skew.hot_keys`` are additionally split into buckets of a
monotone expression of the sort key (an hour of event time by default). Each
bucket runs its own window; the first event of a bucket takes the last event
of the nearest earlier non-empty bucket, found by one aggregation per bucket
and a window over the buckets of each hot key (a bounded table).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.timecols import epoch_seconds
from orderlake.operators import skew


def hour_bucket(col: str = "updated_at") -> Column:
    """Default bucket of a timestamp sort key: hours since the epoch."""
    return F.floor(epoch_seconds(col) / 3600)


def with_previous(events: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                  hot: list | None = None, bucket: Column | None = None,
                  descending: bool = False) -> DataFrame:
    """Add ``prev_<c>`` for each column in ``order`` and ``carry`` plus ``has_prev``.

    ``order`` columns must make each key's order total. With ``descending`` the
    order is reversed, so the columns describe the next event instead.
    ``bucket`` must not decrease along the ascending order of ``order``.
    """
    cols = list(dict.fromkeys([*order, *carry]))
    sort = [F.desc(c) if descending else F.asc(c) for c in order]
    packed = F.struct(*[F.col(c) for c in cols])
    if hot is None:
        hot = skew.hot_keys(events.select(key), key)

    def unpack(name: str, flag: Column) -> list[Column]:
        return [F.col(f"{name}.{c}").alias(f"prev_{c}") for c in cols] + [flag.alias("has_prev")]

    if not hot:
        w = Window.partitionBy(key).orderBy(*sort)
        out = events.select("*", F.lag(packed).over(w).alias("_prev"),
                            (F.row_number().over(w) > 1).alias("_has"))
        return out.select(*events.columns, *unpack("_prev", F.col("_has")))

    if bucket is None:
        bucket = hour_bucket(order[0])
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))  # rows without a key are kept
    staged = events.withColumn("_b", F.when(is_hot, bucket).otherwise(F.lit(0)))
    w = Window.partitionBy(key, "_b").orderBy(*sort)
    staged = staged.select("*", F.lag(packed).over(w).alias("_prev"), F.row_number().over(w).alias("_rn"))

    # last event of every bucket of every hot key, then the previous bucket's last
    pick = F.min if descending else F.max
    last = staged.where(is_hot).groupBy(key, "_b").agg(pick(packed).alias("_last"))
    wb = Window.partitionBy(key).orderBy(F.desc("_b") if descending else F.asc("_b"))
    bounds = last.select(key, "_b", F.lag("_last").over(wb).alias("_carry"))

    first = staged.where(is_hot & (F.col("_rn") == 1)).join(bounds, [key, "_b"], "left")
    first = first.withColumn("_prev", F.col("_carry")).drop("_carry")
    rest = staged.where(~(is_hot & (F.col("_rn") == 1)))
    both = rest.unionByName(first)
    has = F.col("_prev").isNotNull() | (F.col("_rn") > 1)
    return both.select(*events.columns, *unpack("_prev", has))


def ordered_paths(events: DataFrame, key: str, order: Sequence[str], value: str,
                  sep: str = " > ", hot: list | None = None, bucket: Column | None = None) -> DataFrame:
    """Per key: its ``value`` column joined by ``sep`` in order, and the count of values.

    Values are gathered per (key, bucket) first, so a hot key's path is built
    from many partial paths of bounded size rather than one giant group.
    Columns: key, path, n_steps.
    """
    if hot is None:
        hot = skew.hot_keys(events.select(key), key)
    if bucket is None:
        bucket = hour_bucket(order[0])
    staged = events.withColumn("_b", F.when(F.col(key).isin(hot), bucket).otherwise(F.lit(0))) if hot \
        else events.withColumn("_b", F.lit(0))
    items = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    part = staged.groupBy(key, "_b").agg(F.array_sort(F.collect_list(items)).alias("_items"))
    part = part.select(key, "_b", F.array_join(F.transform("_items", lambda x: x["_v"]), sep).alias("_p"),
                       F.size("_items").alias("_n"))
    whole = part.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_b", "_p"))).alias("_parts"),
                                  F.sum("_n").alias("n_steps"))
    return whole.select(key, F.array_join(F.transform("_parts", lambda x: x["_p"]), sep).alias("path"),
                        F.col("n_steps").cast("int").alias("n_steps"))


def running_max(rows: DataFrame, key: str, order: Sequence[str], value: str, name: str, hot: list | None = None,
                bucket: Column | None = None, once: str | None = None) -> DataFrame:
    """Add the greatest ``value`` of the key's rows up to each row in ``order``, as ``name``.

    Nulls in ``order`` come first. Hot keys are split by ``bucket`` as in ``with_previous``; the greatest value of
    the buckets before is added from a table with one row per bucket. A row with the same ``once`` as the row before
    it is a copy and left out; ``order`` must bring copies together.
    """
    if hot is None:
        hot = skew.hot_keys(rows.select(key), key)
    part = F.when(F.col(key).isin(hot), F.coalesce(hour_bucket(order[0]) if bucket is None else bucket, F.lit(-(1 << 62)))) if hot else None
    staged = rows.withColumn("_b", F.coalesce(part, F.lit(0)) if hot else F.lit(0))
    in_order = Window.partitionBy(key, "_b").orderBy(*order)
    again = F.coalesce(F.col(once) == F.lag(once).over(in_order), F.lit(False)) if once else F.lit(False)
    found = staged.select("*", F.max(value).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias(name),
                          again.alias("_again")).where("not _again").drop("_again")
    if not hot:
        return found.drop("_b")
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    tops = staged.where(is_hot).groupBy(key, "_b").agg(F.max(value).alias("_top"))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select(key, "_b", F.max("_top").over(before).alias("_carry"))
    split = found.where(is_hot).join(carried, [key, "_b"], "left").withColumn(name, F.greatest(name, "_carry")).drop("_carry")
    return found.where(~is_hot).unionByName(split).drop("_b")
