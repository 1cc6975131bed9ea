"""A bitmap of fixed size that tells which rows surely don't have one of many keys, so they needn't be shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 8 MB, however many keys there are. With far more keys than bits all rows pass, which costs time but no result.
BITS = 1 << 26


def marked(rows: DataFrame, row_key: Column, keys: DataFrame, key: Column) -> DataFrame:
    """The rows with ``maybe``: false if ``keys`` surely lacks the row's key, or if that is null."""
    bit = lambda k: F.pmod(F.xxhash64(k), F.lit(BITS))
    bitmaps = keys.where(key.isNotNull()).select(bit(key).alias("_bit")).groupBy(F.bitmap_bucket_number("_bit").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bitmap"))
    place = F.bitmap_bit_position(bit(row_key))
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(bit(row_key)) == F.col("_bucket"), "left")
    return found.withColumn("maybe", F.coalesce(row_key.isNotNull() & (F.getbit(byte, (place % 8).cast("int")) == 1), F.lit(False))).drop(
        "_bucket", "_bitmap")
