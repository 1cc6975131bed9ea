"""Helpers for building small tables and comparing results as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderlake.sources import tables

T = dt.datetime


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    return v


def rows(df: DataFrame) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(),
               "timestamp_ntz": pa.timestamp("us"), "date": pa.date32(), "boolean": pa.bool_()}


def arrow_schema(name: str) -> pa.Schema:
    return pa.schema([(f.name, ARROW_TYPES[f.dataType.simpleString()]) for f in tables.SCHEMAS[name].fields])


def write_table(path: str, name: str, values: list[tuple]) -> None:
    """Write rows of a source table as one Parquet file with the declared types."""
    schema = arrow_schema(name)
    cols = list(zip(*values)) if values else [[] for _ in schema]
    table = pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(schema, cols)}, schema=schema)
    pq.write_table(table, path)


def write_tables(spark: SparkSession, folder: str, **data) -> str:
    """Write small source tables (lists of tuples) as ``<folder>/<name>.parquet`` files."""
    os.makedirs(folder, exist_ok=True)
    for name, values in data.items():
        write_table(os.path.join(folder, f"{name}.parquet"), name, values)
    return folder


def duck_rows(folder: str, sql: str) -> Counter:
    """Run reference SQL over the tables of ``folder`` in DuckDB."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables.SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(norm(v) for v in r) for r in con.execute(sql).fetchall())
