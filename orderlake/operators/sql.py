"""Spark SQL over named views of DataFrames.

Session views live as long as the session; global views are shared by all
sessions of the application under the ``global_temp`` database. Either way the
SQL text becomes the same Catalyst plan as the DataFrame calls would.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def temp_view_sql(spark: SparkSession, views: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Register each DataFrame as a session view under its name and run ``query``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def global_view_sql(spark: SparkSession, views: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Register application-wide views (query them as ``global_temp.<name>``) and run ``query``."""
    for name, df in views.items():
        df.createOrReplaceGlobalTempView(name)
    return spark.sql(query)
