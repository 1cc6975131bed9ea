"""Registry of the complete jobs by name, for the command line and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import (
    audits, calendar, changes, feed, forecasts, gold, lifecycle, orders, planning, refresh, sequences, spanstats, streams, summaries,
    tracking, trends, updates, versions,
)

MODULES = (audits, calendar, changes, feed, forecasts, gold, lifecycle, orders, refresh, sequences, spanstats, streams,
           updates, tracking, summaries, trends, versions, planning)

# helpers in the job modules that are building blocks, not jobs over a source folder
NOT_JOBS = {"build_silver", "branch_totals", "branch_spans", "ordered_events", "read_silver", "store_silver",
            "read_day_range", "read_exported", "export_reports", "distinct_silver", "merge_silver",
            "append_increment", "bronze_snapshot_tables", "refresh", "validate_history", "status_steps",
            "absorption_probabilities", "dense_number", "number_after", "apply_batches", "close_intervals",
            "validity_intervals", "lsn_median", "hot_orders",
            "epoch_micros_py", "preview_order", "rounded_mean_sql"}


def registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job ``job(spark, root) -> DataFrame`` by name."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name in NOT_JOBS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return dict(sorted(found.items()))
