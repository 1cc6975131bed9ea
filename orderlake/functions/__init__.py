"""Column expressions shared by the operators."""

from orderlake.functions.timecols import (
    elapsed_days,
    epoch_micros,
    epoch_seconds,
    rounded_mean_days,
    seconds_to_days,
    wall_day,
)
from orderlake.functions.text import branch_key_udf, normalize_branch

__all__ = [
    "elapsed_days", "epoch_micros", "epoch_seconds", "rounded_mean_days",
    "seconds_to_days", "wall_day", "branch_key_udf", "normalize_branch",
]
