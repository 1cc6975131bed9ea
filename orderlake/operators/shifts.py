"""Lasting changes of a mean over time."""

from __future__ import annotations

import numpy as np
import pandas as pd


def shift_places(days: np.ndarray, n: np.ndarray, total: np.ndarray, squares: np.ndarray, penalty: float, least_days: int) -> list[int]:
    """Where to cut a series of daily sums into stretches with the least squared error, plus ``penalty`` per cut.

    ``days`` are day numbers in order. Each stretch lasts at least ``least_days``, to the first day of the next one
    or the day after the last. All cuts are tried by dynamic programming; of equal results the fewest and then the
    earliest cuts win.
    """
    m, ends = len(days), np.append(days, days[-1] + 1)
    sums = [np.append(0, np.cumsum(x)) for x in (n, total, squares)]
    slack = 1e-9 * (1 + squares.sum())
    cost, cuts, start = np.full(m + 1, np.inf), np.zeros(m + 1, np.int64), np.zeros(m + 1, np.int64)
    for end in range(1, m + 1):
        first = np.arange(np.searchsorted(days, ends[end] - least_days, "right"))
        first = first[first < end]
        count, added, squared = (s[end] - s[first] for s in sums)
        before = np.where(first == 0, 0, cost[first] + penalty)
        whole = before + np.maximum(squared - added ** 2 / count, 0) if len(first) else np.array([np.inf])
        if np.isfinite(whole.min()):
            number = np.where(first == 0, 0, cuts[first] + 1)
            equal = np.flatnonzero(whole <= whole.min() + slack)
            best = equal[number[equal].argmin()]
            cost[end], cuts[end], start[end] = whole[best], number[best], first[best]
    found, end = [], m
    while np.isfinite(cost[m]) and start[end] > 0:
        end = int(start[end])
        found.append(end)
    return found[::-1]


def shifts(series: pd.DataFrame, weight: float, least_days: int) -> pd.DataFrame:
    """Rows (group, shift_day, avg_before, avg_after) of one group's daily sums (day, n, seconds, squares)."""
    series = series.sort_values("day")
    n, total, squares = (series[c].to_numpy(float) for c in ("n", "total", "squares"))
    days = pd.to_datetime(series["day"]).to_numpy().astype("datetime64[D]").astype(np.int64)
    mean = total.sum() / n.sum()
    # sums around the mean keep their precision
    squares, total = squares - 2 * mean * total + n * mean ** 2, total - n * mean
    places = shift_places(days, n, total, squares, weight * squares.sum() / n.sum() * np.log(n.sum()), least_days)
    edges = [0, *places, len(days)]
    means = [mean + total[a:b].sum() / n[a:b].sum() for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return pd.DataFrame({"group": series["group"].iloc[:1].repeat(len(places)).to_numpy(), "shift_day": series["day"].to_numpy()[places],
                         "avg_before": means[:-1], "avg_after": means[1:]})
