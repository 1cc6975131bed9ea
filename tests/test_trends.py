"""Summaries, patterns, shifts, versions and forecasts against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict

import numpy as np
import pytest

from orderlake.operators.patterns import frequent_patterns
from orderlake.operators.shifts import shift_places, shifts
from orderlake.plans import planning, summaries, trends
from orderlake.plans.sqlparts import SPANS_CTE
from orderlake.sources import tables
from orderlake.sources.versions import TableVersions
from tests.helpers import T, duck_rows


def test_quantiles_of_any_range_keep_their_rank(spark, odd):
    spans = defaultdict(list)
    for (branch, day, secs), n in duck_rows(odd, f"WITH {SPANS_CTE} SELECT branch, CAST(end_time AS DATE), secs FROM spans").items():
        for a, b in summaries.RANGES:
            if a <= day <= b:
                spans[a, b, branch] += [secs] * n
    found = summaries.delivery_quantiles_any_range(spark, odd).collect()
    assert {tuple(r)[:3] for r in found} == set(spans)
    for r in found:
        values = np.array(spans[tuple(r)[:3]]) / 86400
        assert r["n_spans"] == len(values)
        for p, v in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            assert np.isclose(values, v).any()
            assert (values < v - 1e-9).sum() < (p + 0.02) * len(values) and (values <= v + 1e-9).sum() >= (p - 0.02) * len(values)


def test_daily_summaries_stay_small_and_exact_in_their_steps(spark):
    random = np.random.default_rng(1)
    lengths = random.integers(0, 1_000_000, 20_000).tolist()
    rows = [("a", 86400 * 9 + 5, s, 1) for s in lengths] + [("a", 86400 * 9, 500_000, 9000), (None, 0, -5, 2)]
    found = summaries.daily_summaries(spark.createDataFrame(rows, "branch string, end_s bigint, seconds bigint, weight bigint"))
    day = {r["branch"]: r for r in found.collect()}
    assert (day[None]["day"], [tuple(s) for s in day[None]["summary"]]) == (dt.date(1970, 1, 1), [(-5, 2)])
    steps, heavy = sorted(map(tuple, day["a"]["summary"])), sorted(lengths + [500_000] * 9000)
    assert len(steps) <= summaries.STEPS and sum(w for _, w in steps) == len(heavy)
    for s, upto in zip(steps, itertools.accumulate(w for _, w in steps), strict=True):
        assert np.searchsorted(heavy, s[0], "right") == upto


def test_orders_of_two_months_are_estimated_closely(spark, odd):
    seen = defaultdict(set)
    for month, order in duck_rows(odd, "SELECT DISTINCT date_trunc('month', updated_at)::DATE, order_id FROM order_history WHERE order_id IS NOT NULL"):
        seen[month].add(order)
    found = {(r[0], r[1]): r[2] for r in summaries.orders_seen_in_both(spark, odd).collect()}
    assert set(found) == set(itertools.combinations(sorted(seen), 2))
    for (a, b), n in found.items():
        assert abs(n - len(seen[a] & seen[b])) <= max(2, 0.02 * len(seen[a] | seen[b]))
    assert summaries.seen_in_both(summaries.monthly_sketches(tables.order_history(spark, odd).limit(0))).count() == 0


def test_sketches_of_large_months_keep_the_error(spark):
    rows = spark.range(600_000).selectExpr("id order_id", "timestamp_ntz '2025-01-03 00:00:00' updated_at").union(
        spark.range(400_000, 900_000).selectExpr("id", "timestamp_ntz '2025-03-09 00:00:00'"))
    assert abs(summaries.seen_in_both(summaries.monthly_sketches(rows)).first()["n_both"] - 200_000) < 0.02 * 900_000


def test_frequent_patterns_equal_brute_force(spark):
    random = np.random.default_rng(2)
    paths = {k: "".join(random.choice(list("abcd"), random.integers(1, 7), p=[.5, .3, .15, .05])) for k in range(120)} | {500: "abcd" * 40}
    events = [(k, s, at) for k, path in paths.items() for at, s in enumerate(path)] * 2 + [(1, None, 9), (None, "a", 1)]
    found = frequent_patterns(spark.createDataFrame(events, "order_id int, status string, at int"), "order_id", "status", ["at"], 12, ">")
    want = defaultdict(int)
    for path in (p if len(p) < 9 else "abcd" * 7 for p in paths.values()):
        for pattern in {c for n in range(2, 7) for c in itertools.combinations(path, n)}:
            want[">".join(pattern)] += 1
    assert {r["pattern"]: r["n_keys"] for r in found.collect()} == {p: n for p, n in want.items() if n >= 12}
    assert all(r["n_steps"] == r["pattern"].count(">") + 1 for r in found.collect())


def test_share_of_patterns_never_grows_with_their_length(spark, odd):
    found = {tuple(r["pattern"].split(" > ")): r["n_orders"] for r in trends.frequent_status_patterns(spark, odd).collect()}
    assert found and all(n >= trends.LEAST_ORDERS for n in found.values())
    for pattern, n in found.items():
        for k in range(len(pattern) if len(pattern) > 2 else 0):
            assert found[pattern[:k] + pattern[k + 1:]] >= n


@pytest.mark.parametrize("seed", range(6))
def test_shifts_are_the_best_of_all_cuts(seed):
    random = np.random.default_rng(seed)
    days = np.sort(random.choice(60, 9, replace=False))
    values = [random.normal(10 if d < 30 else 13, 1, random.integers(1, 6)) for d in days]

    def error(cuts):
        edges = [0, *cuts, len(days)]
        if any((days[b] if b < len(days) else days[-1] + 1) - days[a] < 10 for a, b in itertools.pairwise(edges)):
            return np.inf
        return sum(((part := np.concatenate(values[a:b])) - part.mean()) @ (part - part.mean()) for a, b in itertools.pairwise(edges)) + 4 * len(cuts)

    best = min((list(c) for n in range(5) for c in itertools.combinations(range(1, len(days)), n)), key=error)
    sums = [np.array([f(v) for v in values], float) for f in (len, np.sum, lambda v: v @ v)]
    assert shift_places(days, *sums, 4.0, 10) == best


def test_planted_shifts_are_found_and_steady_branches_have_none(spark):
    start, random = T(2025, 1, 1), np.random.default_rng(3)
    orders, history = [], []
    for k in range(3000):
        placed = start + dt.timedelta(hours=k * 2)
        late = 6 * (k % 2 and placed >= T(2025, 5, 1))
        orders.append((k, placed, "moved" if k % 2 else "steady"))
        history += [(k, k, "delivered", placed + dt.timedelta(days=float(3 + late + random.random())))] * 2
    found = trends.daily_delivery_sums(spark.createDataFrame(orders, "order_id bigint, order_time timestamp_ntz, branch string"),
                                       spark.createDataFrame(history, "history_id bigint, order_id bigint, status string, updated_at timestamp_ntz"))
    by_branch = {name: shifts(part, 4.0, 28) for name, part in found.toPandas().groupby("group")}
    assert by_branch["steady"].empty and len(by_branch["moved"]) == 1
    row = by_branch["moved"].iloc[0]
    assert dt.date(2025, 5, 3) <= row["shift_day"] <= dt.date(2025, 5, 12) and row["avg_before"] < 4.1 < 9 < row["avg_after"]


def test_readers_see_whole_versions_only(spark, scratch):
    versions = TableVersions(spark, f"{scratch}/versions")
    assert versions.current() is None
    for k in (1, 2):
        path = versions.start()
        spark.range(k).write.parquet(f"{path}/rows")
        assert versions.current() == (k - 1 or None)
        assert versions.publish(path) == k
    stopped = versions.start()
    spark.range(9).write.parquet(f"{stopped}/rows")
    assert versions.current() == 2 and versions.read({"rows": "id bigint"})["rows"].count() == 2
    with pytest.raises(ValueError):
        versions.point_to(3)
    versions.point_to(1)
    assert versions.current() == 1 and versions.published() == [1, 2]
    assert versions.read({"rows": "id bigint"})["rows"].count() == 1 and versions.start().endswith("/v4")


def test_forecast_ignores_later_rows_and_is_as_good_as_the_recent_mean(spark, odd):
    orders, history = tables.shop_orders(spark, odd), tables.order_history(spark, odd)
    known = planning.delivery_forecast(orders.where("order_time < '2026-01-01'"), history.where("updated_at < '2026-01-01'"), planning.AS_OF, planning.DAYS)
    whole = planning.delivery_forecast(orders, history, planning.AS_OF, planning.DAYS)
    told = lambda df: {(r[0], r[1]): round(r[2], 9) for r in df.collect()}
    assert told(known) == told(whole)
    before = dict(planning.delivered_by_branch(orders, history).where("day >= '2025-12-04' and day < '2026-01-01'").groupBy("branch").count().collect())
    found = planning.branch_delivery_forecast(spark, odd).collect()
    error = sum((r["n_forecast"] - r["n_actual"]) ** 2 for r in found)
    assert error <= 1 + 1.1 * sum((before.get(r["branch"], 0) / 28 - r["n_actual"]) ** 2 for r in found)
