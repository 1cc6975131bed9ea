"""Quantiles, approximate answers and absorption probabilities against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from orderlake.operators.quantiles import exact_quantiles
from orderlake.plans import calendar, lifecycle, sequences, spanstats
from orderlake.plans.sequences import absorption_probabilities
from orderlake.sources import tables


def brute_quantile(values: list[int], num: int, den: int) -> int:
    values = sorted(values)
    n = len(values)
    for i, v in enumerate(values, 1):
        if i * den >= num * n:
            return v
    raise AssertionError


def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(11)
    data = []
    for g in ["a", "b", None]:
        for _ in range(rng.randint(1, 400)):
            data.append((g, rng.randint(-3 * 86400, 40 * 86400), rng.randint(1, 3)))
    df = spark.createDataFrame(data, "g STRING, v LONG, w LONG")
    got = {r.g: r for r in exact_quantiles(df, "g", "v", "w", [(1, 2), (9, 10)]).collect()}
    groups = defaultdict(list)
    for g, v, w in data:
        groups[g].extend([v] * w)
    for g, vals in groups.items():
        assert got[g].n == len(vals) and got[g].max == max(vals)
        assert got[g].q1_2 == brute_quantile(vals, 1, 2)
        assert got[g].q9_10 == brute_quantile(vals, 9, 10)


def test_approx_quantiles_within_rank_error(spark, small):
    spans = lifecycle.delivery_spans(spark, small).collect()
    by_branch = defaultdict(list)
    for s in spans:
        by_branch[s.branch].append(s.delivery_time)
    for r in spanstats.approx_delivery_quantiles(spark, small).collect():
        vals = by_branch[r.branch]
        assert r.n_spans == len(vals)
        for p, q in ((0.5, r.p50_days), (0.9, r.p90_days)):
            assert any(abs(q - v) < 1e-9 for v in vals)
            rank = sum(1 for v in vals if v <= q + 1e-12)
            assert abs(rank - p * len(vals)) <= 0.01 * len(vals) + 1


def test_approx_distinct_orders_within_error(spark, small):
    hist = tables.order_history(spark, small).where(F.col("order_id").isNotNull())
    exact = {r[0]: r[1] for r in hist.groupBy(F.to_date("updated_at")).agg(F.countDistinct("order_id")).collect()}
    for r in calendar.approx_distinct_orders_per_day(spark, small).collect():
        want = exact[r.updated_day]
        assert abs(r.approx_orders - want) <= (2 if want < 40 else 0.05 * want)


def value_iteration(steps: list[tuple[str, str, int]], rounds: int = 20000) -> dict[str, float]:
    totals = Counter()
    for s, _, n in steps:
        totals[s] += n
    states = {s for s, _, _ in steps} | {t for _, t, _ in steps}
    h = {s: 0.0 for s in states}
    for _ in range(rounds):
        nxt = {}
        for s in states:
            if s == "delivered":
                nxt[s] = 1.0
            elif s == "end":
                nxt[s] = 0.0
            else:
                nxt[s] = sum(n / totals[s] * h[t] for src, t, n in steps if src == s)
        h = nxt
    return h


def test_absorption_solution_matches_iteration():
    import pandas as pd
    steps = [("new", "intransit", 8), ("new", "end", 2), ("intransit", "intransit", 5),
             ("intransit", "delivered", 4), ("intransit", "end", 1), ("delivered", "end", 4),
             ("delivered", "returned", 1), ("returned", "end", 1), ("lost", "lost", 1), ("lost", "end", 1)]
    got = absorption_probabilities(pd.DataFrame(steps, columns=["src", "dst", "n"]))
    got = dict(zip(got["status"], got["p_delivered"]))
    want = value_iteration(steps)
    for s, p in got.items():
        assert abs(p - want[s]) < 1e-9, s
    assert got["delivered"] == 1.0 and got["lost"] == 0.0


def test_absorption_job_covers_every_status(spark, odd):
    got = sequences.status_absorption_probabilities(spark, odd).collect()
    statuses = {r[0] for r in tables.order_history(spark, odd).where(
        F.col("order_id").isNotNull() & F.col("status").isNotNull()).select("status").distinct().collect()}
    assert {r.status for r in got} == statuses
    assert all(0.0 <= r.p_delivered <= 1.0 + 1e-12 for r in got)
    assert [r.p_delivered for r in got if r.status == "delivered"] == [1.0]


def test_nearest_rank_prefers_the_closer_candidate(spark):
    from orderlake.operators.quantiles import nearest_rank_quantiles
    # 10 values: 1..6 once, then 7 four times; p=0.6 target rank 6 -> value 6 (rank 6), not 7 (rank 10)
    data = [("g", v, 1) for v in range(1, 7)] + [("g", 7, 4)]
    df = spark.createDataFrame(data, "g STRING, v LONG, w LONG")
    got = nearest_rank_quantiles(df, "g", "v", "w", [(3, 5), (13, 20)]).first()
    assert got.q3_5 == 6 and got.q13_20 == 6


def test_nearest_rank_matches_brute_force_across_buckets(spark):
    from orderlake.operators.quantiles import nearest_rank_quantiles
    rng = random.Random(5)
    data = [(g, rng.choice([rng.randint(-86400, 30 * 86400), 5 * 86400]), rng.randint(1, 4))
            for g in ("x", "y") for _ in range(300)]
    df = spark.createDataFrame(data, "g STRING, v LONG, w LONG")
    got = {r.g: r for r in nearest_rank_quantiles(df, "g", "v", "w", [(1, 2), (9, 10)]).collect()}
    for g in ("x", "y"):
        vals = sorted(v for gg, v, w in data if gg == g for _ in range(w))
        n = len(vals)
        for (num, den), q in (((1, 2), got[g].q1_2), ((9, 10), got[g].q9_10)):
            exact = brute_quantile(vals, num, den)
            below = [v for v in vals if v < exact]
            cands = [exact] + ([max(below)] if below else [])
            best = min(abs(sum(1 for v in vals if v <= c) * den - n * num) for c in cands)
            assert abs(sum(1 for v in vals if v <= q) * den - n * num) == best
