"""Level changes against every way to cut a series, and reconciled forecasts against a least-squares solver."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest

from meterseries.operators.levels import best_cuts, level_changes
from meterseries.plans import hierarchy


def plain_cuts(x: list[float], shortest: int, penalty: float) -> list[int]:
    best = None
    for k in range(len(x) // shortest):
        for cuts in combinations(range(shortest, len(x) - shortest + 1), k):
            edges = [0, *cuts, len(x)]
            if min(b - a for a, b in zip(edges, edges[1:])) >= shortest:
                cost = sum(float(np.var(x[a:b])) * (b - a) + penalty for a, b in zip(edges, edges[1:]))
                if best is None or (round(cost, 7), len(cuts), cuts) < best:
                    best = (round(cost, 7), len(cuts), cuts)
    return list(best[2])


def test_cuts_are_the_cheapest_of_all():
    rng = random.Random(2)
    for _ in range(150):
        x = [rng.choice([0.0, 0.0, 1.0, 2.0]) + (rng.random() if rng.random() < 0.3 else 0) for _ in range(rng.randint(3, 12))]
        assert best_cuts(np.array(x), 3, 0.5) == plain_cuts(x, 3, 0.5), x


def test_level_changes(spark):
    day = 86_400_000
    rows = [("a", i * day, 10.0 if i < 20 else 30.0) for i in range(40)] + [("a", 99 * day, 0.0), ("a", 98 * day, -5.0)]
    rows += [("steady", i * day, 7.0) for i in range(14)] + [("short", i * day, 7.0) for i in range(13)]
    rng = random.Random(1)
    rng.shuffle(rows)
    found = level_changes(spark.createDataFrame(rows, "entity_id string, timestamp long, value double")).collect()
    assert sorted((r.entity_id, r.segment, r.first_ts // day, r.last_ts // day, r.n_rows) for r in found) == [
        ("a", 1, 0, 19, 20), ("a", 2, 20, 39, 20), ("steady", 1, 0, 13, 14)]
    ratios = {(r.entity_id, r.segment): r.ratio for r in found}
    assert ratios["a", 1] is None and ratios["a", 2] == pytest.approx(3.0)
    assert next(r.level for r in found if r.segment == 2) == pytest.approx(30.0)


def test_reconciled_forecasts_are_the_least_squares_ones(spark):
    rng = random.Random(4)
    rooms = [("p", b, f, f"{b}{f}{r}") for b, f, n in (("b1", "1", 3), ("b1", "2", 1), ("b2", "1", 2)) for r in range(n)]
    units = sorted({room[:d] for room in rooms for d in range(1, 5)})
    inside = np.array([[float(room[:len(u)] == u) for room in rooms] for u in units])
    rows = [(*u, *[None] * (4 - len(u)), 0, int(n), rng.uniform(1, 50)) for u, n in zip(units, inside.sum(axis=1))]
    df = spark.createDataFrame(rows, "project_id string, build_id string, floor_id string, room_id string, timestamp long, "
                                     "n_rooms long, base double")
    got = {tuple(x for x in r[:4] if x is not None): r.forecast for r in hierarchy.reconcile(df).collect()}
    weight = 1 / np.sqrt(inside.sum(axis=1))
    leaves = np.linalg.lstsq(inside * weight[:, None], np.array([r[-1] for r in rows]) * weight, rcond=None)[0]
    assert got == {u: pytest.approx(v) for u, v in zip(units, inside @ leaves)}


def test_hierarchy_forecast_adds_up_and_beats_the_baseline(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = hierarchy.hierarchy_forecast(spark, root).toPandas()
    rooms = rows[rows.room_id.notna()]
    assert len(rows) == len(rows.drop_duplicates(hierarchy.PATH + ["timestamp"])) and rows.timestamp.nunique() == 28
    for depth in (1, 2, 3):
        key = hierarchy.PATH[:depth] + ["timestamp"]
        upper = rows[rows[hierarchy.PATH[depth - 1]].notna() & rows[hierarchy.PATH[depth]].isna()].set_index(key).forecast
        assert np.allclose(upper.sort_index(), rooms.groupby(key).forecast.sum().sort_index())
    errors = hierarchy.hierarchy_forecast_errors(spark, root).first()
    assert errors.n > 0 and errors.model_mae <= errors.baseline_mae
