"""Held-out accuracy of the models, and tolerances of the approximate statistics."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meterseries.operators.current import current_day_values, current_readings
from meterseries.plans import feed_jobs, models
from meterseries.sources.tables import read_day_values, scan_readings


def test_forecast_beats_same_weekday_baseline(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        cur = current_day_values(read_day_values(spark, os.path.join(data_dir, folder)))
        fc = models.seasonal_forecast(cur)
        err = models.forecast_errors(cur, fc).first()
        assert err.n > 0 and err.model_mae <= err.baseline_mae


def test_forecast_never_reads_held_out_values(spark, data_dir):
    cur = current_day_values(read_day_values(spark, os.path.join(data_dir, "sf0.01")))
    changed = cur.withColumn("value", F.when(F.col("timestamp") >= models.HOLDOUT_START_MS, F.lit(1e9))
                             .otherwise(F.col("value")))
    a = models.seasonal_forecast(cur).orderBy("entity_id", "timestamp").collect()
    b = models.seasonal_forecast(changed).orderBy("entity_id", "timestamp").collect()
    assert a == b


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_duration_model_beats_the_mean_on_held_out_runs(spark, data_dir, folder):
    out = models.run_duration_model(spark, os.path.join(data_dir, folder))
    train_mean = out.where("split = 'train'").agg(F.avg("duration_s")).first()[0]
    test = out.where("split = 'test'")
    err = test.agg(F.avg(F.abs(F.col("predicted_s") - F.col("duration_s"))).alias("m"),
                   F.avg(F.abs(F.lit(train_mean) - F.col("duration_s"))).alias("b"), F.count("*").alias("n")).first()
    assert err.n > 10 and err.m <= err.b


def test_approximate_distinct_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    approx = feed_jobs.distinct_meters_per_day(spark, root)
    exact = (scan_readings(spark, root).withColumn("day_start", F.col("timestamp") - F.pmod(F.col("timestamp") + 28800000, F.lit(86400000)))
             .groupBy("day_start").agg(F.count_distinct("entity_id").alias("exact")))
    rows = approx.join(exact, "day_start", "full").collect()
    assert rows and all(abs(r.n_distinct - r.exact) <= 0.05 * r.exact for r in rows)


def test_approximate_quantiles_within_rank_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    cur = current_readings(scan_readings(spark, root))
    q = {r.entity_id: r for r in feed_jobs.value_quantiles(spark, root).collect()}
    values = {}
    for r in cur.select("entity_id", "value").collect():
        values.setdefault(r.entity_id, []).append(r.value)
    for e, vs in values.items():
        vs.sort()
        n = len(vs)
        assert q[e].n == n
        for p, got in ((0.5, q[e].p50), (0.95, q[e].p95)):
            lo, hi = p * n - 0.01 * n, p * n + 0.01 * n
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert any(lo - 1 <= rk <= hi + 1 for rk in ranks), (e, p)


def test_heavy_meters_threshold(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    counts = scan_readings(spark, root).groupBy("entity_id").count()
    total = counts.agg(F.sum("count")).first()[0]
    heavy = {r.entity_id: r for r in feed_jobs.heavy_hitters(spark, root).collect()}
    for r in counts.collect():
        if r["count"] >= 0.01 * total:
            assert abs(heavy[r.entity_id].n_approx - r["count"]) <= 0.001 * total
        elif r["count"] < 0.009 * total:
            assert r.entity_id not in heavy


def test_exact_median_splits_hot_groups(spark):
    import random
    from meterseries.operators.stats import exact_median

    rnd = random.Random(3)
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(3001)] + [("hot", 7.0)] * 500
    rows += [("even", 1.0), ("even", 4.0), ("one", 2.5)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.median for r in exact_median(df, ["k"], "v").collect()}
    for key in ("hot", "even", "one"):
        vs = sorted(v for k, v in rows if k == key)
        n = len(vs)
        assert got[key] == (vs[(n - 1) // 2] + vs[n // 2]) / 2


def test_exact_median_of_values_of_any_size_and_sign(spark):
    import random
    import statistics

    from meterseries.operators.stats import exact_median

    rng = random.Random(5)
    groups = {k: [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 12) for _ in range(rng.randint(1, 40))] for k in range(60)}
    groups[60] = [-4.4e7, -6.164e7, -1.06376450e8, -2.1e8, -2.6e8]
    groups[61] = [0.0, -0.0, 1e-300, -1e300]
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k int, v double")
    got = {r.k: r.median for r in exact_median(df, ["k"], "v").collect()}
    assert got == {k: pytest.approx(statistics.median(vs), rel=1e-12) for k, vs in groups.items()}
