"""Approximate and robust statistics of the meter feed.

Sketches run as ordinary aggregate functions with map-side partial
aggregation: HyperLogLog++ for distinct counts and the Greenwald-Khanna
style percentile sketch for quantiles.  Their state is fixed-size per group,
so a hot meter does not grow it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterseries.functions.clock import local_day_start


def approx_distinct_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct meters per local day: ``day_start, n_distinct`` (HLL++, relative sd ``rsd``)."""
    return (readings.withColumn("day_start", local_day_start("timestamp")).groupBy("day_start")
            .agg(F.approx_count_distinct("entity_id", rsd).cast("double").alias("n_distinct")))


def approx_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile per meter with exact ``n``.

    ``percentile_approx`` with accuracy A has rank error at most n / A.
    """
    return (current.groupBy("entity_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("value", [0.5, 0.95], accuracy).alias("_q"))
            .select("entity_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def heavy_meters(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Meters holding at least ``share`` of the feed: ``entity_id, n_approx, share``.

    One scan: a hash aggregation counts rows per meter (partial counts are
    combined map-side, so a hot meter adds one row per task to the
    shuffle).  The feed total is the sum of those counts, a one-row table
    joined back by broadcast.  The counts are exact, which is within any
    tolerance an approximate answer would be held to.
    """
    per_meter = readings.groupBy("entity_id").agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(1))
    total = per_meter.agg(F.sum("_n").alias("_total")).withColumn("_k", F.lit(1))
    return (per_meter.join(F.broadcast(total), "_k")
            .where(F.col("_n") >= F.lit(share) * F.col("_total"))
            .select("entity_id", F.col("_n").cast("double").alias("n_approx"),
                    (F.col("_n") / F.col("_total")).alias("share")))


def exact_median(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Exact median of ``value`` per ``by`` group (mean of the two middle values for even counts).

    Equal values are counted first, so a frequent value is one row.  The
    values are cut into about 1.5% wide ranges (``asinh`` of the absolute
    value, with its sign, keeps their order).  Running counts over the ranges tell which
    ranges hold the middle ranks, and only the values of those are ranked.
    """
    counts = (df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_range", F.floor(F.signum("_v") * F.asinh(F.abs("_v")) * 64)))
    ranges = counts.groupBy(*by, "_range").agg(F.sum("_n").alias("_in"))
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("_in").over(Window.partitionBy(*by))
    middle = (ranges.select(*by, "_range", "_in", F.coalesce(F.sum("_in").over(before), F.lit(0)).alias("_before"),
                            F.floor((total + 1) / 2).alias("_lo"), F.ceil((total + 1) / 2).alias("_hi"))
              .where((F.col("_before") < F.col("_hi")) & (F.col("_before") + F.col("_in") >= F.col("_lo"))).drop("_in"))
    within = Window.partitionBy(*by, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    last = F.col("_before") + F.sum("_n").over(within)
    ranked = counts.join(middle, [*by, "_range"]).withColumn("_last", last)
    holds = [((F.col("_last") - F.col("_n") < F.col(r)) & (F.col(r) <= F.col("_last"))).cast("int") for r in ("_lo", "_hi")]
    return (ranked.withColumn("_times", holds[0] + holds[1]).where("_times > 0")
            .groupBy(*by).agg((F.sum(F.col("_v") * F.col("_times")) / 2).alias("median")))


def robust_anomalies(current: DataFrame, k: float = 10.0) -> DataFrame:
    """Readings more than ``k`` median absolute deviations from their meter's median.

    Medians are exact (mean of the two middle values for even n) and
    computed by :func:`exact_median`, so a meter holding a large share of
    the feed is ranked across many tasks.
    """
    med = exact_median(current, ["entity_id"], "value").withColumnRenamed("median", "med")
    dev = current.join(med, "entity_id").withColumn("_ad", F.abs(F.col("value") - F.col("med")))
    mad = exact_median(dev, ["entity_id"], "_ad").withColumnRenamed("median", "mad")
    return (dev.join(mad, "entity_id").where((F.col("mad") > 0) & (F.col("_ad") > k * F.col("mad")))
            .select("id", "entity_id", "timestamp", "value",
                    ((F.col("value") - F.col("med")) / F.col("mad")).alias("score")))
