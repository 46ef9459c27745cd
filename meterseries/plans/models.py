"""Learned models: daily energy forecasts and node-run duration prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterseries.functions.clock import DAY_MS, LOCAL_OFFSET_MS
from meterseries.operators.current import current_day_values
from meterseries.operators.flows import flow_inputs_raw, latest_flows
from meterseries.operators.runs import with_status
from meterseries.functions.clock import parse_wall
from meterseries.sources.tables import read_day_values, read_flow_docs, read_node_runs

# Start of the forecast holdout: 2025-06-03 00:00 local (UTC+8), in epoch ms.
HOLDOUT_START_MS = 1748880000000


def _weekday(c: str = "timestamp"):
    return F.pmod(F.floor((F.col(c) + F.lit(LOCAL_OFFSET_MS)) / F.lit(DAY_MS)), F.lit(7)).cast("int")


def seasonal_forecast(current_daily: DataFrame, holdout_start_ms: int = HOLDOUT_START_MS,
                      half_life_days: float = 21.0, min_train_rows: int = 28) -> DataFrame:
    """Forecast held-out days as the weighted mean of the room's training values on the same weekday.

    All training rows count; a value's weight halves every ``half_life_days``.

    Trains only on rows before ``holdout_start_ms``; the held-out values are
    never read.  Rooms with fewer than ``min_train_rows`` training rows are
    not forecast; a weekday without training values falls back to the weighted
    mean of all the room's training values.  Returns ``entity_id, timestamp, forecast``.
    """
    train = current_daily.where(F.col("timestamp") < holdout_start_ms).withColumn("wd", _weekday())
    target = current_daily.where(F.col("timestamp") >= holdout_start_ms).select(
        "entity_id", "timestamp").withColumn("wd", _weekday())
    n_train = train.groupBy("entity_id").agg(F.count(F.lit(1)).alias("_n"))
    age = (F.lit(holdout_start_ms) - F.col("timestamp")) / F.lit(DAY_MS)
    weighted = train.where(F.col("value").isNotNull()).withColumn("_w", F.pow(F.lit(0.5), age / F.lit(half_life_days)))
    mean = F.try_divide(F.sum(F.col("_w") * F.col("value")), F.sum("_w"))
    profile = weighted.groupBy("entity_id", "wd").agg(mean.alias("_wd_mean"))
    level = weighted.groupBy("entity_id").agg(mean.alias("_level"))
    return (target.join(n_train.where(F.col("_n") >= min_train_rows), "entity_id", "left_semi")
            .join(profile, ["entity_id", "wd"], "left").join(level, "entity_id", "left")
            .select("entity_id", "timestamp", F.coalesce("_wd_mean", "_level").alias("forecast")))


def same_weekday_baseline(current_daily: DataFrame, holdout_start_ms: int = HOLDOUT_START_MS) -> DataFrame:
    """The baseline: the room's last training value on the same weekday."""
    train = current_daily.where(F.col("timestamp") < holdout_start_ms).withColumn("wd", _weekday())
    last = train.groupBy("entity_id", "wd").agg(F.max_by("value", "timestamp").alias("baseline"))
    target = current_daily.where(F.col("timestamp") >= holdout_start_ms).select(
        "entity_id", "timestamp").withColumn("wd", _weekday())
    return target.join(last, ["entity_id", "wd"], "inner").select("entity_id", "timestamp", "baseline")


def forecast_errors(current_daily: DataFrame, forecasts: DataFrame,
                    holdout_start_ms: int = HOLDOUT_START_MS) -> DataFrame:
    """Mean absolute error of the model and of the baseline over the forecast rows: ``n, model_mae, baseline_mae``."""
    actual = current_daily.where(F.col("timestamp") >= holdout_start_ms).select("entity_id", "timestamp", "value")
    base = same_weekday_baseline(current_daily, holdout_start_ms)
    j = forecasts.join(actual, ["entity_id", "timestamp"]).join(base, ["entity_id", "timestamp"], "left")
    return j.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("forecast") - F.col("value"))).alias("model_mae"),
                 F.avg(F.abs(F.col("baseline") - F.col("value"))).alias("baseline_mae"))


def daily_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of each room's current daily values in the holdout weeks."""
    return seasonal_forecast(current_day_values(read_day_values(spark, root)))


def daily_forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """Held-out mean absolute error of the daily forecast and of the same-weekday baseline."""
    cur = current_day_values(read_day_values(spark, root))
    return forecast_errors(cur, seasonal_forecast(cur))


def run_features(runs: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per finished run: node type, input count, recorded input rows, duration in seconds."""
    fin = with_status(runs).where(F.col("status").isin("SUCCESS", "FAILED"))
    w = Window.partitionBy("run_id").orderBy(F.col("reported_at").desc_nulls_last())
    one = fin.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    dur = F.timestamp_diff("SECOND", parse_wall("start_at"), parse_wall("end_at"))
    inputs = (flow_inputs_raw(latest, ("source", "operator", "sink")).where(F.col("out").isNotNull())
              .groupBy("context_id", "node_id")
              .agg(F.count(F.lit(1)).alias("n_inputs"),
                   F.sum(F.col("out.chart.fetch_strategy.total").try_cast("long")).alias("input_rows")))
    return (one.select("run_id", "context_id", "node_id", "node_type", "status", dur.alias("duration_s"))
            .where(F.col("duration_s").isNotNull())
            .join(inputs, ["context_id", "node_id"], "left")
            .select("run_id", "node_type", "status", F.coalesce("n_inputs", F.lit(0)).cast("double").alias("n_inputs"),
                    F.coalesce("input_rows", F.lit(0)).cast("double").alias("input_rows"),
                    F.col("duration_s").cast("double").alias("duration_s")))


def run_duration_model(spark: SparkSession, root: str, test_fraction: float = 0.25) -> DataFrame:
    """Fit a linear regression of run duration on node type and inputs; predict held-out runs.

    Node type is one-hot encoded next to the input count and the recorded
    input rows.  On the run log a linear fit matched boosted trees on
    held-out runs and did not overfit small logs, at a fraction of the cost.

    Runs are split by a hash of ``run_id`` (stable across reruns).  Returns
    ``run_id, node_type, n_inputs, input_rows, duration_s, predicted_s, split``
    for every finished run.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    feats = run_features(read_node_runs(spark, root), latest_flows(read_flow_docs(spark, root)))
    bucket = F.pmod(F.xxhash64("run_id"), F.lit(1000)) < int(test_fraction * 1000)
    data = feats.withColumn("split", F.when(bucket, "test").otherwise("train"))
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="node_type", outputCol="_type_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_type_ix"], outputCols=["_type_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["_type_vec", "n_inputs", "input_rows"], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="duration_s", predictionCol="predicted_s",
                         regParam=0.01),
    ])
    model = pipe.fit(data.where(F.col("split") == "train"))
    return model.transform(data).select("run_id", "node_type", "n_inputs", "input_rows", "duration_s",
                                        "predicted_s", "split")
