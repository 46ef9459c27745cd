"""Daily forecasts for rooms, floors, buildings and projects that add up at every level.

Every unit is first forecast by itself.  Then the forecasts are reconciled:
among all values in which a floor, building or project is the sum of its
rooms, those closest to the first forecasts are taken, in least squares with
the weight of a unit being one over its number of rooms.

On a tree, that needs no equation solver.  Going up, each unit's best total
given only what lies beneath it is a weighted mean of its own forecast and the
sum of its children's best totals.  Going down, what a unit's final total
differs from that sum is shared among the children by their number of rooms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from meterseries.functions.clock import DAY_MS, local_day_start
from meterseries.operators.current import current_day_values
from meterseries.plans.models import HOLDOUT_START_MS, forecast_errors, seasonal_forecast
from meterseries.sources.tables import read_day_values, read_rooms
from meterseries.workspace import checkpoint_root

PATH = ["project_id", "build_id", "floor_id", "room_id"]
FORECAST_DAYS = 28


def _units(df: DataFrame, *columns: str) -> DataFrame:
    """Each room's row once for the room, its floor, building and project; ids below the unit are NULL."""
    levels = [F.struct(*(F.col(c) if i <= depth else F.lit(None).cast("string").alias(c) for i, c in enumerate(PATH)))
              for depth in range(len(PATH))]
    return df.select(F.explode(F.array(*levels)).alias("_u"), *columns).select("_u.*", *columns)


def unit_forecasts(current_daily: DataFrame, rooms: DataFrame, start_ms: int = HOLDOUT_START_MS, days: int = FORECAST_DAYS,
                   min_train_rows: int = 28) -> DataFrame:
    """A forecast of every unit by itself: the path, ``timestamp, n_rooms, base``.

    Learns from values before ``start_ms`` only.  Where rooms lack a value,
    the others stand in for them in the unit's energy of that day.
    """
    train = current_daily.where(F.col("timestamp") < start_ms).select(F.col("entity_id").alias("room_id"), "timestamp", "value")
    enough = train.groupBy("room_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_train_rows).select("room_id")
    known = rooms.select(*PATH).join(enough, "room_id", "left_semi")
    units = _units(known).groupBy(*PATH).agg(F.count(F.lit(1)).alias("n_rooms"))
    one_a_day = (train.join(known, "room_id").groupBy(*PATH, local_day_start("timestamp").alias("timestamp"))
                 .agg(F.avg("value").alias("value")))
    energy = (_units(one_a_day, "timestamp", "value").groupBy(*PATH, "timestamp")
              .agg(F.sum("value").alias("_sum"), F.count("value").alias("_rooms")))
    name = F.to_json(F.struct(*PATH)).alias("entity_id")
    same = [F.col(f"e.{c}").eqNullSafe(F.col(f"u.{c}")) for c in PATH]
    scaled = energy.alias("e").join(units.alias("u"), same).select(
        F.to_json(F.struct(*(F.col(f"u.{c}") for c in PATH))).alias("entity_id"), "timestamp",
        (F.col("_sum") * F.col("n_rooms") / F.col("_rooms")).alias("value"))
    coming = F.explode(F.sequence(F.lit(start_ms), F.lit(start_ms + (days - 1) * DAY_MS), F.lit(DAY_MS))).alias("timestamp")
    wanted = units.select(*PATH, "n_rooms", name, coming)
    checkpoint_root(current_daily.sparkSession)
    series = scaled.unionByName(wanted.select("entity_id", "timestamp", F.lit(None).cast("double").alias("value"))).checkpoint()
    found = seasonal_forecast(series, start_ms, min_train_rows=1)
    return wanted.join(found, ["entity_id", "timestamp"]).select(*PATH, "timestamp", "n_rooms", F.col("forecast").alias("base"))


def reconcile(units: DataFrame) -> DataFrame:
    """Forecasts that add up: the path, ``timestamp, base, forecast`` for each row of :func:`unit_forecasts`.

    All rows of a project's day meet in one shuffle.  There, window sums go up
    from the rooms to the project and down again.
    """
    project, building, floor = (Window.partitionBy(*PATH[:depth], "timestamp") for depth in (1, 2, 3))
    no_building, no_floor, no_room = (F.col(c).isNull() for c in PATH[1:])

    def own(column: str, unit: Column, among: WindowSpec) -> Column:
        """What the row of the unit itself says, for all rows beneath it."""
        return F.max(F.when(unit, F.col(column))).over(among)

    rows = units.select("*", *(own(column, unit, among).alias(f"_{column}_{name}") for column in ("base", "n_rooms")
                               for name, unit, among in (("p", no_building, project), ("b", ~no_building & no_floor, building),
                                                         ("f", ~no_floor & no_room, floor)))).where(~no_room)
    # Up: best totals of floors, buildings and projects.  A unit's total stands in each of its rooms' rows, so it is divided.
    up = (("f", floor, F.col("base"), 1), ("b", building, F.col("_best_f") / F.col("_n_rooms_f"), 2),
          ("p", project, F.col("_best_b") / F.col("_n_rooms_b"), 3))
    for name, among, part, levels in up:
        rows = rows.withColumn(f"_sum_{name}", F.sum(part).over(among)).withColumn(
            f"_best_{name}", (levels * F.col(f"_sum_{name}") + F.col(f"_base_{name}")) / (levels + 1))
    # Down: what a final total adds to the sum beneath it goes to the rooms in equal parts.
    more = [(F.col("_best_p") - F.col("_sum_p")) / F.col("_n_rooms_p")]
    for name in ("b", "f"):
        more.append((F.col(f"_best_{name}") - F.col(f"_sum_{name}")) / F.col(f"_n_rooms_{name}") + more[-1])
    rooms = rows.select(*PATH, "timestamp", (F.col("base") + more[-1]).alias("forecast"),
                        *(F.col(f"_base_{name}").alias(f"_{depth}") for depth, name in enumerate("pbf")), F.col("base").alias("_3"))
    unit_rows = _units(rooms, "timestamp", "forecast", "_0", "_1", "_2", "_3")
    base = F.when(F.col(PATH[3]).isNotNull(), F.col("_3")).when(F.col(PATH[2]).isNotNull(), F.col("_2")) \
        .when(F.col(PATH[1]).isNotNull(), F.col("_1")).otherwise(F.col("_0"))
    return unit_rows.groupBy(*PATH, "timestamp").agg(F.max(base).alias("base"), F.sum("forecast").alias("forecast"))


def hierarchy_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast the four weeks from 2025-06-03 for every room, floor, building and project, so that they add up."""
    return reconcile(unit_forecasts(current_day_values(read_day_values(spark, root)), read_rooms(spark, root)))


def hierarchy_forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute error of the reconciled room forecasts, next to that of the same-weekday baseline."""
    current = current_day_values(read_day_values(spark, root))
    rooms = hierarchy_forecast(spark, root).where("room_id is not null")
    return forecast_errors(current, rooms.select(F.col("room_id").alias("entity_id"), "timestamp", "forecast"))
