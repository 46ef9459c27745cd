"""Energy rollups over current readings and current daily values.

All rollups are hash aggregations with map-side partial aggregation, so the
shuffle carries one partial row per key per task rather than the readings.
Joins to the room hierarchy are exact-text equi-joins; the hierarchy grows
with the number of rooms, so no broadcast is forced and adaptive execution
picks the strategy from the measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterseries.functions.clock import DAY_MS, hour_start, local_day_start, local_hour_of_day, local_month
from meterseries.functions.values import is_good, parse_value
from meterseries.operators.current import day_order, latest_per_key


def daily_rollup(current: DataFrame) -> DataFrame:
    """One row per (entity, local day): ``id`` (smallest), ``entity_id, timestamp, value, n_readings``."""
    return (current.withColumn("_day", local_day_start("timestamp"))
            .groupBy("entity_id", "_day")
            .agg(F.min("id").alias("id"), F.sum("value").alias("value"), F.count(F.lit(1)).alias("n_readings"))
            .select("id", "entity_id", F.col("_day").alias("timestamp"), "value", "n_readings"))


def hourly_rollup(current: DataFrame) -> DataFrame:
    """One row per (entity, hour): ``entity_id, hour_start, value, n, min_value, max_value``."""
    return (current.withColumn("hour_start", hour_start("timestamp"))
            .groupBy("entity_id", "hour_start")
            .agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("n"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value")))


def monthly_rollup(current: DataFrame) -> DataFrame:
    """One row per (entity, local calendar month 'YYYY-MM'): ``entity_id, month, value, n``."""
    return (current.withColumn("month", local_month("timestamp"))
            .groupBy("entity_id", "month")
            .agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("n")))


def hourly_load_profile(current: DataFrame) -> DataFrame:
    """Mean reading by local hour of day: ``entity_id, hour_of_day, n, mean_value``."""
    return (current.withColumn("hour_of_day", local_hour_of_day("timestamp"))
            .groupBy("entity_id", "hour_of_day")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_value")))


def room_coverage(current: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per room: current readings ``n``, ``first_ts``, ``last_ts`` and local days with data ``n_days``."""
    per_entity = (current.withColumn("_day", local_day_start("timestamp"))
                  .groupBy("entity_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_ts"),
                       F.max("timestamp").alias("last_ts"), F.count_distinct("_day").alias("n_days")))
    return (rooms.select(F.col("room_id")).join(
        per_entity.withColumnRenamed("entity_id", "room_id"), "room_id", "left")
        .select("room_id", F.coalesce("n", F.lit(0)).alias("n"), "first_ts", "last_ts",
                F.coalesce("n_days", F.lit(0)).alias("n_days")))


def with_rooms(current_daily: DataFrame, rooms: DataFrame) -> DataFrame:
    """Current daily rows joined to their room's place in the hierarchy (unknown meters drop out)."""
    r = rooms.select(F.col("room_id").alias("entity_id"), "floor_id", "build_id", "project_id")
    return current_daily.join(r, "entity_id", "inner")


def building_daily_totals(current_daily: DataFrame, rooms: DataFrame) -> DataFrame:
    """Daily energy per building: ``build_id, timestamp, value, n_rooms``."""
    return (with_rooms(current_daily, rooms).groupBy("build_id", "timestamp")
            .agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("n_rooms")))  # a room has one row a day


def floor_share(current_daily: DataFrame, rooms: DataFrame) -> DataFrame:
    """Each floor's share of its building's energy: ``build_id, floor_id, floor_total, share``."""
    floors = with_rooms(current_daily, rooms).groupBy("build_id", "floor_id") \
        .agg(F.sum("value").alias("floor_total"))
    building = F.sum("floor_total").over(Window.partitionBy("build_id"))
    return floors.select("build_id", "floor_id", "floor_total",
                         F.when(building != 0, F.col("floor_total") / building).alias("share"))


def hierarchy_rollup(current_daily: DataFrame, rooms: DataFrame) -> DataFrame:
    """Totals at floor (3), building (2), project (1) and overall (0) level in one ROLLUP over the rooms' totals."""
    totals = current_daily.groupBy("entity_id").agg(F.sum("value").alias("value"))
    out = (with_rooms(totals, rooms).rollup("project_id", "build_id", "floor_id")
           .agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("n_rooms"),
                F.grouping_id("project_id", "build_id", "floor_id").alias("_g")))
    level = (F.when(F.col("_g") == 0, 3).when(F.col("_g") == 1, 2).when(F.col("_g") == 3, 1).otherwise(0))
    return out.select(level.cast("int").alias("level"), "project_id", "build_id", "floor_id", "value", "n_rooms")


def top_rooms_per_building(current_daily: DataFrame, rooms: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` rooms of each building with the largest total: ``build_id, rank, room_id, total``."""
    totals = with_rooms(current_daily, rooms).groupBy("build_id", "entity_id") \
        .agg(F.sum("value").alias("total"))
    w = Window.partitionBy("build_id").orderBy(F.col("total").desc(), F.col("entity_id").asc())
    return (totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("build_id", "rank", F.col("entity_id").alias("room_id"), "total"))


def day_over_day_change(current_daily: DataFrame) -> DataFrame:
    """``entity_id, timestamp, value, prev_value, change`` with the value exactly one day earlier."""
    prev = current_daily.select("entity_id", (F.col("timestamp") + F.lit(DAY_MS)).alias("timestamp"),
                                F.col("value").alias("prev_value"))
    return (current_daily.select("entity_id", "timestamp", "value")
            .join(prev, ["entity_id", "timestamp"], "left")
            .withColumn("change", F.col("value") - F.col("prev_value")))


def rolling_mean(current_daily: DataFrame, days: int = 7) -> DataFrame:
    """Mean of the entity's current values over the ``days`` days ending at each row.

    A range frame over the timestamp, so missing days shrink the count
    instead of counting as zeros.  Each entity's daily series is bounded by
    the calendar span, so the per-entity window stays small.
    """
    w = Window.partitionBy("entity_id").orderBy("timestamp").rangeBetween(-(days - 1) * DAY_MS, 0)
    return current_daily.select("entity_id", "timestamp",
                                F.avg("value").over(w).alias("mean_7d"),
                                F.count(F.lit(1)).over(w).alias("n_days"))


def peak_day(current_daily: DataFrame) -> DataFrame:
    """Each entity's day of highest value (ties to the earliest day): ``entity_id, timestamp, value``."""
    best = F.min_by(F.struct("timestamp", "value"), F.struct(-F.col("value"), F.col("timestamp")))
    return current_daily.groupBy("entity_id").agg(best.alias("_b")) \
        .select("entity_id", F.col("_b.timestamp").alias("timestamp"), F.col("_b.value").alias("value"))


def day_gaps(day_values: DataFrame) -> DataFrame:
    """Runs of missing local days between each entity's first and last day.

    Days are distinct local-midnight timestamps; each gap between two
    consecutive present days is one run: ``entity_id, gap_start, gap_end, n_days``.
    """
    days = (day_values.where(F.pmod(F.col("timestamp") + F.lit(8 * 3_600_000), F.lit(DAY_MS)) == 0)
            .select("entity_id", "timestamp").distinct())
    w = Window.partitionBy("entity_id").orderBy("timestamp")
    nxt = days.withColumn("_next", F.lead("timestamp").over(w))
    return (nxt.where(F.col("_next") - F.col("timestamp") > DAY_MS)
            .select("entity_id", (F.col("timestamp") + F.lit(DAY_MS)).alias("gap_start"),
                    (F.col("_next") - F.lit(DAY_MS)).alias("gap_end"),
                    ((F.col("_next") - F.col("timestamp")) / F.lit(DAY_MS) - 1).cast("long").alias("n_days")))


def reconcile_daily(current: DataFrame, day_values_all: DataFrame) -> DataFrame:
    """Feed-rebuilt daily totals against delivered daily values, full outer by (entity, day).

    ``day_values_all`` holds one current daily row per key with ``value_num``
    (NULL when bad).
    """
    feed = (current.withColumn("timestamp", local_day_start("timestamp"))
            .groupBy("entity_id", "timestamp").agg(F.sum("value").alias("feed_value")))
    day = day_values_all.select("entity_id", "timestamp", F.col("value_num").alias("day_value"))
    return (feed.join(day, ["entity_id", "timestamp"], "full")
            .withColumn("diff", F.col("day_value") - F.col("feed_value"))
            .select("entity_id", "timestamp", "feed_value", "day_value", "diff"))


def delivered_daily(day_values: DataFrame) -> DataFrame:
    """The delivered value of each meter and local day: ``entity_id, day_start, value``.

    It is in the latest row for that day; if that row is bad, the day has no value.
    Rows that sit some hours after midnight count for their own day.
    """
    days = day_values.withColumn("day_start", local_day_start("timestamp"))
    return (latest_per_key(days, ["entity_id", "day_start"], day_order()).where(is_good("value"))
            .select("entity_id", "day_start", parse_value("value").alias("value")))


def filled_daily(day_values: DataFrame, readings_by_day: DataFrame, rooms: DataFrame) -> DataFrame:
    """Each room's daily series without missing days: ``room_id, day_start, value, source``.

    A room's series runs from the first to the last local day with a good
    delivered value.  ``source`` tells where a day's value is from:
    ``delivered`` (see :func:`delivered_daily`), ``feed`` (``readings_by_day``,
    see :func:`daily_rollup`) or ``none`` (NULL).
    """
    key = ["room_id", "day_start"]
    delivered = (delivered_daily(day_values).join(rooms.select(F.col("room_id").alias("entity_id")), "entity_id", "left_semi")
                 .select(F.col("entity_id").alias("room_id"), "day_start", F.col("value").alias("_delivered")))
    feed = readings_by_day.select(F.col("entity_id").alias("room_id"), F.col("timestamp").alias("day_start"),
                                  F.col("value").alias("_feed"))
    span = delivered.groupBy("room_id").agg(F.min("day_start").alias("_from"), F.max("day_start").alias("_to"))
    every_day = span.select("room_id", F.explode(F.sequence("_from", "_to", F.lit(DAY_MS))).alias("day_start"))
    return (every_day.join(delivered, key, "left").join(feed, key, "left")
            .select(*key, F.coalesce("_delivered", "_feed").alias("value"),
                    F.when(F.col("_delivered").isNotNull(), "delivered").when(F.col("_feed").isNotNull(), "feed")
                    .otherwise("none").alias("source")))
