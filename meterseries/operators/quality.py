"""Data-quality checks on the meter feed and stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterseries.functions.clock import epoch_ms
from meterseries.functions.values import bad_reason, format_value, is_good, parse_value


def quarantine_bad_values(readings: DataFrame) -> DataFrame:
    """Rows whose value text is not a number, with ``reason`` ('null', 'empty', 'not_a_number')."""
    return (readings.withColumn("reason", bad_reason("value")).where(F.col("reason").isNotNull())
            .select("id", "entity_id", "value", "timestamp", "reason"))


def parse_values(readings: DataFrame) -> DataFrame:
    """Each distinct value text (NULL included) with its row count and parsed double."""
    return (readings.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
            .select("value", "n", parse_value("value").alias("parsed")))


def orphan_readings(readings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Meters that report readings but are no room: ``entity_id, n_rows, first_ts, last_ts``.

    Readings are aggregated per meter first, so the anti-join sees one row
    per meter instead of the feed.
    """
    per_meter = readings.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return per_meter.join(rooms.select(F.col("room_id").alias("entity_id")), "entity_id", "left_anti")


def padded_id_variants(readings: DataFrame, rooms: DataFrame) -> DataFrame:
    """For each meter id that is no room, the room it probably means.

    The candidate is the room whose id equals the trimmed text, else (for
    all-digit text) the smallest all-digit room id with the same integer value.
    """
    per_meter = readings.groupBy("entity_id").agg(F.count(F.lit(1)).alias("_n"))
    ids = rooms.select("room_id")
    unmatched = per_meter.join(ids.withColumnRenamed("room_id", "entity_id"), "entity_id", "left_anti") \
        .withColumn("_t", F.trim("entity_id"))
    exact = unmatched.join(ids, F.col("_t") == F.col("room_id"), "left") \
        .groupBy("entity_id", "_t", "_n").agg(F.min("room_id").alias("_exact"))
    digit_rooms = ids.where(F.col("room_id").rlike("^[0-9]+$")) \
        .select("room_id", F.col("room_id").try_cast("decimal(38,0)").alias("_num"))
    numeric = exact.withColumn("_num", F.when(F.col("_t").rlike("^[0-9]+$"), F.col("_t").try_cast("decimal(38,0)")))
    by_value = numeric.join(digit_rooms, "_num", "left") \
        .groupBy("entity_id", "_n", "_exact").agg(F.min("room_id").alias("_by_value"))
    return by_value.select("entity_id", F.coalesce("_exact", "_by_value").alias("candidate_room_id"),
                           F.col("_n").alias("n_rows"))


def late_readings(readings: DataFrame, late_ms: int = 3_600_000) -> DataFrame:
    """Per meter: rows, rows stored more than ``late_ms`` after they were taken, the largest delay."""
    delay = epoch_ms("last_update") - F.col("timestamp")
    return (readings.withColumn("_d", delay).groupBy("entity_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("_d") > late_ms, 1)).alias("n_late"),
                 F.max("_d").alias("max_delay_ms"))
            .withColumn("share_late", F.col("n_late") / F.col("n_rows")))


def duplicate_versions(readings: DataFrame) -> DataFrame:
    """Reading ids seen more than once: rows, distinct versions, update span, whether the value changed.

    Rows are first collapsed to distinct whole rows with their copy count
    (a hash aggregation, NULLs equal to each other), then aggregated per id.
    Both steps combine map-side, and no distinct aggregate multiplies the
    rows.  A NULL value text counts as a value of its own.
    """
    versions = readings.groupBy(*readings.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("id").agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        F.min("last_update").alias("first_update"), F.max("last_update").alias("last_update"),
        F.min("value").alias("_lo"), F.max("value").alias("_hi"), F.count("value").alias("_texts"))
    changed = (F.col("_lo") != F.col("_hi")) | ((F.col("_texts") > 0) & (F.col("_texts") < F.col("n_distinct")))
    return per_id.where(F.col("n_rows") > 1).select(
        "id", F.col("n_rows").cast("long"), "n_distinct", "first_update", "last_update",
        F.coalesce(changed, F.lit(False)).alias("value_changed"))


def format_values(saved_series: DataFrame) -> DataFrame:
    """Each distinct double denoted by good stored text, with its JVM-style ``text``."""
    vals = saved_series.where(is_good("value")).select(parse_value("value").alias("value")).distinct()
    return vals.select("value", format_value("value").alias("text"))


def saved_series_summary(saved_series: DataFrame) -> DataFrame:
    """Per stored table: ``n_rows, max_pos, missing_pos, n_bad, total``."""
    good = is_good("value")
    return (saved_series.groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.max("pos").alias("max_pos"),
                 F.count_distinct(F.when((F.col("pos") >= 1), F.col("pos"))).alias("_present"),
                 F.count(F.when(~good, 1)).alias("n_bad"),
                 F.sum(F.when(good, parse_value("value"))).alias("total"))
            .select("table_name", "n_rows", "max_pos",
                    F.when(F.col("max_pos") >= 1, F.col("max_pos") - F.col("_present")).otherwise(0)
                    .cast("long").alias("missing_pos"),
                    "n_bad", "total"))
