"""Slices of the readings: by entity, by time range, by hierarchy, many at once.

Entity ids are compared as exact text: ``'0001'``, ``'01'``, ``'1'`` and
``' 0001'`` are four different meters.  Predicates are plain column
expressions, so Catalyst pushes them into the Parquet or JDBC scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def filter_entity(df: DataFrame, *entity_ids: str, column: str = "entity_id") -> DataFrame:
    """Keep rows whose entity id equals one of ``entity_ids`` exactly."""
    return df.where(F.col(column).isin(list(entity_ids)))


def time_range(start_ms: int | Column, end_ms: int | Column, closed: str = "left",
               column: str = "timestamp") -> Column:
    """Predicate for ``start <= t < end`` (``closed="left"``), or the other bound rules.

    ``closed`` is one of ``left`` (start inclusive, end exclusive), ``neither``
    (both exclusive, the daily filter's rule), ``both`` and ``right``.
    """
    t = F.col(column)
    s = start_ms if isinstance(start_ms, Column) else F.lit(start_ms)
    e = end_ms if isinstance(end_ms, Column) else F.lit(end_ms)
    lower = t >= s if closed in ("left", "both") else t > s
    upper = t <= e if closed in ("right", "both") else t < e
    if closed not in ("left", "right", "both", "neither"):
        raise ValueError(f"closed must be left, right, both or neither, not {closed!r}")
    return lower & upper


def filter_time_range(df: DataFrame, start_ms: int, end_ms: int, closed: str = "left",
                      column: str = "timestamp") -> DataFrame:
    """Keep rows with ``start_ms <= timestamp < end_ms`` (or the chosen bound rule)."""
    return df.where(time_range(start_ms, end_ms, closed, column))


def project_column(df: DataFrame, column: str = "value", keep: Sequence[str] = ("id",)) -> DataFrame:
    """Select ``column`` as text, exactly as stored, with the ``keep`` columns alongside."""
    return df.select(*keep, F.col(column).cast("string").alias(column))


SPEC_SCHEMA = T.StructType([
    T.StructField("operand", T.IntegerType(), False),
    T.StructField("entity_id", T.StringType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
])


def specs_frame(spark: SparkSession, specs: Iterable[tuple[str, int, int]]) -> DataFrame:
    """A specs table from ``(entity_id, start_ms, end_ms)`` triples, numbered 0, 1, ... in order."""
    rows = [(i, e, s, t) for i, (e, s, t) in enumerate(specs)]
    return spark.createDataFrame(rows, SPEC_SCHEMA)


def read_slices(readings: DataFrame, specs: DataFrame, by: Sequence[str] = (),
                closed: str = "left", small_specs: bool = False) -> DataFrame:
    """Every reading of every spec, tagged with the spec's ``operand`` (and ``by`` keys).

    One scan serves all operands: the readings are joined to the specs on the
    exact entity id and the range condition.  A repeated spec yields its rows
    again under its own operand.  ``small_specs=True`` broadcasts the specs;
    pass it only when their number is bounded (a literal list).  Otherwise
    Spark's adaptive execution picks the join from the measured size, and its
    skew handling splits a hot entity's partition.
    """
    s = specs.select(*by, "operand", F.col("entity_id").alias("_spec_entity"), "start_ms", "end_ms")
    if small_specs:
        s = F.broadcast(s)
    cond = (readings["entity_id"] == s["_spec_entity"]) & time_range(
        s["start_ms"], s["end_ms"], closed, "timestamp")
    return readings.join(s, cond, "inner").drop("_spec_entity", "start_ms", "end_ms")


def read_literal_slices(readings: DataFrame, specs: Sequence[tuple[str, int, int]],
                        closed: str = "left") -> DataFrame:
    """:func:`read_slices` for a literal spec list, with the union of the specs pushed into the scan.

    The entity list and the overall time span become scan predicates, so the
    Parquet reader skips row groups that no spec can use.
    """
    if not specs:
        raise ValueError("specs must not be empty; use read_slices with an empty specs table")
    spark = readings.sparkSession
    ids = sorted({e for e, _, _ in specs if e is not None})
    lo = min(s for _, s, _ in specs)
    hi = max(t for _, _, t in specs)
    pre = readings.where(F.col("entity_id").isin(ids) & time_range(lo, hi, "both"))
    return read_slices(pre, specs_frame(spark, specs), closed=closed, small_specs=True)


def select_entities(entities: DataFrame, project_id: str | None = None, build_id: str | None = None,
                    floor_id: str | None = None, room_id: str | None = None) -> DataFrame:
    """Rooms beneath a hierarchy path, as ``entity_id, name``.

    Each given level must match exactly; absent levels match anything, so a
    partial path selects every room beneath it.
    """
    cond = F.lit(True)
    for column, value in (("project_id", project_id), ("build_id", build_id),
                          ("floor_id", floor_id), ("room_id", room_id)):
        if value is not None:
            cond = cond & (F.col(column) == F.lit(value))
    return entities.where(cond).select(F.col("room_id").alias("entity_id"), F.col("room_name").alias("name"))


def select_rooms(readings: DataFrame, rooms: DataFrame, build_id: str) -> DataFrame:
    """Readings of every room of building ``build_id``, with the room's floor and name."""
    chosen = rooms.where(F.col("build_id") == F.lit(build_id)).select(
        F.col("room_id").alias("entity_id"), "floor_id", "room_name")
    return readings.join(chosen, "entity_id", "inner").select(
        "id", "entity_id", "value", "timestamp", "floor_id", "room_name")


def by_day(daily: DataFrame, entities: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """The daily filter: each chosen entity's daily rows strictly inside ``(start_ms, end_ms)``, in time order.

    ``entities`` holds ``entity_id`` (and optionally ``name``); both bounds
    are exclusive.  Rows are tagged ``tag_id = 'by_day'`` and come ordered by
    entity, time and id.  The daily table is not aggregated.
    """
    chosen = entities.select("entity_id").distinct()
    rows = daily.where(time_range(start_ms, end_ms, "neither")).join(chosen, "entity_id", "left_semi")
    return rows.withColumn("tag_id", F.lit("by_day")).orderBy("entity_id", "timestamp", "id")
