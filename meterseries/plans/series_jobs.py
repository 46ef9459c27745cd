"""Jobs over the raw meter feed as series: slices, numbering, positional arithmetic.

Each job takes a SparkSession and the warehouse folder that holds the
metering tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterseries.operators.arithmetic import align_by_position, series_add, series_minus, time_aligned_add
from meterseries.operators.current import CURRENT_DAY_VALUES_SQL, current_day_values
from meterseries.operators.position import with_position
from meterseries.operators.slices import (filter_entity, filter_time_range, project_column,
                                          read_literal_slices, select_rooms)
from meterseries.operators.summary import preview, series_count, series_extent, sort_series
from meterseries.sources.tables import read_day_values, read_rooms, scan_readings

# January 2025 in local time (UTC+8), as epoch milliseconds: start inclusive, end exclusive.
JANUARY_START_MS = 1735660800000
JANUARY_END_MS = 1738339200000
# February 2025 in local time.
FEBRUARY_START_MS = 1738339200000
FEBRUARY_END_MS = 1740758400000

# The three central-plant meters combined by the flagship sum, in operand order.
PLANT_ROOMS = ("0001", "0002", "0003")

# Reference SQL (DuckDB dialect) for the jobs below, used to check the DataFrame plans.
_GOOD = r"regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')"
_PARSED = f"CASE WHEN {_GOOD} THEN CAST(trim(value) AS DOUBLE) END"

_PLANT_OPERANDS_SQL = f"""
WITH specs(operand, entity_id) AS (VALUES (0, '0001'), (1, '0002'), (2, '0003')),
idx AS (
  SELECT operand, {_PARSED} AS v,
         row_number() OVER (PARTITION BY operand ORDER BY "timestamp", id, value NULLS FIRST) AS pos
  FROM readings JOIN specs USING (entity_id)
  WHERE "timestamp" >= 1735660800000 AND "timestamp" < 1738339200000
)"""

PLANT_SUM_SQL = _PLANT_OPERANDS_SQL + """
SELECT pos, CASE WHEN count(v) = 3 THEN list_reduce(list(v ORDER BY operand), lambda a, b: a + b) END AS value
FROM idx GROUP BY pos HAVING count(*) = 3"""

PLANT_DIFFERENCE_SQL = _PLANT_OPERANDS_SQL + """
SELECT pos, CASE WHEN count(v) = 3 THEN list_reduce(list(v ORDER BY operand), lambda a, b: a - b) END AS value
FROM idx GROUP BY pos HAVING count(*) = 3"""

PLANT_SUM_PREVIEW_SQL = PLANT_SUM_SQL + " ORDER BY pos LIMIT 50"

PAIRED_PLANT_METERS_SQL = """
WITH idx AS (
  SELECT entity_id, value, row_number() OVER (PARTITION BY entity_id ORDER BY "timestamp", id, value NULLS FIRST) AS pos
  FROM readings WHERE entity_id IN ('0002', '0003')
    AND "timestamp" >= 1735660800000 AND "timestamp" < 1738339200000
)
SELECT l.pos, l.value AS left_value, r.value AS right_value
FROM idx l JOIN idx r ON l.pos = r.pos AND l.entity_id = '0002' AND r.entity_id = '0003'"""

JANUARY_SLICES_SQL = """
WITH specs AS (
  SELECT 0 AS operand, '0001' AS entity_id
  UNION ALL SELECT 1, (SELECT min(entity_id) FROM readings WHERE length(entity_id) = 13)
  UNION ALL SELECT 2, '0001'
)
SELECT s.operand, r.id, r.value, r."timestamp" FROM readings r JOIN specs s ON r.entity_id = s.entity_id
WHERE r."timestamp" >= 1735660800000 AND r."timestamp" < 1738339200000"""

POSITIONS_BY_ENTITY_SQL = """
SELECT entity_id, row_number() OVER (PARTITION BY entity_id ORDER BY "timestamp", id, value NULLS FIRST) AS pos,
       id, "timestamp", value
FROM readings"""

JANUARY_COUNTS_SQL = """
SELECT entity_id, count(*) AS n FROM readings
WHERE "timestamp" >= 1735660800000 AND "timestamp" < 1738339200000 GROUP BY entity_id"""

DAILY_EXTENTS_SQL = """
SELECT entity_id, count(*) AS total, min("timestamp") AS range_from, max("timestamp") AS range_to
FROM day_values GROUP BY entity_id"""

DAILY_IN_ORDER_SQL = """
SELECT entity_id, "timestamp", id, value, last_update FROM day_values ORDER BY entity_id, "timestamp", id"""

PLANT_INTAKE_READINGS_SQL = "SELECT * FROM readings WHERE entity_id IN ('0001', '0002')"

FEBRUARY_READINGS_SQL = 'SELECT * FROM readings WHERE "timestamp" >= 1738339200000 AND "timestamp" < 1740758400000'

VALUE_TEXTS_SQL = "SELECT id, value FROM readings"

ALL_READINGS_SQL = "SELECT * FROM readings"

PLANT_BUILDING_READINGS_SQL = """
SELECT r.id, r.entity_id, r.value, r."timestamp", m.floor_id, m.room_name
FROM readings r JOIN rooms m ON r.entity_id = m.room_id
WHERE m.build_id = (SELECT build_id FROM rooms WHERE room_id = '0001')"""

BUILDING_POSITION_SUMS_SQL = f"""
WITH ops AS (
  SELECT build_id, room_id, row_number() OVER (PARTITION BY build_id ORDER BY room_id) - 1 AS operand,
         count(*) OVER (PARTITION BY build_id) AS n
  FROM rooms
), idx AS (
  SELECT o.build_id, o.operand, o.n, {_PARSED} AS v,
         row_number() OVER (PARTITION BY o.build_id, o.operand ORDER BY d."timestamp", d.id, d.value NULLS FIRST) AS pos
  FROM day_values d JOIN ops o ON d.entity_id = o.room_id
)
SELECT build_id, pos,
       CASE WHEN count(v) = count(*) THEN list_reduce(list(v ORDER BY operand), lambda a, b: a + b) END AS value
FROM idx GROUP BY build_id, pos, n HAVING count(*) = n"""

PLANT_SUM_BY_DAY_SQL = "WITH " + CURRENT_DAY_VALUES_SQL + """
, ops(operand, entity_id) AS (VALUES (0, '0001'), (1, '0002'), (2, '0003'))
SELECT "timestamp", list_reduce(list(value ORDER BY operand), lambda a, b: a + b) AS value
FROM day_good JOIN ops USING (entity_id) GROUP BY "timestamp" HAVING count(*) = 3"""


def series_order() -> tuple:
    """Numbering order of a series: time, then row id, then value text (NULL first) for corrections."""
    return "timestamp", "id", F.col("value").asc_nulls_first()


def numbered_operands(readings: DataFrame, specs: list[tuple[str, int, int]]) -> DataFrame:
    """``operand, pos, value`` for a literal list of ``(entity_id, start_ms, end_ms)`` specs."""
    sliced = read_literal_slices(readings, specs)
    return with_position(sliced.select("operand", "id", "timestamp", "value"),
                         by=("operand",), order_by=series_order()).select("operand", "pos", "value")


def _plant_specs() -> list[tuple[str, int, int]]:
    return [(e, JANUARY_START_MS, JANUARY_END_MS) for e in PLANT_ROOMS]


def plant_sum(spark: SparkSession, root: str) -> DataFrame:
    """Combined January consumption of the three plant meters, reading by reading: ``pos, value``."""
    indexed = numbered_operands(scan_readings(spark, root), _plant_specs())
    return series_add(indexed, len(PLANT_ROOMS))


def plant_difference(spark: SparkSession, root: str) -> DataFrame:
    """First plant meter minus the second minus the third, by position: ``pos, value``."""
    indexed = numbered_operands(scan_readings(spark, root), _plant_specs())
    return series_minus(indexed, len(PLANT_ROOMS))


def plant_sum_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first 50 positions of the plant sum, ascending."""
    return preview(plant_sum(spark, root), 50, "pos")


def paired_plant_meters(spark: SparkSession, root: str) -> DataFrame:
    """Meters 0002 and 0003 in January paired by position: ``pos, left_value, right_value``."""
    specs = [("0002", JANUARY_START_MS, JANUARY_END_MS), ("0003", JANUARY_START_MS, JANUARY_END_MS)]
    indexed = numbered_operands(scan_readings(spark, root), specs)
    left = indexed.where("operand = 0")
    right = indexed.where("operand = 1")
    return align_by_position(left, right)


def january_slices(spark: SparkSession, root: str) -> DataFrame:
    """Three January slices in one scan: meter 0001, the first 13-digit meter, and 0001 again.

    The 13-digit meter is the smallest such id found in the feed, chosen by a
    one-row aggregate before the slices are read.
    """
    readings = scan_readings(spark, root)
    first_long = readings.where(F.length("entity_id") == 13).agg(F.min("entity_id").alias("e")).first()["e"]
    specs = [(e, JANUARY_START_MS, JANUARY_END_MS) for e in ("0001", first_long, "0001")]
    return read_literal_slices(readings, specs).select("operand", "id", "value", "timestamp")


def positions_by_entity(spark: SparkSession, root: str) -> DataFrame:
    """Every reading numbered 1..n within its meter in time order: ``entity_id, pos, id, timestamp, value``."""
    readings = scan_readings(spark, root).select("entity_id", "id", "timestamp", "value")
    return with_position(readings, by=("entity_id",), order_by=series_order()) \
        .select("entity_id", "pos", "id", "timestamp", "value")


def january_counts(spark: SparkSession, root: str) -> DataFrame:
    """Readings per meter in January: ``entity_id, n``."""
    return series_count(filter_time_range(scan_readings(spark, root), JANUARY_START_MS, JANUARY_END_MS))


def daily_extents(spark: SparkSession, root: str) -> DataFrame:
    """Chart metadata of each daily series: ``entity_id, total, range_from, range_to``."""
    return series_extent(read_day_values(spark, root))


def daily_in_order(spark: SparkSession, root: str) -> DataFrame:
    """All daily rows ordered by entity, time and id."""
    dv = read_day_values(spark, root).select("entity_id", "timestamp", "id", "value", "last_update")
    return sort_series(dv, ("entity_id", "timestamp", "id"))


def plant_intake_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings of meters 0001 and 0002, by exact id."""
    return filter_entity(scan_readings(spark, root), "0001", "0002")


def february_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings taken in February 2025 (local), start inclusive, end exclusive."""
    return filter_time_range(scan_readings(spark, root), FEBRUARY_START_MS, FEBRUARY_END_MS)


def value_texts(spark: SparkSession, root: str) -> DataFrame:
    """The value column as stored, with the row id: ``id, value``."""
    return project_column(scan_readings(spark, root), "value", ("id",))


def all_readings(spark: SparkSession, root: str) -> DataFrame:
    """The readings table with its declared schema."""
    return scan_readings(spark, root)


def plant_building_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings of every room in the building of room 0001, with floor and room name."""
    rooms = read_rooms(spark, root)
    row = rooms.where(F.col("room_id") == "0001").select("build_id").first()
    build_id = row["build_id"] if row else None
    return select_rooms(scan_readings(spark, root), rooms, build_id)


def building_position_sums(spark: SparkSession, root: str) -> DataFrame:
    """One positional sum per building over its rooms' daily series: ``build_id, pos, value``.

    Operands are each building's rooms in room-id order; all buildings are
    computed in one job, grouped by ``build_id``.
    """
    rooms = read_rooms(spark, root).select("build_id", F.col("room_id").alias("entity_id"))
    order = Window.partitionBy("build_id").orderBy("entity_id")
    operands = rooms.withColumn("operand", (F.row_number().over(order) - 1).cast("int"))
    n = rooms.groupBy("build_id").agg(F.count(F.lit(1)).alias("n"))
    daily = read_day_values(spark, root).select("entity_id", "id", "timestamp", "value")
    indexed = with_position(daily.join(operands, "entity_id", "inner"),
                            by=("build_id", "operand"), order_by=series_order())
    return series_add(indexed.select("build_id", "operand", "pos", "value"), n, by=("build_id",))


def plant_sum_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Current daily values of 0001, 0002 and 0003 added day by day: ``timestamp, value``."""
    return time_aligned_add(current_day_values(read_day_values(spark, root)), PLANT_ROOMS)
