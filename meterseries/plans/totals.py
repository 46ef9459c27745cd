"""Stored hourly and daily totals of a landed feed, brought up to date batch by batch.

The totals lie beside the landed rows (see :mod:`meterseries.plans.ingest`),
below ``<table>/totals``.  A new batch of readings adds a step to both: the
days it touches, and the totals that it changes.  The current total of a
period is that of the newest step which has it.  Both become visible at once,
when the step's days are listed, so a job that fails halfway changes nothing.

A changed total is summed anew from the rows of its period, which the merge
has just written.  Adding differences to it would keep the rounding errors of
values that were corrected, such as spikes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterseries.functions.clock import hour_start, local_day_start
from meterseries.operators.current import CURRENT_READINGS_SQL, latest_per_key
from meterseries.plans.ingest import LANDED_DDL, add_step, days_of, ingest, read_clean, write_merged
from meterseries.sources.tables import scan_readings
from meterseries.workspace import new_location

KEYS = ["grain", "entity_id", "period_start"]
TOTALS_DDL = ("grain string, entity_id string, period_start long, old_value double, new_value double, old_n long, new_n long, "
              "step string")

# Reference SQL (DuckDB dialect): totals before and after, for periods whose pairs of id and value differ.
REFRESHED_TOTALS_SQL = """
WITH before AS (
  WITH readings AS (SELECT * FROM main.readings WHERE last_update IS NULL OR epoch_ms(last_update) < 1750780800000),
  """ + CURRENT_READINGS_SQL + """ SELECT * FROM cur_good
), after AS (
  WITH """ + CURRENT_READINGS_SQL + """ SELECT * FROM cur_good
), parts AS (
  SELECT 'hour' AS grain, entity_id, "timestamp" // 3600000 * 3600000 AS period_start, id, value, true AS new FROM after
  UNION ALL SELECT 'hour', entity_id, "timestamp" // 3600000 * 3600000, id, value, false FROM before
  UNION ALL SELECT 'day', entity_id, "timestamp" - ("timestamp" + 28800000) % 86400000, id, value, true FROM after
  UNION ALL SELECT 'day', entity_id, "timestamp" - ("timestamp" + 28800000) % 86400000, id, value, false FROM before
)
SELECT grain, entity_id, period_start, sum(value) FILTER (WHERE NOT new) AS old_value, sum(value) FILTER (WHERE new) AS new_value,
       count(*) FILTER (WHERE NOT new) AS old_n, count(*) FILTER (WHERE new) AS new_n
FROM parts GROUP BY ALL
HAVING coalesce(list_sort(list((id, value)) FILTER (WHERE new)), []) <> coalesce(list_sort(list((id, value)) FILTER (WHERE NOT new)), [])"""


def _by_period(current: DataFrame) -> DataFrame:
    """Each reading in its hour and in its local day: ``grain, entity_id, period_start, id, value``."""
    periods = F.array(F.struct(F.lit("hour").alias("grain"), hour_start("timestamp").alias("period_start")),
                      F.struct(F.lit("day").alias("grain"), local_day_start("timestamp").alias("period_start")))
    return current.select("entity_id", "id", "value", F.explode(periods).alias("_p")).select(
        "_p.grain", "entity_id", "_p.period_start", "id", "value")


def _totals(current: DataFrame) -> DataFrame:
    return _by_period(current).groupBy(*KEYS).agg(F.sum("value").alias("new_value"), F.count(F.lit(1)).alias("new_n"))


def store_totals(spark: SparkSession, table: str) -> None:
    """Compute the totals of a landed table once and store them with its newest step."""
    newest = days_of(spark, table).agg(F.max("step")).first()[0]
    if newest is not None:
        (_totals(read_clean(spark, table))
         .select(*KEYS, F.lit(None).cast("double").alias("old_value"), "new_value", F.lit(0).cast("long").alias("old_n"), "new_n")
         .write.mode("append").parquet(f"{table}/totals/step={newest}"))


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """The current totals: ``grain`` (``hour`` or ``day``), ``entity_id, period_start, value, n``."""
    steps = days_of(spark, table).select("step").distinct()
    rows = spark.read.schema(TOTALS_DDL).parquet(f"{table}/totals").join(steps, "step", "left_semi")
    return (latest_per_key(rows, KEYS, (F.col("step").desc(),)).where("new_n > 0")
            .select(*KEYS, F.col("new_value").alias("value"), F.col("new_n").alias("n")))


def refresh_totals(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Merge a batch into a landed table and its totals; returns the totals that changed, before and after.

    ``grain, entity_id, period_start, old_value, new_value, old_n, new_n``.  A
    total changes if other readings belong to its period, or if a reading has
    another value.  A batch that is applied again changes nothing.
    """
    name, days, before = write_merged(spark, table, batch)
    after = spark.read.schema(LANDED_DDL).parquet(f"{table}/rows").where((F.col("step") == name) & (F.col("kind") == "clean"))
    ids = batch.select("id").distinct()
    # Only ids of the batch can have changed, and each is in a period at most once before and once after.
    sides = [_by_period(side.join(ids, "id", "left_semi")).withColumn("_side", F.lit(number))
             for number, side in ((-1, before.where(F.col("kind") == "clean")), (1, after))]
    changed = (sides[0].unionByName(sides[1]).groupBy(*KEYS, "id", "value").agg(F.sum("_side").alias("_side"))
               .where(F.col("_side") != 0).select(*KEYS).distinct())
    old = read_totals(spark, table).select(*KEYS, F.col("value").alias("old_value"), F.col("n").alias("old_n"))
    new = _totals(after)
    n = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("old_n", "new_n")]
    (changed.join(old, KEYS, "left").join(new, KEYS, "left").select(*KEYS, "old_value", "new_value", *n)
     .write.parquet(f"{table}/totals/step={name}"))
    add_step(days, table, name)
    return spark.read.schema(TOTALS_DDL).parquet(f"{table}/totals").where(F.col("step") == name).drop("step")


#: Default start of the new batch: 2025-06-24 16:00 UTC, in epoch ms.
BATCH_START_MS = 1750780800000


def totals_after_batch(spark: SparkSession, root: str, cutoff_ms: int = BATCH_START_MS, out: str | None = None) -> DataFrame:
    """Store the totals of all readings that arrived before ``cutoff_ms``, then bring them up to date with the rest."""
    table = out or new_location(spark, "totals")
    readings = scan_readings(spark, root)
    late = F.coalesce(F.unix_millis("last_update") >= F.lit(cutoff_ms), F.lit(False))
    ingest(readings.where(~late), table)
    store_totals(spark, table)
    return refresh_totals(spark, table, readings.where(late))
