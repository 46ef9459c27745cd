"""Mixing sources to target sizes along a curriculum.

Every source has a target: how many words of it the mix takes.  It also has a
schedule: how its share changes between the start (time 0) and the end
(time 1) of training.  The integral of the schedule is the source's cumulative
demand; inverting it gives the time at which each document's turn comes.
Sorting by that time yields the training order.

Everything is DataFrame expressions: no task ever holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target of each source: ``source, source_size, rank, target``.

    ``sized`` has ``source, size``.  Sources in code-point order, null last,
    take the ``weights`` in turn, and divide ``share`` times all sizes in
    these proportions.  No target exceeds ``most`` times the source's size;
    what is over goes to the other sources by weight, until none is above.

    A source is at its cap exactly when the common level (words per unit of
    weight) reaches ``cap / weight``.  So the sources are taken in that order,
    and the level is computed for each number of capped sources.  This works
    on one row per source.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    totals = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("rank", F.row_number().over(every) - 1)
              .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                                                 (F.col("rank") % len(weights) + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * most))
    filled = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = ((F.sum("source_size").over(whole) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    # The level with the first k sources capped; it is the final one at the first source that stays below its cap.
    levels = totals.withColumn("level", level).withColumn(
        "final", F.min(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.struct(F.col("cap") / F.col("weight"),
                                                                                      "rank", "level"))).over(whole))
    return levels.select("source", "source_size", "rank",
                         F.least("cap", F.coalesce(F.col("final.level") * F.col("weight"), F.col("cap"))).alias("target"))


def ramp_time(done: Column, tilt: Column) -> Column:
    """When a source has met the share ``done`` of its demand, both from 0 to 1.

    Its weight changes linearly from ``1 - tilt`` to ``1 + tilt`` times its
    mean, so the demand met by time t is ``(1 - tilt) t + tilt t**2``.
    """
    root = F.sqrt(F.greatest((1 - tilt) * (1 - tilt) + 4 * tilt * done, F.lit(0.0)))
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), 2 * done / F.greatest((1 - tilt) + root, F.lit(1e-12))))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        tilts: tuple[float, ...] = (-0.5, 0.5, 0.0), keep: tuple[str, ...] = ()) -> DataFrame:
    """The part that each document plays in the mix.

    ``docs`` has ``doc_id, text, source``.  Returns ``doc_id, size,
    source_size, target, taken, readings`` and the columns named in ``keep``.
    ``taken`` is the number of words the mix takes, repeats counted: the
    source's documents are read in a fixed pseudo-random order, from the start
    again if need be, until the target is met, so the last document may be
    taken in part.  ``readings`` lists each time the document is read, as
    ``position`` (from 0 to 1 in training) and ``words``.  A document that the
    mix doesn't take has an empty list.  ``tilts``, given to the sources in
    turn, say how much more (or less, if negative) of a source comes at the end.

    Null texts have no words; null sources form one source.  Rows that repeat
    a document are separate documents of the same source.

    Running sums are taken over 16384 parts of each source, and within each
    part, so a source with most of the documents is spread over many tasks.
    """
    # A key without nulls lets the join and the window below share one shuffle.
    source = F.col("source").cast("string")
    origin = F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("origin")
    turn = F.xxhash64("doc_id", "source")
    sized = docs.select("doc_id", origin, word_count(F.col("text")).alias("size"), turn.alias("turn"),
                        F.shiftrightunsigned(turn, 50).alias("part"), F.struct(*keep, F.lit(0)).alias("kept_columns"))
    parts = (docs.select(source.alias("source"), origin, F.shiftrightunsigned(turn, 50).alias("part"),
                         word_count(F.col("text")).alias("size"))
             .groupBy("source", "origin", "part").agg(F.sum("size").alias("size")))
    before = Window.partitionBy("origin").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(parts, weights, share, most)
    offsets = parts.select("source", F.col("origin").alias("of"), F.col("part").alias("at"),
                           F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    offsets = offsets.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "of", "at", "start", "source_size", "target",
        F.element_at(F.array(*(F.lit(float(x)) for x in tilts)), (F.col("rank") % len(tilts) + 1).cast("int")).alias("tilt"))
    joined = sized.join(offsets, (F.col("origin") == F.col("of")) & (F.col("part") == F.col("at")))
    within = (Window.partitionBy("origin", "part").orderBy("turn", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    begin = F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    whole = F.floor(F.col("target"))
    placed = joined.withColumn("begin", begin)
    passes = F.transform(F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1)), lambda k: F.struct(
        (F.col("begin") + k * F.col("source_size")).alias("from"),
        F.greatest(F.lit(0), F.least("size", whole - F.col("begin") - k * F.col("source_size"))).cast("long").alias("words")))
    placed = placed.withColumn("passes", F.filter(passes, lambda p: p["words"] > 0))
    return placed.select(
        "doc_id", "size", "source_size", "target",
        F.aggregate("passes", F.lit(0).cast("long"), lambda total, p: total + p["words"]).alias("taken"),
        F.transform("passes", lambda p: F.struct(ramp_time(p["from"] / F.col("target"), F.col("tilt")).alias("position"),
                                                 p["words"].alias("words"))).alias("readings"),
        *(F.col("kept_columns")[c].alias(c) for c in keep))


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per reading, in training order: ``position, words`` and all columns of :func:`mix` but ``readings``."""
    others = [c for c in mixed.columns if c != "readings"]
    return (mixed.select(*others, F.explode("readings").alias("reading"))
            .select(*others, "reading.position", "reading.words").orderBy("position", "doc_id"))


def corpus_mix(spark: SparkSession, warehouse: str) -> DataFrame:
    """Mix all documents: every document's share of the mix, in the order of its first reading."""
    mixed = mix(spark.read.parquet(f"{warehouse}/documents.parquet"))
    first = F.try_element_at("readings", F.lit(1))["position"]
    return (mixed.select("doc_id", "size", "source_size", "target", "taken", first.alias("position"))
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))
