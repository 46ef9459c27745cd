"""Pair rows with the latest earlier row of another table, though both have times of their own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one stretch of time that a single task handles at most, about.
LARGE_STRETCH = 1_000_000


def join_latest(rows: DataFrame, other: DataFrame, within: int, order: Sequence[str], by: Sequence[str] = (),
                time: str = "timestamp", stretch: int | None = None, sizes: DataFrame | None = None,
                large: int = LARGE_STRETCH) -> DataFrame:
    """Each row of ``rows`` with the latest row of ``other`` at or before its time: all columns, and the struct ``latest``.

    ``latest`` is NULL if no such row is at most ``within`` earlier.  Rows at
    the same time are compared by the columns ``order``, the largest winning.
    With ``by``, only rows that agree in these columns meet.  Every row of
    ``rows`` comes back once.

    Both tables are cut into stretches of time, merged by time within each
    stretch, and read once in that order.  What happened before a stretch is
    one row: the latest of the stretches that reach into it.  So the work
    grows with the rows and not with the pairs.  Stretches with more than
    ``large`` rows, such as that of clocks that were never set, are dealt out
    over several tasks.  They are counted in ``sizes``, by default ``rows``;
    a table with the same times that is cheaper to read may stand in.
    """
    stretch = stretch or max(1, within // 3)
    by = list(by)
    key = [*by, "_stretch"]

    def at(c: Column) -> Column:
        return F.floor(c / F.lit(stretch)).alias("_stretch")

    latest = F.struct(F.col(time), *(F.col(c) for c in order), *(F.col(c) for c in other.columns if c not in (time, *order, *by)))
    events = other.where(F.col(time).isNotNull()).select(*by, at(F.col(time)), latest.alias("latest"))
    last = events.groupBy(*key).agg(F.max("latest").alias("latest"))
    reach = F.sequence(F.col("_stretch") + 1, F.col("_stretch") + F.lit(-(-within // stretch)))
    before = last.select(*by, F.explode(reach).alias("_stretch"), "latest").groupBy(*key).agg(F.max("latest").alias("latest"))

    count = F.count(F.lit(1))
    hot = ((rows if sizes is None else sizes).groupBy(*by, at(F.col(time))).agg(count.alias("_n")).where(F.col("_n") > large)
           .select(*(F.col(c).alias(f"_hot_{c}") for c in key), F.ceil(F.col("_n") / large).cast("int").alias("_parts")))

    def dealt(df: DataFrame, part: Column) -> DataFrame:
        same = [df[c].eqNullSafe(hot[f"_hot_{c}"]) for c in by] + [df["_stretch"] == hot["_hot__stretch"]]
        condition = same[0]
        for more in same[1:]:
            condition = condition & more
        return df.join(hot, condition, "left").select(*df.columns, part.alias("_part"))

    parts = F.coalesce("_parts", F.lit(1))
    own = rows.select(*by, at(F.col(time)), F.col(time).alias("_time"), F.struct(*rows.columns).alias("_row"))
    own = dealt(own, F.pmod(F.xxhash64("_row"), parts).cast("int"))
    others = dealt(events.unionByName(before), F.explode(F.sequence(F.lit(0), parts - 1)))
    others = others.withColumn("_time", F.col("latest")[time])
    merged = own.unionByName(others, allowMissingColumns=True)
    so_far = Window.partitionBy(*key, "_part").orderBy("_time").rangeBetween(Window.unboundedPreceding, 0)
    found = merged.withColumn("latest", F.max("latest").over(so_far)).where(F.col("_row").isNotNull())
    return found.select("_row.*", F.when(F.col("_time") - F.col("latest")[time] <= within, F.col("latest")).alias("latest"))
