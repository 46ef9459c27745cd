"""Element-wise arithmetic over N series matched by row position.

Series are matched **by position, not by time**: the k-th row of every
operand is combined, so a gap in one series pairs different times from
there on.  The result has one row per position present in every operand,
so its length is the shortest operand's, and one empty operand empties it.

Instead of N-1 joins, all operands arrive as rows of one long table
``(by..., operand, pos, value)``.  One aggregation groups each position's N
values (an array of N small structs, bounded by the number of operands),
sorts them by operand and folds them left to right in doubles, so
``(a + b) + c`` keeps its floating-point order.  The readings are shuffled
once by position whatever N is, and positions spread evenly over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterseries.functions.values import parse_value

OPS = {"add": lambda acc, x: acc + x, "minus": lambda acc, x: acc - x}


def _numeric(df: DataFrame, column: str, on_bad: str) -> Column:
    if isinstance(df.schema[column].dataType, T.StringType):
        return parse_value(column, on_bad)
    return F.col(column).cast("double")


def fold_series(indexed: DataFrame, n_operands: int | DataFrame, op: str | None = "add",
                by: Sequence[str] = (), on_bad: str = "null", value: str = "value") -> DataFrame:
    """Fold N positional series into one: ``by..., pos, value`` (double).

    ``indexed`` holds ``by..., operand, pos, value``; text values are parsed
    (bad text gives NULL, or fails with ``on_bad="error"``).  ``n_operands``
    is the number of operands, taken from the specs and never from the rows
    found: an int, or a table ``by..., n`` when groups differ.  A position
    is kept only when all N operands have it.  ``op`` is ``add`` or
    ``minus`` (first operand minus the others, in operand order); with
    ``op=None`` the ``n_operands`` table carries an ``op`` column per group,
    so groups with different operations fold in one aggregation.
    """
    if op is not None and op not in OPS:
        raise ValueError(f"op must be one of {sorted(OPS)}, not {op!r}")
    if op is None and isinstance(n_operands, int):
        raise ValueError("op=None needs an n_operands table with an op column")
    v = _numeric(indexed, value, on_bad)
    grouped = indexed.groupBy(*by, "pos").agg(
        F.count(F.lit(1)).alias("_k"),
        F.array_sort(F.collect_list(F.struct(F.col("operand"), v.alias("v")))).alias("_xs"))
    if isinstance(n_operands, int):
        kept = grouped.where(F.col("_k") == F.lit(n_operands))
    else:
        extra = [F.col("op").alias("_op")] if op is None else []
        kept = grouped.join(n_operands.select(*by, F.col("n").alias("_n"), *extra), list(by), "inner") \
            .where(F.col("_k") == F.col("_n"))
    xs = F.col("_xs")

    def step(acc: Column, x: Column) -> Column:
        if op is not None:
            return OPS[op](acc, x["v"])
        return F.when(F.col("_op") == "minus", acc - x["v"]).otherwise(acc + x["v"])

    folded = F.aggregate(F.slice(xs, 2, F.greatest(F.size(xs) - 1, F.lit(0))),
                         F.get(xs, 0)["v"].cast("double"), step)
    return kept.select(*by, F.col("pos").cast("long").alias("pos"), folded.alias("value"))


def series_add(indexed: DataFrame, n_operands: int | DataFrame, by: Sequence[str] = (),
               on_bad: str = "null") -> DataFrame:
    """Element-wise sum of N series by position, folded left to right in doubles."""
    return fold_series(indexed, n_operands, "add", by, on_bad)


def series_minus(indexed: DataFrame, n_operands: int | DataFrame, by: Sequence[str] = (),
                 on_bad: str = "null") -> DataFrame:
    """First series minus the others by position: ``((v0 - v1) - v2) ...``."""
    return fold_series(indexed, n_operands, "minus", by, on_bad)


def align_by_position(left: DataFrame, right: DataFrame, by: Sequence[str] = (),
                      value: str = "value") -> DataFrame:
    """Pair two numbered series by position: ``by..., pos, left_value, right_value``.

    An inner equi-join on position, so the longer series is cut short.
    """
    l_ = left.select(*by, "pos", F.col(value).alias("left_value"))
    r_ = right.select(*by, "pos", F.col(value).alias("right_value"))
    return l_.join(r_, [*by, "pos"], "inner").select(*by, "pos", "left_value", "right_value")


def time_aligned_add(current_daily: DataFrame, entity_ids: Sequence[str]) -> DataFrame:
    """Add daily series matched by day: ``timestamp, value``.

    Operands are the given entities in order; a day missing from any operand
    gives no row.  ``current_daily`` holds one parsed row per entity and day.
    """
    order = {e: i for i, e in enumerate(entity_ids)}
    mapping = F.create_map(*[x for e, i in order.items() for x in (F.lit(e), F.lit(i))])
    indexed = (current_daily.where(F.col("entity_id").isin(list(entity_ids)))
               .select(mapping[F.col("entity_id")].alias("operand"),
                       F.col("timestamp").alias("pos"), F.col("value")))
    if len(order) != len(entity_ids):
        raise ValueError("time-aligned operands must be distinct entities")
    out = fold_series(indexed, len(entity_ids), "add")
    return out.select(F.col("pos").alias("timestamp"), "value")
