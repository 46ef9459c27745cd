"""Series summaries: counts, extents, ordering and the preview of a result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def series_count(df: DataFrame, by: Sequence[str] = ("entity_id",)) -> DataFrame:
    """Rows per series: ``by..., n``."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))


def series_extent(df: DataFrame, by: Sequence[str] = ("entity_id",), time_column: str = "timestamp") -> DataFrame:
    """Chart metadata per series: row ``total`` and observed ``range_from``, ``range_to``."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"),
        F.min(time_column).alias("range_from"),
        F.max(time_column).alias("range_to"))


def sort_series(df: DataFrame, keys: Sequence[str] = ("entity_id", "timestamp", "id")) -> DataFrame:
    """Rows in ascending order of ``keys`` (binary string order for text)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def preview(df: DataFrame, n: int = 50, key: str = "pos") -> DataFrame:
    """The ``n`` rows with the smallest ``key``, ascending (a distributed top-k)."""
    return df.orderBy(F.col(key).asc()).limit(n)


def series_title(specs: DataFrame, entities: DataFrame, symbol: str, by: Sequence[str] = ()) -> DataFrame:
    """Label derived series: the operands' names in operand order joined by ``symbol``.

    ``specs`` holds ``by..., operand, entity_id``; an entity is named by its
    ``name`` in ``entities`` (``entity_id, name``), or by its id when the
    name is unknown.  One row per ``by`` group: ``by..., title``.
    """
    named = specs.join(entities.select("entity_id", F.col("name").alias("_name")), "entity_id", "left") \
        .select(*by, "operand", F.coalesce("_name", "entity_id").alias("_label"))
    grouped = named.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("operand", "_label"))).alias("_xs"))
    return grouped.select(*by, F.array_join(F.transform("_xs", lambda x: x["_label"]), f" {symbol} ").alias("title"))
