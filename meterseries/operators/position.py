"""Number the rows of each series 1..n without gaps, at any series length.

A plain ``row_number()`` window puts a whole series in one task.  One meter
can hold a large share of the feed, so :func:`with_position` numbers in two
phases instead:

1. Rows are cut into time buckets; a partial aggregation counts each
   (series, bucket), and a running sum over the counts gives each bucket's
   offset.  Buckets are days, so the counts are few next to the rows; only
   series with a very large number of rows are cut into minutes.
2. Rows are numbered within their (series, bucket) and the offset is added.

The result equals the plain window as long as the bucket is monotonic in the
sort order (it is a function of the leading sort key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterseries.functions.clock import floor_to

# Bucket widths in epoch ms, and the number of rows from which a series is cut finely.
BUCKET_MS = 86_400_000
FINE_BUCKET_MS = 60_000
LARGE_SERIES = 10_000_000


def _order_cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def with_position(df: DataFrame, by: Sequence[str] = ("entity_id",),
                  order_by: Sequence[str | Column] = ("timestamp", "id"),
                  time_column: str | None = "timestamp", large_series: int = LARGE_SERIES,
                  name: str = "pos") -> DataFrame:
    """Add ``pos`` (bigint, from 1) numbering the rows of each ``by`` group in ``order_by`` order.

    ``time_column`` must be the leading sort key; it sets the buckets of the
    two-phase numbering: days, or minutes for groups of more than
    ``large_series`` rows.  Finding those groups takes a pass over ``df``;
    ``large_series=0`` saves it where ``df`` is costly to compute, and cuts
    every group into minutes.  ``time_column=None`` uses one plain window (for
    series whose length is known to be small).  ``by`` columns must not be
    NULL.
    """
    order = _order_cols(order_by)
    if time_column is None:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(name, F.row_number().over(w).cast("long"))
    fine = floor_to(time_column, FINE_BUCKET_MS)
    if large_series:
        # At most one row per ``large_series`` rows of input, so this side is always small enough to broadcast.
        large = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > large_series)
        bucket = F.when(F.col("_rows").isNotNull(), fine).otherwise(floor_to(time_column, BUCKET_MS))
        bucketed = df.join(F.broadcast(large), list(by), "left").withColumn("_bucket", bucket).drop("_rows")
    else:
        bucketed = df.withColumn("_bucket", fine)
    keys = [*by, "_bucket"]
    counts = bucketed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys).orderBy(*order)
    numbered = bucketed.withColumn("_rn", F.row_number().over(within))
    return (numbered.join(offsets, keys, "inner")
            .withColumn(name, (F.col("_offset") + F.col("_rn")).cast("long"))
            .drop("_bucket", "_rn", "_offset"))
