"""Small helpers between Spark tables and numpy code in tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterseries.workspace import checkpoint_root


def batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch from numpy arrays, lists or Arrow arrays in the order of ``schema``."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) and c.type == f.type else pa.array(c, f.type) for c, f in zip(columns, schema)],
        schema=schema)


def lists(flat: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A list column: row ``i`` takes the next ``counts[i]`` values of ``flat``."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))


def sample(docs: DataFrame, size: int, seed: int = 0, by: Column | None = None) -> DataFrame:
    """At most ``size`` distinct document ids per value of ``by``, the same ones each time, with all columns.

    Only ids are sorted.  They are broadcast, and their number is bounded by
    ``size`` times the number of values, so the texts are not shuffled.
    """
    order = (F.xxhash64("chosen", F.lit(seed)), F.col("chosen"))
    if by is None:
        ids = docs.select(F.col("doc_id").alias("chosen")).distinct().orderBy(*order).limit(size)
    else:
        turn = F.row_number().over(Window.partitionBy("stratum").orderBy(*order))
        ids = (docs.select(F.col("doc_id").alias("chosen"), by.alias("stratum")).distinct()
               .withColumn("turn", turn).where(F.col("turn") <= size).select("chosen").distinct())
    return docs.join(F.broadcast(ids), F.col("doc_id") == F.col("chosen"), "left_semi")


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder, with their lineage cut.

    Spark removes them when nothing refers to them any more, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def total_bytes(docs: DataFrame, column: str = "text") -> int:
    """Bytes in a text column, from which the number of shards is derived."""
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
