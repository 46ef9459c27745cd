"""Near-duplicate embeddings by Euclidean p-stable hashing.

Vectors are normalised, so a cosine stands for a distance.  In each of several
tables, a vector is projected on random directions and the projections are cut
into cells of fixed width.  Vectors in the same cells of a table meet there,
and their exact cosine decides.

At the threshold (cosine 0.93, distance 0.37) two vectors meet in at least one
of the 40 tables with probability 0.999, and closer ones more surely.
Unrelated vectors (distance about 1.4) meet in a table once in 2000 pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterseries.llm.frames import batch, lists, stored
from meterseries.llm.groups import components, in_blocks, linked, meetings
from meterseries.llm.words import mix

COSINE = 0.93
TABLES = 40
PROJECTIONS = 8
CELL = 1.5


def _directions(size: int, tables: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(size)
    return rng.normal(size=(size, tables * PROJECTIONS)), rng.uniform(0, CELL, tables * PROJECTIONS)


def _hashed(tables: int):
    """Unit vectors with their key in each table; the key also stands for the label and the vector's length."""
    schema = pa.schema([("member", pa.int64()), ("copies", pa.int64()), ("unit", pa.binary()), ("keys", pa.list_(pa.int64()))])

    def hash_batches(batches):
        for rows in batches:
            sizes = rows.column("dimension").to_numpy()
            labels = rows.column("label").to_numpy().astype(np.int64).view(np.uint64)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                part = rows.take(pa.array(at))
                x = np.stack([np.asarray(v, float) for v in part.column("vector").to_pylist()])
                x /= np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                directions, shift = _directions(int(size), tables)
                cells = np.floor((x @ directions + shift) / CELL).astype(np.int64).view(np.uint64).reshape(len(x), tables, PROJECTIONS)
                keys = np.repeat(mix(labels[at] + np.uint64(size) * np.uint64(0x9E3779B97F4A7C15))[:, None], tables, 1)
                keys = keys + np.arange(tables, dtype=np.uint64)
                for p in range(PROJECTIONS):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + cells[:, :, p])
                yield batch(schema, part.column("member"), part.column("copies"), [v.tobytes() for v in x],
                            lists(keys.ravel().view(np.int64), np.full(len(x), tables), pa.int64()))

    return hash_batches


def _compare(cosine: float):
    def compare(table: pa.Table) -> pa.Table:
        """Links that the members of each meeting have; each pair counts in the first table in which it meets."""
        key, low, high, part, member, copies, turn = (
            table.column(c).to_numpy() for c in ("key", "low", "high", "part", "member", "copies", "turn"))
        units = table.column("unit").to_pylist()
        keys = np.asarray(table.column("keys").combine_chunks().flatten()).reshape(len(member), -1)
        out: list[list[np.ndarray]] = [[], [], []]
        for at in meetings(key, low, high):
            x = np.stack([np.frombuffer(units[i]) for i in at])
            near = x @ x.T >= cosine
            np.fill_diagonal(near, False)
            if low[at[0]] != high[at[0]]:  # pairs within a part meet elsewhere
                near &= part[at][:, None] != part[at][None, :]
            a, b = np.nonzero(near)
            if not len(a):
                continue
            first = np.ones(len(a), bool)
            for t in range(turn[at[0]]):
                first &= keys[at[a], t] != keys[at[b], t]
            links = np.bincount(a[first], copies[at[b[first]]], len(at)).astype(np.int64)
            root = linked(len(at), lambda i, rest: near[i, rest])
            some = np.flatnonzero((links > 0) | (root != np.arange(len(at))))
            for values, new in zip(out, (member[at[some]], links[some], member[at[root[some]]])):
                values.append(new)
        none = np.zeros(0, np.int64)
        return pa.table({n: np.concatenate([none, *v]) for n, v in zip(("member", "links", "root"), out)})

    return compare


def near_duplicates(vectors: DataFrame, cosine: float = COSINE, tables: int = TABLES) -> DataFrame:
    """Near duplicates with the same label: ``vec_id, n_links, component_id, kept``, one row per row of ``vectors``.

    ``vectors`` has ``vec_id, embedding, label``.  Vectors are linked if their
    cosine, in double precision, is at least ``cosine``.  ``n_links`` counts
    the other rows linked directly; ``component_id`` is the smallest id that
    can be reached over links, and ``kept`` marks the row that has it.

    Vectors that are null, empty, zero or hold a null or a number that isn't
    finite link with nothing, and so do rows without a label or an id.
    Vectors of different lengths are never linked.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    sound = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
             & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("vector", lambda x: x != 0))
    rows = rows.withColumn("vector", F.when(sound, F.transform("vector", lambda x: x + F.lit(0.0))))
    classes = stored(rows.where("vector is not null").groupBy("label", "vector")
                     .agg(F.min("vec_id").alias("member"), F.count(F.lit(1)).alias("copies"))
                     .withColumn("dimension", F.size("vector")))
    hashed = stored(classes.mapInArrow(_hashed(tables), "member long, copies long, unit binary, keys array<long>"))
    posts = hashed.select("member", F.posexplode("keys").alias("turn", "key"))
    shared = posts.groupBy(F.col("key").alias("same")).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    meeting = posts.join(shared, F.col("key") == F.col("same")).select(F.col("member").alias("who"), "turn", "key", "size")
    total = meeting.count()
    dealt = in_blocks(meeting, "key", "who", "size", total).join(hashed, F.col("who") == F.col("member")).drop("who", "size")
    met = stored(dealt.groupBy("task").applyInArrow(_compare(cosine), "member long, links long, root long"))
    links = met.groupBy(F.col("member").alias("linked")).agg(F.sum("links").alias("links"))
    component = components(met.select(F.col("member").alias("a"), F.col("root").alias("b")))
    found = (classes.join(links, F.col("member") == F.col("linked"), "left").join(component, F.col("member") == F.col("node"), "left")
             .select(F.col("label").alias("of"), F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "member").alias("component")))
    own = F.coalesce("component", "vec_id")
    return (rows.join(found, (F.col("label") == F.col("of")) & (F.col("vector") == F.col("same")), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"),
                    F.col("vec_id").eqNullSafe(own).alias("kept")))


def near_duplicate_vectors(spark: SparkSession, warehouse: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return near_duplicates(spark.read.parquet(f"{warehouse}/embeddings.parquet"))
