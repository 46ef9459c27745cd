"""Comparing rows that share a key, whatever the size of the group, and linking them into components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterseries.llm.frames import stored

#: Members of a group that are compared in one go; larger groups are cut into blocks of this size.
BLOCK = 512
ROWS_PER_TASK = 4000


def in_blocks(rows: DataFrame, key: str, member: str, size: str, total: int, block: int = BLOCK) -> DataFrame:
    """Deal groups out to tasks so that any two members of a group meet in one.

    ``rows`` has a ``key``, a long ``member`` id and the ``size`` of the key's
    group; ``total`` is about the number of rows.  Small groups share tasks.
    A large group is cut into parts of about ``block`` members, and every pair
    of parts is a task of its own.  Adds ``task, part, low, high``: ``part`` is
    the row's own part, ``low`` and ``high`` are the two that meet.
    """
    parts = F.greatest(F.lit(1), F.ceil(F.col(size) / block)).cast("int")
    cut = rows.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64(member), F.col("parts")).cast("int"))
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda j: F.struct(F.least("part", j).alias("low"), F.greatest("part", j).alias("high")))
    tasks = max(1, -(-total // ROWS_PER_TASK))
    task = F.when(F.col("parts") == 1, F.pmod(F.xxhash64(key), F.lit(tasks))).otherwise(F.xxhash64(key, "low", "high"))
    return (cut.withColumn("meets", F.explode(meets)).select("*", "meets.low", "meets.high").withColumn("task", task)
            .select(*rows.columns, "part", "low", "high", "task"))


def meetings(key: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of the rows of each meeting in a task; meetings of one row are left out."""
    order = np.lexsort((high, low, key))
    k, a, b = key[order], low[order], high[order]
    edge = np.flatnonzero(np.concatenate([[True], (k[1:] != k[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1]), [True]]))
    for start, end in zip(edge[:-1], edge[1:]):
        if end - start > 1:
            yield order[start:end]


def linked(n: int, neighbours: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``n`` members, the first member that it is linked to directly or through others.

    ``neighbours(i, rest)`` says which of the members ``rest`` link with ``i``.
    It is only asked about members not reached yet, so a group in which nearly
    all are linked takes few comparisons.
    """
    root, rest = np.arange(n), np.arange(n)
    while len(rest) > 1:
        top, queue, rest = rest[0], [rest[0]], rest[1:]
        while queue and len(rest):
            near = neighbours(queue.pop(), rest)
            root[rest[near]] = top
            queue += rest[near].tolist()
            rest = rest[~near]
    return root


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``a, b``: ``node, component`` with the smallest node of each.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones.  The number
    of rounds grows with the logarithm of the longest path.  Nodes without
    links don't appear.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            break
        state = tuple(found)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        small = large.join(smallest, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        edges = stored(small.unionByName(smallest.toDF("a", "b")).distinct())
    return edges.toDF("node", "component").unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
