"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

A document's set holds its runs of five words.  Its signature has 48
coordinates, each the smallest value of the set under another hash.  Two sets
agree on a coordinate with a probability equal to their similarity.

* Equal sets are put together first, so copies cost nothing further.
* Each coordinate-value pair is a posting key.  Keys that only one set has are
  dropped, and sets with fewer than ``matches`` keys left can have no partner.
* Two sets that agree on ``matches`` coordinates share one of their rarest
  keys (prefix).  Only these are posted; the other coordinates are skipped
  until two sets meet, and then all collisions are counted at once.
* Sets that agree often enough are compared in full.

The number of ``matches`` follows from the similarity asked for: at most
``MISSED`` of the pairs that just reach it agree on fewer coordinates.  These
are 30 of 48 coordinates for 0.85, and 27 for 0.80.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterseries.llm.frames import batch, lists, stored
from meterseries.llm.groups import components, in_blocks, linked, meetings
from meterseries.llm.words import WORDS_ANY_CASE, Tokens, full_runs, mix, runs, text_blocks

SHINGLE = 5
COORDINATES = 48
#: Share of the pairs with just the similarity asked for that may go unseen.
MISSED = 5e-5
#: Similarity, in hundredths, from which two documents are near duplicates.
SIMILARITY = 85

_ROW_BITS = 10
_FACTORS = np.random.default_rng(11).integers(1, 1 << 62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def matches_for(similarity: int) -> int:
    """Coordinates on which nearly all pairs agree that have a similarity of so many hundredths."""
    p, fewer = similarity / 100, 0.0
    for n in range(COORDINATES):
        fewer += comb(COORDINATES, n) * p ** n * (1 - p) ** (COORDINATES - n)
        if fewer > MISSED:
            return max(1, n)
    return COORDINATES


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Blocks of rows with the distinct shingles of all rows (54-bit hashes) and their number per row.

    A text of fewer than five words has all its words as its only shingle;
    a text without words, or null, has none.
    """
    for whole in text_blocks(batches):
        for at in range(0, whole.num_rows, 1 << _ROW_BITS):
            block = whole.slice(at, 1 << _ROW_BITS)
            tokens = Tokens(block.column("text"), WORDS_ANY_CASE)
            places, counts = full_runs(tokens.first, SHINGLE)
            values, rows = [runs(tokens.hashes, SHINGLE)[places]], [np.repeat(np.arange(block.num_rows), counts)]
            for n in range(1, SHINGLE):
                short = np.flatnonzero(tokens.counts == n)
                if len(short):
                    values.append(runs(tokens.hashes, n)[tokens.first[short]])
                    rows.append(short)
            keys = np.concatenate(rows).astype(np.uint64) << np.uint64(64 - _ROW_BITS) | np.concatenate(values) >> np.uint64(_ROW_BITS)
            keys.sort()
            keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
            per_row = np.bincount((keys >> np.uint64(64 - _ROW_BITS)).astype(np.int64), minlength=block.num_rows)
            yield block, keys & np.uint64((1 << (64 - _ROW_BITS)) - 1), per_row


def _sign(batches):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                        ("keys", pa.list_(pa.int64()))])
    for block, values, counts in shingle_sets(batches):
        full = np.flatnonzero(counts)
        starts = (np.cumsum(counts) - counts)[full]
        keys = np.zeros((len(full), COORDINATES), np.uint64)
        sums = np.zeros((2, block.num_rows), np.uint64)
        if len(full):
            for k, factor in enumerate(_FACTORS):
                keys[:, k] = np.minimum.reduceat(values * factor, starts)
            sums[0, full] = np.add.reduceat(mix(values), starts)
            sums[1, full] = np.bitwise_xor.reduceat(mix(values + np.uint64(1)), starts)
            keys = mix(keys + np.arange(COORDINATES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        yield batch(schema, block.column("doc_id"), counts, sums[0].view(np.int64), sums[1].view(np.int64),
                    lists(keys.ravel().view(np.int64), np.where(counts > 0, COORDINATES, 0), pa.int64()))


def _roots(table: pa.Table, neighbours_of) -> pa.Table:
    """Star edges ``a, b`` between the linked members of each meeting in a task."""
    key, low, high, member = (table.column(c).to_numpy() for c in ("key", "low", "high", "member"))
    a, b = [], []
    for at in meetings(key, low, high):
        root = linked(len(at), neighbours_of(at))
        there = np.flatnonzero(root != np.arange(len(at)))
        a.append(member[at[there]])
        b.append(member[at[root[there]]])
    none = np.zeros(0, np.int64)
    pairs = np.unique(np.stack([np.concatenate([none, *a]), np.concatenate([none, *b])]), axis=1)
    return pa.table({"a": pairs[0], "b": pairs[1]})


def _alike(matches: int):
    def compare(table: pa.Table) -> pa.Table:
        """Link the sets of a task that share a posting key and agree on enough coordinates."""
        sketch = np.asarray(table.column("sketch").combine_chunks().flatten()).reshape(-1, COORDINATES)

        def of(at):
            own = sketch[at]
            return lambda i, rest: (own[rest] == own[i]).sum(1) >= matches

        return _roots(table, of)

    return compare


def _equal_enough(similarity: int):
    def compare(table: pa.Table) -> pa.Table:
        """Link the sets of a task whose exact similarity is high enough."""
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]

        def of(at):
            size = np.array([len(sets[i]) for i in at])
            starts = np.cumsum(size) - size
            known, place = np.unique(np.concatenate([sets[i] for i in at]), return_inverse=True)
            mark = np.zeros(len(known), np.int32)

            def near(i, rest):
                own = place[starts[i]:starts[i] + size[i]]
                mark[own] = 1
                common = np.add.reduceat(mark[place], starts)[rest]
                mark[own] = 0
                return 100 * common >= similarity * (size[rest] + size[i] - common)

            return near

        return _roots(table, of)

    return compare


def _full_sets(batches):
    schema = pa.schema([("member", pa.int64()), ("key", pa.int64()), ("size", pa.int64()), ("shingles", pa.binary())])
    for block, values, counts in shingle_sets(batches):
        ends = np.cumsum(counts)
        yield batch(schema, block.column("doc_id"), block.column("key"), block.column("size"),
                    [values[a:b].tobytes() for a, b in zip(ends - counts, ends)])


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, n_shingles, component_id, kept``, one row per row of ``docs``.

    Documents are linked if the intersection of their sets has at least
    ``similarity`` hundredths of the size of their union.  ``component_id`` is
    the smallest id that can be reached over links, and ``kept`` marks the
    document that has it.  Words are compared without regard to case (A-Z).

    A text without words links with nothing.  Rows that repeat an id are the
    same document.  Rows without an id are kept if they have no partner with one.
    """
    matches = matches_for(similarity)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_sign, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"))
    sets = signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("member"), F.max("keys").alias("keys"))

    postings = sets.where("member is not null").select("member", F.explode("keys").alias("key"))
    shared = postings.groupBy(F.col("key").alias("same")).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    rarest = (postings.join(shared, F.col("key") == F.col("same")).groupBy("member")
              .agg(F.sort_array(F.collect_list(F.struct("size", "key"))).alias("posts")).where(F.size("posts") >= matches)
              .select(F.col("member").alias("poster"), F.slice("posts", F.lit(1), F.size("posts") - matches + 1).alias("posts")))
    met = stored(sets.join(rarest, F.col("member") == F.col("poster"))
                 .select("member", F.transform("keys", lambda k: (F.pmod(k, F.lit(1 << 16)) - (1 << 15)).cast("short")).alias("sketch"), F.explode("posts").alias("post"))
                 .select("member", "sketch", "post.size", "post.key"))
    candidates = in_blocks(met, "key", "member", "size", met.count()).groupBy("task").applyInArrow(_alike(matches), "a long, b long")
    clusters = components(candidates)

    sizes = clusters.groupBy(F.col("component").alias("key")).agg(F.count(F.lit(1)).alias("size"))
    clustered = clusters.join(sizes, F.col("component") == F.col("key")).select("node", "key", "size")
    # A merge join at any size: the clusters grow with the documents, so a broadcast is no plan to rely on.
    full = stored(texts.hint("merge").join(clustered, F.col("doc_id") == F.col("node")).select("doc_id", "text", "key", "size")
                  .mapInArrow(_full_sets, "member long, key long, size long, shingles binary"))
    links = in_blocks(full, "key", "member", "size", full.count()).groupBy("task").applyInArrow(_equal_enough(similarity), "a long, b long")

    found = (sets.select(F.col("set_a").alias("a"), F.col("set_b").alias("b"), "member")
             .join(components(links), F.col("member") == F.col("node"), "left")
             .select("a", "b", F.coalesce("component", "member").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (signed.join(found, (F.col("set_a") == F.col("a")) & (F.col("set_b") == F.col("b")) & (F.col("n_shingles") > 0), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")))


def near_duplicate_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    return near_duplicates(spark.read.parquet(f"{warehouse}/documents.parquet"))
