"""Finding benchmark items in training documents by greedy string tiling.

Items and documents are compared as words, without case and punctuation.
Runs of ``MIN_TILE`` words that both have (found with Karp-Rabin rolling
hashes) are the seeds.  Neighbouring seeds make up maximal matches.  The
longest match is marked as a tile, then the longest in what is still unmarked,
and so on.  The share of an item's words under tiles is its coverage.  Since
tiles may come in any order, a passage is found even if its sentences were
moved around.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterseries.llm.frames import batch, stored, total_bytes
from meterseries.llm.words import PLAIN_WORDS, Tokens, full_runs, ranges, runs, text_blocks

MIN_TILE = 5
COVERAGE = 0.6
#: Benchmark text in a slice; larger benchmarks are searched slice by slice, and this many slices in one pass over the documents.
SLICE_BYTES = 16 << 20
SLICES_PER_PASS = 4


@dataclass
class _Seeds:
    """Every run of ``tile`` words in a slice of the items, sorted by hash; ``short`` has the items with fewer words."""

    ids: list
    sizes: np.ndarray
    keys: np.ndarray
    item: np.ndarray
    at: np.ndarray
    maybe: np.ndarray
    short: dict

    @classmethod
    def of(cls, items: list, tile: int) -> _Seeds:
        tokens = Tokens(pa.array([r["text"] for r in items], pa.string()), PLAIN_WORDS)
        at, counts = full_runs(tokens.first, tile)
        keys, item = runs(tokens.hashes, tile)[at], np.repeat(np.arange(len(items)), counts)
        order = np.argsort(keys, kind="stable")
        maybe = np.zeros(1 << max(10, min(26, int(len(keys) * 32).bit_length())), bool)
        maybe[keys >> np.uint64(65 - len(maybe).bit_length())] = True
        short: dict = {}
        for k, key in _short_texts(tokens, tile):
            short.setdefault(key, []).append(items[k]["item_id"])
        return cls([r["item_id"] for r in items], tokens.counts, keys[order], item[order],
                   (at - tokens.first[item])[order], maybe, short)


def _short_texts(tokens: Tokens, tile: int) -> Iterator[tuple[int, tuple[int, int]]]:
    """Rows of 1 to ``tile`` - 1 words, with their number of words and a hash of them all."""
    for n in range(1, tile):
        rows = np.flatnonzero(tokens.counts == n)
        if len(rows):
            yield from ((row, (n, key)) for row, key in zip(rows.tolist(), runs(tokens.hashes, n)[tokens.first[rows]].tolist()))


def tile_matches(doc_at: np.ndarray, item_at: np.ndarray, tile: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of one document and one item from their shared seeds.

    ``doc_at`` and ``item_at`` are the word positions of each pair of equal
    runs of ``tile`` words.  Returns the tiles ``doc_start, item_start, length``,
    which overlap neither in the document nor in the item, the longest first.
    """
    order = np.lexsort((doc_at, doc_at - item_at))
    d, i = doc_at[order], item_at[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(d - i) != 0) | (np.diff(d) != 1)]))
    stretch = np.diff(np.concatenate([new, [len(d)]])) + tile - 1
    heap = [(-int(n), int(a), int(b)) for n, a, b in zip(stretch, d[new], i[new])]
    heapq.heapify(heap)
    in_doc, in_item, tiles = set(), set(), []
    while heap:
        n, a, b = heapq.heappop(heap)
        free = [a + j not in in_doc and b + j not in in_item for j in range(-n)]
        if all(free):
            tiles.append((a, b, -n))
            in_doc.update(range(a, a - n))
            in_item.update(range(b, b - n))
            continue
        start = 0
        for j in range(-n + 1):  # what is left of the match may still hold shorter tiles
            if j == -n or not free[j]:
                if j - start >= tile:
                    heapq.heappush(heap, (start - j, a + start, b + start))
                start = j + 1
    return tiles


def overlaps(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE, tile: int = MIN_TILE) -> DataFrame:
    """The benchmark items that each document contains.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``.
    Returns a row for each item that a document covers to the share
    ``coverage``: ``doc_id, item_id, coverage, tiles`` (a list of ``start,
    words`` in the document's words).  A document that covers no item has one
    row, with a null ``item_id`` and ``coverage`` 0.

    Null and empty texts cover nothing.  Items of fewer than ``tile`` words
    occur in many texts by chance, so they count only where they are the whole
    document.  Each row is judged by itself, also if its id is null or repeated.
    """
    slices = max(1, -(-total_bytes(items) // SLICE_BYTES))
    item = pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()),
                      ("tiles", pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32())])))])
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("items", pa.list_(item))])
    rows = items.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text"))

    def search(slice_of_items, last: bool):
        def find(batches):
            seeds = slice_of_items.value
            shift = np.uint64(65 - len(seeds.maybe).bit_length())
            for block in text_blocks(batches):
                tokens = Tokens(block.column("text"), PLAIN_WORDS)
                at, counts = full_runs(tokens.first, tile)
                keys = runs(tokens.hashes, tile)[at]
                hit = np.flatnonzero(seeds.maybe[keys >> shift])
                low, high = (np.searchsorted(seeds.keys, keys[hit], side) for side in ("left", "right"))
                hit, low, high = hit[high > low], low[high > low], high[high > low]
                covered = block.column("items").to_pylist()
                for k, key in _short_texts(tokens, tile) if seeds.short else ():
                    covered[k] += [{"item_id": i, "coverage": 1.0, "tiles": [{"start": 0, "words": key[0]}]} for i in seeds.short.get(key, ())]
                if len(hit):
                    row = np.repeat(np.arange(block.num_rows), counts)[hit]
                    entry, times = ranges(low, high - low), high - low
                    row, doc_at = np.repeat(row, times), np.repeat(at[hit] - tokens.first[row], times)
                    item, item_at = seeds.item[entry], seeds.at[entry]
                    order = np.lexsort((item, row))
                    row, doc_at, item, item_at = row[order], doc_at[order], item[order], item_at[order]
                    edge = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(item) != 0), [True]]))
                    for a, b in zip(edge[:-1], edge[1:]):
                        size = seeds.sizes[item[a]]
                        if (b - a) * tile < coverage * size:
                            continue
                        tiles = tile_matches(doc_at[a:b], item_at[a:b], tile)
                        share = sum(t[2] for t in tiles) / size
                        if share >= coverage:
                            covered[row[a]].append({"item_id": seeds.ids[item[a]], "coverage": float(share),
                                                    "tiles": [{"start": t[0], "words": t[2]} for t in sorted(tiles)]})
                yield batch(schema, block.column("doc_id"), pa.nulls(block.num_rows, pa.string()) if last else block.column("text"), covered)

        return find

    kind = "array<struct<item_id:long,coverage:double,tiles:array<struct<start:int,words:int>>>>"
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower(F.col("text").cast("string")).alias("text"),
                        F.array().cast(kind).alias("items"))
    for k in range(slices):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k).orderBy("item_id", "text").collect()
        seeds = docs.sparkSession.sparkContext.broadcast(_Seeds.of(part, tile))
        found = found.mapInArrow(search(seeds, k == slices - 1), f"doc_id long, text string, items {kind}")
        if (k + 1) % SLICES_PER_PASS == 0 and k + 1 < slices:
            found = stored(found)  # so that no task holds more slices
    return found.select("doc_id", F.explode_outer("items").alias("item")).select(
        "doc_id", "item.item_id", F.coalesce("item.coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("item.tiles", F.array().cast("array<struct<start:int,words:int>>")).alias("tiles"))


def leaked_benchmarks(spark: SparkSession, warehouse: str) -> DataFrame:
    """For every document, the benchmark items that it contains, if any, and where."""
    return overlaps(spark.read.parquet(f"{warehouse}/documents.parquet"),
                    spark.read.parquet(f"{warehouse}/benchmark.parquet")).withColumn("leaked", F.col("item_id").isNotNull())
