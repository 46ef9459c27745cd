"""How the sources of each language differ in their words.

Every source has a smoothed relative frequency of every kept term.  The
distance between two sources sums, over all terms, the squared difference of
their frequencies divided by the other's frequency.

Summing over terms for each pair of sources would take terms x pairs steps.
But most terms occur in few sources, and many terms have equal rows of counts.
So the sum starts from "no source has any term", which is one value for each
pair, and is then corrected:

* for terms of one source, once for each distinct count in that source;
* for terms that two sources share, in a frequent-pattern tree.  Each term is
  a row of (source, frequency) items in source order, and rows with a common
  beginning share a path.  Each node stands for all terms below it, so a pair
  of items is corrected once for each node and ancestor.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterseries.llm.frames import batch, stored
from meterseries.llm.pieces import separators, word_codes
from meterseries.llm.words import text_blocks

#: Frequencies are whole numbers, in parts of this.
SCALE = 1_000_000_000
#: Documents of its language that a term must occur in.
MIN_DOCUMENTS = 3
#: Terms that are reported for each source.
TOP_TERMS = 200

_NOT_TERMS = separators(bytes(b for b in range(128) if not chr(b).isalpha()))
_BLOCK = 8 << 20

COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()),
                    ("documents", pa.int64())])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each source, for a few megabytes of text at a time."""
    for block in text_blocks(batches, size=_BLOCK):
        groups = pa.StructArray.from_arrays([block.column("lang"), block.column("source")], ["lang", "source"])
        names: dict[tuple, int] = {}
        group = np.array([names.setdefault((g["lang"], g["source"]), len(names)) for g in groups.to_pylist()])
        words, codes, per_row = word_codes(block.column("text"), _NOT_TERMS, lower=True)
        if not len(codes):
            continue
        width = len(words)
        in_row, n = np.unique(np.repeat(np.arange(len(per_row)), per_row) * width + codes, return_counts=True)
        key, place = np.unique(group[in_row // width] * width + in_row % width, return_inverse=True)
        total = np.zeros(len(key), np.int64)
        np.add.at(total, place, n)
        langs, sources = (pa.array(x, pa.string()).take(pa.array(key // width)) for x in zip(*names))
        yield batch(COUNTS, langs, sources, words.cast(pa.large_string()).cast(pa.string()).take(pa.array(key % width)),
                    total, np.bincount(place, minlength=len(key)))


def _frequency(n: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(SCALE * (n + 1) / (total + terms))``, exact for any counts."""
    whole = "decimal(20,0)"
    return F.lit(1) + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (n + 1).cast(whole), (total + terms).cast(whole))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


ITEMS = "array<struct<source string, p long, p0 long>>"
PAIRS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.decimal128(38, 0))])


def _gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def shared_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections of pairs of sources for the terms that they share.

    Takes ``lang, items, terms``: a row of items, and how many terms have it.
    Each batch becomes a tree, built level by level; every level then walks up
    its ancestors.  Frequencies are at most 10**9 + 1, so each correction fits
    64 bits; sums are kept in two halves.
    """
    for b in batches:
        rows = b.column("items")
        first = rows.offsets.to_numpy().astype(np.int64)
        sizes, items = np.diff(first), rows.values
        first = first[:-1]
        base = int(first[0]) if len(first) else 0
        items, first = items.slice(base, int(sizes.sum())), first - base
        langs = np.repeat(b.column("lang").to_pylist(), sizes)
        names: dict[tuple, int] = {}
        owner = np.array([names.setdefault(x, len(names)) for x in zip(langs.tolist(), items.field("source").to_pylist())], np.int64)
        p, p0 = items.field("p").to_numpy(), items.field("p0").to_numpy()
        # Equal items of a language have one number, so a node is its parent and such a number.
        _, example, item = np.unique(np.stack([owner, p]), axis=1, return_index=True, return_inverse=True)
        item, owner, p, p0 = item.ravel(), owner[example], p[example], p0[example]
        terms = b.column("terms").to_numpy()
        high, low = np.zeros((2, len(names), len(names)), np.int64)
        node, levels = np.zeros(len(sizes), np.int64), []
        for depth in range(int(sizes.max(initial=0))):
            alive = np.flatnonzero(sizes > depth)
            keys, place = np.unique(node[alive] * len(p) + item[first[alive] + depth], return_inverse=True)
            node[alive] = place
            weight = np.zeros(len(keys), np.int64)
            np.add.at(weight, place, terms[alive])
            levels.append((keys // len(p), keys % len(p)))
            here, above = keys % len(p), keys // len(p)
            for parents, own in reversed(levels[:-1]):
                there, above = own[above], parents[above]
                for x, y in ((here, there), (there, here)):
                    change = (_gaps(p[x], p[y]) - _gaps(p[x], p0[y]) - _gaps(p0[x], p[y]) + _gaps(p0[x], p0[y]))
                    np.add.at(high, (owner[x], owner[y]), (change >> 32) * weight)
                    np.add.at(low, (owner[x], owner[y]), (change & 0xFFFFFFFF) * weight)
        x, y = np.nonzero((high != 0) | (low != 0))
        if len(x):
            known = list(names)
            yield batch(PAIRS, [known[i][0] for i in x], [known[i][1] for i in x], [known[i][1] for i in y],
                        [Decimal((h << 32) + v) for h, v in zip(high[x, y].tolist(), low[x, y].tolist())])


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    ``docs`` has ``text, lang, source``; nulls count as empty texts.  Terms
    are runs of letters and non-ASCII characters, with A-Z lower-cased; a
    language keeps those in at least ``min_documents`` of its rows (repeated
    rows are rows of their own).  Returns ``lang, source, part, item, value,
    rank``.  Part ``pair`` has the distance to each other source.  Part
    ``term`` has the ``top_terms`` terms that are more frequent in the source
    than in its language.  A source without kept terms has part ``pair``
    alone; a language without kept terms has distances of 0.
    """
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    texts = docs.select(*names, F.col("text").cast("string").alias("text"))
    by_source = (texts.mapInArrow(_count, "lang string, source string, term string, n long, documents long")
                 .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    rows = stored(by_source.groupBy("lang", "term")
                  .agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"),
                       F.collect_list(F.struct("source", "n")).alias("counts"))
                  .where(F.col("documents") >= min_documents).drop("documents"))
    each = rows.select("lang", "term", "lang_n", F.inline("counts"))

    totals = each.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    kept = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    zero = F.lit(0).cast("long")
    groups = stored(docs.select(*names).distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left").select(
        "lang", "source", F.coalesce("total", zero).alias("total"), F.coalesce("terms", zero).alias("terms"), "lang_total",
        F.when(F.col("terms") > 0, _frequency(zero, F.coalesce("total", zero), F.col("terms"))).alias("p0")))
    scored = each.join(groups, ["lang", "source"]).select(
        "lang", "term", "source", "p0", _frequency(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _frequency(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"))

    big = "decimal(38,0)"
    other = groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"))
    different = F.col("source") != F.col("item")
    nothing = groups.join(other, "lang").where(different).select(
        "lang", "source", "item", F.coalesce(F.col("terms").cast("decimal(19,0)") * _distance(F.col("p0"), F.col("q0")).cast("decimal(19,0)"),
                                             F.lit(0)).cast(big).alias("value"))
    levels = scored.groupBy("lang", "source", "p0", "p").agg(F.count(F.lit(1)).alias("times"))
    single = levels.join(other, "lang").where(different)

    def change(new: Column, old: Column) -> Column:
        return (F.col("times").cast("decimal(18,0)") * (new - old).cast("decimal(19,0)")).cast(big)

    p, p0, q0 = F.col("p"), F.col("p0"), F.col("q0")
    forth = single.select("lang", "source", "item", change(_distance(p, q0), _distance(p0, q0)).alias("value"))
    back = single.select("lang", F.col("item").alias("source"), F.col("source").alias("item"),
                         change(_distance(q0, p), _distance(q0, p0)).alias("value"))
    paths = (scored.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "p", "p0"))).alias("items"))
             .where(F.size("items") > 1).groupBy("lang", "items").agg(F.count(F.lit(1)).alias("terms")))
    shared = (paths.repartitionByRange("lang", "items").sortWithinPartitions("lang", "items")
              .mapInArrow(shared_corrections, f"lang string, source string, item string, value {big}"))
    pairs = (nothing.unionByName(forth).unionByName(back).unionByName(shared)
             .groupBy("lang", "source", "item").agg(F.sum("value").cast("long").alias("value")))
    terms = scored.where("p > q").select("lang", "source", F.col("term").alias("item"), _distance(p, F.col("q")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    columns = ("lang", "source", "part", "item", "value", "rank")
    return (pairs.withColumn("rank", rank).withColumn("part", F.lit("pair")).select(*columns).unionByName(
        terms.withColumn("rank", rank).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")).select(*columns)))


def document_sources(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare the sources of all documents, language by language."""
    return divergence(spark.read.parquet(f"{warehouse}/documents.parquet"))
