"""Phrases that occur together more often than their parts suggest.

All phrases of 2 to 5 words are counted in a burst trie, spread over the
cluster.  A phrase of five words that starts at some word holds all shorter
phrases that start there, so each word gives one row, its *window*:

* Tasks gather windows in hash containers, where equal ones become one with a
  count, and spill them as sorted runs.  All windows that begin with the same
  two words are one subtree, and go to the same partition whole.
* Prefixes that very many windows share are nodes of a shallow trie that all
  tasks know.  There the subtree bursts: its children are dealt out apart,
  and the node itself gets one count from each spill.
* A partition merges its runs, and goes down level by level.  Only a
  container with enough windows bursts into one container for each next word,
  since no phrase is more frequent than its beginning.

Words are 64-bit hashes until the end.  In the runs, the most frequent ones
are numbers, and the others stand in a list with each run.  Words that are too
rare can't be part of a frequent phrase.  A filter of fixed size leaves most
of them out of the windows; what slips through costs time, but changes no
count.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterseries.llm.frames import batch, stored
from meterseries.llm.pieces import byte_ranges
from meterseries.llm.words import Tokens, mix, splitter, text_blocks

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
#: A prefix bursts for all tasks when it begins at least one window in so many.
BURST_SHARE = 2048
#: Words of text for each partition of the trie.
PARTITION_WORDS = 2_000_000
#: Words that have a number in the runs.
NUMBERED = 1 << 20
#: Bits of the filter of frequent words.
FILTER_BITS = 1 << 26

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_WORDS = splitter(b" \t" + _BREAKS, ignore_case=True)
_BREAK = np.zeros(256, bool)
_BREAK[list(_BREAKS)] = True
_BLOCK = 8 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Kinds of counts from the first pass: all words of a language, one word, and prefixes of two words or more.
_ALL, _WORD = 0, 1


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.uint64, pa.Array]]:
    """Texts of one language at a time, with a number for the language."""
    for block in text_blocks(batches, size=_BLOCK):
        langs = block.column("lang")
        for lang in pc.unique(langs).to_pylist():
            seed = np.uint64(zlib.crc32(lang.encode()))
            yield lang, seed, block.column("text").filter(pc.equal(langs, lang))


def _prefix(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * _STEP + word)


class _Pieces:
    """Words of a text column, and how many more words follow each one in its piece."""

    def __init__(self, texts: pa.Array, keep: np.ndarray | None = None):
        self.tokens = tokens = Tokens(texts, _WORDS)
        n = len(tokens.starts)
        self.words = tokens.hashes
        broken = np.append(0, np.cumsum(_BREAK[tokens.data]))
        last = np.ones(n, bool)
        last[:-1] = broken[tokens.starts[1:]] > broken[tokens.ends[:-1]]
        ends = tokens.first[1:][tokens.counts > 0] - 1
        last[ends] = True
        if keep is not None and n:
            held = keep[(self.words & np.uint64(len(keep) * 8 - 1)) >> np.uint64(3)] >> (self.words & np.uint64(7)) & 1
            rare = held == 0
            last |= rare
            last[:-1] |= rare[1:]
        stops = np.flatnonzero(last)
        self.more = stops[np.searchsorted(stops, np.arange(n))] - np.arange(n) if n else np.zeros(0, np.int64)

    def windows(self, at: np.ndarray) -> np.ndarray:
        """Up to five words from each position on, padded with 0."""
        out = np.zeros((len(at), LONGEST), np.uint64)
        for j in range(LONGEST):
            inside = self.more[at] >= j
            out[inside, j] = self.words[at[inside] + j]
        return out


FIRST = pa.schema([("lang", pa.string()), ("kind", pa.int32()), ("code", pa.int64()), ("word", pa.string()), ("n", pa.int64())])


def _count_words(burst_share: int) -> Callable:
    """Counts of words, and of the prefixes that begin many windows of a block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, seed, texts in _by_language(batches):
            pieces = _Pieces(texts)
            tokens, n = pieces.tokens, len(pieces.words)
            if not n:
                continue
            codes, example, counts = np.unique(pieces.words, return_index=True, return_counts=True)
            names = byte_ranges(tokens.data, tokens.starts[example], tokens.ends[example], lower=True)
            yield batch(FIRST, [lang] * len(codes), np.full(len(codes), _WORD, np.int32), codes.view(np.int64), names, counts)
            kinds, found, sums = [_ALL], [0], [n]
            at, prefix = np.arange(n), _prefix(np.full(n, seed), pieces.words)
            for length in range(2, LONGEST):
                longer = pieces.more[at] >= length - 1
                at = at[longer]
                prefix = _prefix(prefix[longer], pieces.words[at + length - 1])
                codes, place, counts = np.unique(prefix, return_inverse=True, return_counts=True)
                many = counts >= max(2, n // (2 * burst_share))
                kinds += [length] * int(many.sum())
                found += codes[many].view(np.int64).tolist()
                sums += counts[many].tolist()
                at, prefix = at[many[place]], prefix[many[place]]
            yield batch(FIRST, [lang] * len(kinds), kinds, found, [None] * len(kinds), sums)
    return run


RUNS = pa.schema([("bucket", pa.int64()), ("lang", pa.string()), ("others", pa.binary()), ("windows", pa.binary()),
                  ("levels", pa.binary()), ("counts", pa.binary())])


def _numbers(windows: np.ndarray, numbered: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows as numbers: 0 for padding, then the ``numbered`` words from 1 on, then the others, which are returned."""
    words, place = np.unique(windows, return_inverse=True)
    at = np.minimum(np.searchsorted(numbered, words, sorter=order), max(0, len(numbered) - 1))
    found = numbered[order[at]] == words if len(numbered) else np.zeros(len(words), bool)
    found[words == 0] = False
    number = np.zeros(len(words), np.uint32)
    number[found] = order[at[found]] + 1
    others = ~found & (words != 0)
    number[others] = len(numbered) + 1 + np.arange(int(others.sum()))
    return number[place].reshape(windows.shape), words[others]


def _planes(numbers: np.ndarray) -> bytes:
    """4-byte numbers with equal bytes side by side, which compresses better."""
    return np.ascontiguousarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _spill(lang: str, windows: np.ndarray, levels: np.ndarray, keys: np.ndarray, counts: np.ndarray, buckets: int,
           numbered: np.ndarray, number_order: np.ndarray) -> pa.RecordBatch:
    """Equal windows merged, sorted, and cut into a run for each partition; ``keys`` are the hashes of the subtrees."""
    whole = keys.copy()
    for j in range(LONGEST):
        whole = _prefix(whole, windows[:, j])
    half = np.uint64(32)
    order = np.argsort(keys >> half << half | whole >> half)
    windows, levels, keys, counts = windows[order], levels[order], keys[order], counts[order]
    new = np.ones(len(keys), bool)
    new[1:] = (windows[1:] != windows[:-1]).any(axis=1) | (levels[1:] != levels[:-1])
    counts = np.add.reduceat(counts, np.flatnonzero(new)).astype(np.uint32)
    levels = levels[new]
    numbers, others = _numbers(windows[new], numbered, number_order)
    bucket = ((keys[new] >> half) * np.uint64(buckets) >> half).astype(np.int64)
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    base, rows = len(numbered) + 1, []
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(bucket)]):
        part = numbers[start:end].T
        own = np.unique(part[part >= base])
        if len(own):
            part = np.where(part >= base, base + np.searchsorted(own, part), part)
        rows.append((int(bucket[start]), lang, others[own - base].tobytes(), _planes(part), levels[start:end].tobytes(),
                     _planes(counts[start:end])))
    return batch(RUNS, *zip(*rows))


def _windows(keep: np.ndarray, numbered: np.ndarray, burst: list[np.ndarray], buckets: int) -> Callable:
    """The first half of the count: windows of a block as sorted runs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(numbered)
        for lang, seed, texts in _by_language(batches):
            pieces = _Pieces(texts, keep)
            at = np.flatnonzero(pieces.more >= 1)
            if not len(at):
                continue
            windows = pieces.windows(at)
            prefix = _prefix(_prefix(np.full(len(at), seed), windows[:, 0]), windows[:, 1])
            levels = np.full(len(at), 2, np.uint8)
            keys, nodes = prefix.copy(), []
            moving = np.arange(len(at))
            for length in range(2, LONGEST):  # down the nodes that burst for all tasks
                hit = np.isin(prefix, burst[length - 2])
                moving, prefix = moving[hit], prefix[hit]
                if not len(moving):
                    break
                _, example, counts = np.unique(prefix, return_index=True, return_counts=True)
                own = windows[moving[example]].copy()
                own[:, length:] = 0
                nodes.append((own, np.full(len(own), length, np.uint8), prefix[example], counts))
                levels[moving] = length + 1  # 0 where the window ends here: the node's count has it
                longer = windows[moving, length] != 0
                levels[moving[~longer]] = 0
                moving = moving[longer]
                prefix = _prefix(prefix[longer], windows[moving, length])
                keys[moving] = prefix
            stay = levels > 0
            parts = [(windows[stay], levels[stay], keys[stay], np.ones(int(stay.sum()), np.int64)), *nodes]
            yield _spill(lang, *(np.concatenate(x) for x in zip(*parts)), buckets, numbered, order)
    return run


FOUND = pa.schema([("lang", pa.string()), ("phrase", pa.list_(pa.int64())), ("a", pa.int64())])


def _merge(min_count: int, numbered: np.ndarray) -> Callable:
    """The second half: merge the runs of a partition and go down the trie, as far as containers are large enough."""
    def run(table: pa.Table) -> pa.Table:
        out, base = [], len(numbered) + 1
        langs = table.column("lang").to_pylist()
        for lang in sorted(set(langs)):
            runs = table.filter(pa.array([x == lang for x in langs])).to_pylist()
            others = np.unique(np.concatenate([np.frombuffer(r["others"], np.uint64) for r in runs]))
            words, columns = np.concatenate([np.zeros(1, np.uint64), numbered, others]), []
            for r in runs:
                part, own = _from_planes(r["windows"]), np.frombuffer(r["others"], np.uint64)
                if len(own):
                    part[part >= base] = (base + np.searchsorted(others, own))[part[part >= base] - base]
                columns.append(part.reshape(LONGEST, -1))
            windows = np.concatenate(columns, axis=1)
            levels = np.concatenate([np.frombuffer(r["levels"], np.uint8) for r in runs])
            counts = np.concatenate([_from_planes(r["counts"]) for r in runs]).astype(np.int64)
            node, width = windows[0].astype(np.int64), len(words)
            for length in range(2, LONGEST + 1):
                going = windows[length - 1] > 0
                windows, levels, counts, node = windows[:, going], levels[going], counts[going], node[going]
                if not len(node):
                    break
                keys, example, node = np.unique(node * width + windows[length - 1], return_index=True, return_inverse=True)
                total = np.zeros(len(keys), np.int64)
                counted = levels <= length
                np.add.at(total, node[counted], counts[counted])
                open_node = np.zeros(len(keys), bool)
                open_node[node[~counted]] = True  # a task counted this node apart, in another partition
                found = np.flatnonzero(total >= min_count)
                if len(found):
                    codes = words[windows[:length, example[found]]].T.reshape(-1).view(np.int64)
                    out.append(pa.Table.from_batches([batch(FOUND, [lang] * len(found), pa.ListArray.from_arrays(
                        pa.array(np.arange(0, len(codes) + 1, length, dtype=np.int32)), pa.array(codes)), total[found])]))
                stay = (total >= min_count)[node] | open_node[node]
                windows, levels, counts, node = windows[:, stay], levels[stay], counts[stay], node[stay]
        return pa.concat_tables(out) if out else FOUND.empty_table()
    return run


def _filter(words: DataFrame) -> np.ndarray:
    """Which hashes the frequent words have: a bit for each, in a table of fixed size that the driver holds."""
    place = F.col("code").bitwiseAND(F.lit(FILTER_BITS - 1))
    size = 32768
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    parts = words.select(place.alias("place")).groupBy(F.expr(f"place div {size}").alias("part")).agg(
        F.bitmap_construct_agg(F.expr(f"place % {size}")).alias("bits"))
    for row in parts.toLocalIterator():
        bits[row.part * size // 8:(row.part + 1) * size // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def phrase_counts(texts: DataFrame, min_count: int = MIN_COUNT, burst_share: int = BURST_SHARE,
                  partition_words: int = PARTITION_WORDS, numbered_words: int = NUMBERED) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Frequent phrases, frequent words, and the size of each language.

    ``texts`` has ``lang, text``, without null languages.  The phrases are
    ``lang, phrase`` (hashes of 2 to 5 words), ``a`` (occurrences); the words
    ``lang, code, word, n``; the languages ``lang, n``.
    """
    first = stored(texts.mapInArrow(_count_words(burst_share), "lang string, kind int, code long, word string, n long")
                   .groupBy("lang", "kind", "code", "word").agg(F.sum("n").alias("n"))
                   .where((F.col("kind") != _WORD) | (F.col("n") >= min_count)))
    words = first.where(F.col("kind") == _WORD).select("lang", "code", "word", "n")
    langs = first.where(F.col("kind") == _ALL).select("lang", "n")
    total = langs.agg(F.sum("n")).first()[0] or 0
    # At most 2 * burst_share prefixes of each length have such a count.
    hot = first.where((F.col("kind") > _WORD) & (F.col("n") >= max(min_count, total // burst_share))).select("kind", "code").collect()
    burst = [np.array([r.code for r in hot if r.kind == k], np.int64).view(np.uint64) for k in range(2, LONGEST)]
    numbered = words.groupBy("code").agg(F.sum("n").alias("n")).orderBy(F.col("n").desc(), "code").limit(numbered_words)
    numbered = numbered.select("code").toArrow().column("code").to_numpy().view(np.uint64)
    runs = texts.mapInArrow(_windows(_filter(words), numbered, burst, total // partition_words + 1),
                            "bucket long, lang string, others binary, windows binary, levels binary, counts binary")
    found = runs.groupBy("bucket").applyInArrow(_merge(min_count, numbered), "lang string, phrase array<long>, a long")
    return stored(found), words, langs


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``text, lang``.  A-Z are lower-cased; phrases don't cross
    line ends or the marks ``.,;:!?``.  A phrase with ``a`` occurrences is cut
    in two where its parts, with ``l`` and ``r`` occurrences, explain it best;
    ``score`` is ``floor(1000 * a * n / (l * r))`` with ``n`` words in the
    language.  Phrases that a longer one always contains are left out.

    Null texts are empty, a null language is ``und``, repeated rows count as
    often as they come, and an empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    phrases, words, langs = phrase_counts(texts, min_count)
    known = phrases.unionByName(words.select("lang", F.array("code").alias("phrase"), F.col("n").alias("a")))

    size = F.size("phrase")
    # A longer phrase is at most as frequent as those inside, so looking at one more word is enough.
    inside = phrases.where(size > 2).select("lang", "a", F.explode(F.array(
        F.slice("phrase", 1, size - 1), F.slice("phrase", 2, size - 1))).alias("phrase")).distinct()
    kept = phrases.join(inside, ["lang", "phrase", "a"], "left_anti")
    cuts = kept.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.slice("phrase", F.lit(1), F.col("k")).alias("left"),
        F.slice("phrase", F.col("k") + 1, size - F.col("k")).alias("right"))
    left = known.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = known.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))

    def exact(column: Column) -> Column:
        return column.cast("decimal(16,0)")

    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * (exact(F.col("a")) * exact(F.col("n"))),
                            exact(F.col("l")) * exact(F.col("r")))
    scored = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(langs, "lang")
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best")))
    texts_of = (scored.select("lang", "phrase", "a", "n", "best", F.posexplode("phrase").alias("place", "code"))
                .join(words.select("lang", "code", "word"), ["lang", "code"])
                .groupBy("lang", "phrase", "a", "n", "best")
                .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]), " ").alias("text")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("best.score").desc(), F.col("a").desc(), "text"))
    return (texts_of.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", F.col("text").alias("phrase"), "a", "best.l", "best.r", "n", "best.score"))


def document_phrases(spark: SparkSession, warehouse: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(spark.read.parquet(f"{warehouse}/documents.parquet"))
