"""Removing passages that an earlier document has, by FM-index search.

A passage is a window of 13 consecutive words.  To compare all documents with
all others without a pass per pair, windows are dealt out by content: each
belongs to its minimizer, the smallest hash of the five-word runs in it.  Equal
windows have equal minimizers, so they land in the same shard.

1. Minimizers that two documents have are found; all other text is settled.
2. Stretches of text around shared minimizers go to the shard of the minimizer.
3. Each shard builds a compressed FM-index of its stretches: a suffix order, and
   the Burrows-Wheeler transform in a wavelet structure of packed bits.  Backward
   search extends all windows word by word, and gives up those that occur once.
   Where a whole window is matched, the smallest document in its range counts.

Equal stretches are indexed and searched once.  Each task puts its own copies
together before the shuffle, so a passage in a third of all documents reaches
a shard once per task, not once per document.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterseries.llm.frames import batch, lists, total_bytes
from meterseries.llm.words import WORDS, Tokens, power_tables, full_runs, mix, ranges, runs, text_blocks

WINDOW = 13
ANCHOR = 5
#: Text per shard, and minimizers or words that a task gathers before it passes them on.
SHARD_BYTES = 16 << 20
GATHER = 1 << 20


# -- minimizers ------------------------------------------------------------------------------------------------

def minimizers(tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, row and minimizer of every window of the rows."""
    anchors = runs(tokens.hashes, ANCHOR)
    width, done = WINDOW - ANCHOR + 1, 1
    least = anchors.copy()
    while done < width:  # the minimum over ``width`` anchors, in doubling steps
        step = min(done, width - done)
        if len(least) > step:
            least[:-step] = np.minimum(least[:-step], least[step:])
        done += step
    at, counts = full_runs(tokens.first, WINDOW)
    return at, np.repeat(np.arange(len(counts)), counts), least[at]


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of rows with equal values begin."""
    n = len(columns[0])
    new = np.zeros(n, bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


_PACK = pa.schema([("shard", pa.int32()), ("settled", pa.bool_()), ("values", pa.binary()), ("docs", pa.binary())])


def _by_shard(values: np.ndarray, docs: np.ndarray, shards: int, settled: bool):
    """Arrays cut into one row per shard; settled ones are only passed through, so they go round by document."""
    shard = (docs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20) if settled else values >> np.uint64(1)) % np.uint64(shards)
    order = np.lexsort((docs, shard))
    shard, values, docs = shard[order].astype(np.int32), values[order], docs[order]
    edge = np.append(_starts(shard), len(shard)) if len(shard) else [0]
    cuts = list(zip(edge[:-1], edge[1:]))
    if cuts:
        yield batch(_PACK, [shard[a] for a, _ in cuts], [settled] * len(cuts), [values[a:b].tobytes() for a, b in cuts],
                    [docs[a:b].tobytes() for a, b in cuts])


def _gather_minimizers(shards: int):
    def gather(batches):
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush():
            values, docs = (np.concatenate(x) for x in zip(*held))
            held.clear()
            order = np.lexsort((docs, values))
            values, docs = values[order], docs[order]
            one = _starts(values, docs)
            values, docs = values[one], docs[one]
            first = _starts(values)
            several = np.diff(np.append(first, len(values))) > 1
            later = np.ones(len(values), bool)
            later[first] = False
            # The lowest bit tells that the minimizer is known to be shared.
            yield from _by_shard(values[first] & ~np.uint64(1) | several.astype(np.uint64), docs[first], shards, False)
            yield from _by_shard(values[later] & ~np.uint64(1), docs[later], shards, True)

        for block in text_blocks(batches):
            _, rows, least = minimizers(Tokens(block.column("text"), WORDS))
            new = _starts(rows, least) if len(rows) else rows
            held.append((least[new] & ~np.uint64(1), block.column("doc_id").to_numpy()[rows[new]]))
            if sum(len(v) for v, _ in held) >= GATHER:
                yield from flush()
        if held:
            yield from flush()

    return gather


def _parcels(values: np.ndarray, docs: np.ndarray, tags: np.ndarray, shards: int) -> pa.Table:
    """A shard's findings about documents, in one row per group of documents and not one per document."""
    group = docs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20) if len(docs) else np.zeros(0, np.uint64)
    group = (group % np.uint64(shards)).astype(np.int32)
    order = np.lexsort((docs, group))
    edge = np.append(_starts(group[order]), len(order)) if len(order) else [0]
    parts = [order[a:b] for a, b in zip(edge[:-1], edge[1:])]
    return pa.table({"parcel": pa.array([group[x[0]] for x in parts], pa.int32()),
                     "values": pa.array([values[x].tobytes() for x in parts], pa.binary()),
                     "docs": pa.array([docs[x].tobytes() for x in parts], pa.binary()),
                     "tags": pa.array([tags[x].tobytes() if len(tags) else b"" for x in parts], pa.binary())})


def _by_document(table: pa.Table) -> pa.Table:
    """All findings about each document: ``owner, found``, and ``tags`` with the text that each is about, if they have one."""
    values, docs, tags = (np.frombuffer(b"".join(table.column(c).to_pylist()), t)
                          for c, t in (("values", np.int64), ("docs", np.int64), ("tags", np.int32)))
    order = np.argsort(docs, kind="stable")
    first = _starts(docs[order])
    size = np.diff(np.append(first, len(docs)))
    return pa.table({"owner": docs[order][first], "found": lists(values[order], size, pa.int64()),
                     "tags": lists(tags[order], size, pa.int32()) if len(tags) else lists(tags, np.zeros(len(size), int), pa.int32())})


def _shared_minimizers(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimizers of a shard that more than one document has, with the documents; whichever text they are in."""
    values, docs = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("values", np.uint64), ("docs", np.int64)))
    settled = np.repeat(table.column("settled").to_numpy(), [len(x) // 8 for x in table.column("values").to_pylist()])
    done_values, done_docs = values[settled], docs[settled]
    values, docs = values[~settled], docs[~settled]
    known, plain = values & np.uint64(1), values & ~np.uint64(1)
    order = np.lexsort((docs, plain))
    plain, docs, known = plain[order], docs[order], known[order]
    if len(plain):
        first = _starts(plain)
        size = np.diff(np.append(first, len(plain)))
        shared = (docs[first] != docs[first + size - 1]) | (np.maximum.reduceat(known, first) > 0)
        keep = np.repeat(shared, size)
        plain, docs = plain[keep], docs[keep]
    return np.concatenate([plain, done_values]).view(np.int64), np.concatenate([docs, done_docs]), np.zeros(0, np.int32)


# -- stretches of text around shared minimizers -----------------------------------------------------------------

_STRETCHES = pa.schema([("shard", pa.int32()), ("words", pa.binary()), ("sizes", pa.binary()), ("anchors", pa.binary()),
                        ("docs", pa.binary()), ("tags", pa.binary()), ("places", pa.binary()), ("settled", pa.binary())])


def _stretch_hashes(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    up, down = power_tables(len(words) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * up[:len(words)])])
    return mix((sums[starts + sizes] - sums[starts]) * down[starts] + sizes.astype(np.uint64))


def text_tags(tokens: Tokens) -> np.ndarray:
    """A number for each row's words, which tells texts with the same id apart."""
    return _stretch_hashes((tokens.hashes >> np.uint64(32)).astype(np.uint32), tokens.first[:-1], tokens.counts).astype(np.int32)


def _gather_stretches(shards: int):
    def gather(batches):
        held: list[tuple] = []

        def flush():
            words, sizes, anchors, docs, tags, places = (np.concatenate(x) for x in zip(*held))
            held.clear()
            starts = np.cumsum(sizes) - sizes
            same = _stretch_hashes(words, starts, sizes)
            order = np.lexsort((docs, same))
            first = _starts(same[order])
            least = np.repeat(docs[order][first], np.diff(np.append(first, len(order))))
            copy = np.zeros(len(docs), bool)
            copy[order] = docs[order] > least
            shard = np.where(copy, docs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20), anchors >> np.uint64(1)) % np.uint64(shards)
            order = np.lexsort((docs, shard))
            shard = shard[order]
            edge = np.append(_starts(shard), len(shard))
            rows: list[list] = [[] for _ in _STRETCHES]
            for a, b in zip(edge[:-1], edge[1:]):
                at = order[a:b]
                sent = at[~copy[at]]
                gone = at[copy[at]]
                for column, value in zip(rows, (int(shard[a]), words[ranges(starts[sent], sizes[sent])].tobytes(), sizes[sent].astype(np.int32).tobytes(),
                                                anchors[sent].tobytes(), docs[sent].tobytes(), tags[sent].tobytes(), places[sent].astype(np.int32).tobytes(),
                                                np.stack([docs[gone], tags[gone], places[gone] << 32 | places[gone] + sizes[gone]]).tobytes())):
                    column.append(value)
            yield batch(_STRETCHES, *rows)

        for block in text_blocks(batches):
            tokens = Tokens(block.column("text"), WORDS)
            at, rows, least = minimizers(tokens)
            least &= ~np.uint64(1)
            shared = block.column("found")
            counts = np.diff(np.asarray(shared.offsets))
            salt = np.uint64(0xD6E8FEB86659FD93)
            wanted = np.sort(mix(np.asarray(shared.flatten()).view(np.uint64) + np.repeat(np.arange(len(counts)), counts).astype(np.uint64) * salt))
            first = _starts(rows, least) if len(rows) else rows
            size = np.diff(np.append(first, len(rows)))
            mine = mix(least[first] + rows[first].astype(np.uint64) * salt)
            place = np.searchsorted(wanted, mine)
            hit = np.flatnonzero(wanted[np.minimum(place, len(wanted) - 1)] == mine) if len(wanted) else place[:0]
            if not len(hit):
                continue
            start, length = at[first[hit]], size[hit] + WINDOW - 1
            words = (tokens.hashes >> np.uint64(32)).astype(np.uint32)
            row = rows[first[hit]]
            held.append((words[ranges(start, length)], length, least[first[hit]], block.column("doc_id").to_numpy()[row],
                         text_tags(tokens)[row], start - tokens.first[row]))
            if sum(len(h[0]) for h in held) >= GATHER:
                yield from flush()
        if held:
            yield from flush()

    return gather


# -- index -----------------------------------------------------------------------------------------------------

class FMIndex:
    """A compressed index of a sequence of small numbers that finds where patterns of up to 16 occur.

    The sequence ends with a 0.  ``order`` has the suffixes sorted by their
    first 16 symbols, which is all that patterns of that length need.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        rank, step = symbols.astype(np.int64), 1
        while step < 16:
            following = np.zeros(n, np.int64)
            following[:n - step] = rank[step:] + 1
            pair = rank * (rank.max() + 2) + following
            self.order = np.argsort(pair, kind="stable")
            ordered = pair[self.order]
            rank = np.empty(n, np.int64)
            rank[self.order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
            step *= 2
        transform = symbols[self.order - 1].astype(np.int64)  # the symbol before each suffix
        self.levels, self.bits, self.counts, self.zeros = int(symbols.max()).bit_length(), [], [], []
        for level in reversed(range(self.levels)):
            bit = transform >> level & 1
            packed = np.packbits(bit.astype(np.uint8), bitorder="little")
            packed = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view(np.uint64)
            ones = np.bitwise_count(packed).astype(np.int64)
            self.bits.append(packed)
            self.counts.append(np.cumsum(ones) - ones)
            self.zeros.append(n - int(bit.sum()))
            transform = np.concatenate([transform[bit == 0], transform[bit == 1]])
        total = np.bincount(symbols)
        self.before = np.cumsum(total) - total
        self.base = self._follow(np.arange(len(total)), np.zeros(len(total), np.int64))

    def _follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for k in range(self.levels):
            word = at >> 6
            ones = self.counts[k][word] + np.bitwise_count(self.bits[k][word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbols >> (self.levels - 1 - k) & 1, self.zeros[k] + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with a symbol followed by what the given ranges start with."""
        shift = self.before[symbols] - self.base[symbols]
        return self._follow(symbols, low) + shift, self._follow(symbols, high) + shift


def earliest_owner(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window of each stretch: its first word's position, and the smallest document with the same window.

    Windows that occur once in all stretches have their own document.
    """
    _, symbols = np.unique(words, return_inverse=True)
    # Every stretch is followed by a 0, so no match runs from one into the next.
    text = np.zeros(len(words) + len(starts), np.int64)
    moved = starts + np.arange(len(starts))
    text[ranges(moved, sizes)] = symbols[ranges(starts, sizes)] + 1
    owner = np.repeat(docs, sizes + 1)
    index = FMIndex(text)
    windows = sizes - WINDOW + 1
    at = ranges(moved, windows)
    result = np.repeat(docs, windows)
    active = np.arange(len(at))
    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(text))
    for back in reversed(range(WINDOW)):
        low, high = index.extend(text[at[active] + back], low, high)
        more = high - low > 1
        active, low, high = active[more], low[more], high[more]
    if len(active):
        span, which = np.unique(low, return_index=True)
        ends = high[which]
        least = np.minimum.reduceat(np.append(owner[index.order], np.iinfo(np.int64).max), np.stack([span, ends], 1).ravel())[::2]
        result[active] = least[np.searchsorted(span, low)]
    return ranges(starts, windows), result


def _search_shard(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ranges to remove (start and end in one number), as far as this shard can tell, with their documents and texts."""
    words, sizes, anchors, docs, tags, places = (
        np.frombuffer(b"".join(table.column(c).to_pylist()), t)
        for c, t in (("words", np.uint32), ("sizes", np.int32), ("anchors", np.uint64), ("docs", np.int64), ("tags", np.int32), ("places", np.int32)))
    done = [np.frombuffer(x, np.int64).reshape(3, -1) for x in table.column("settled").to_pylist()]
    owner, about, cuts = ([x[k] for x in done] for k in range(3))
    places = places.astype(np.int64)
    if len(docs):
        sizes = sizes.astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        same = _stretch_hashes(words, starts, sizes)
        order = np.lexsort((docs, same, anchors))
        first = _starts(anchors[order], same[order])
        group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
        lead = order[first]
        later = docs[order] > docs[lead][group]
        gone = order[later]
        owner.append(docs[gone])
        about.append(tags[gone])
        cuts.append(places[gone] << 32 | places[gone] + sizes[gone])
        # A window can only occur in another stretch with the same minimizer.
        alone = np.bincount(np.unique(anchors[lead], return_inverse=True)[1])
        company = alone[np.unique(anchors[lead], return_inverse=True)[1]] > 1
        asked = np.flatnonzero(company)
        if len(asked):
            leads = lead[asked]
            length = sizes[leads]
            text = words[ranges(starts[leads], length)]
            begins = np.cumsum(length) - length
            window, least = earliest_owner(text, begins, length, docs[leads])
            stretch = np.repeat(np.arange(len(leads)), length - WINDOW + 1)
            hit = np.flatnonzero(least < docs[leads][stretch])
            if len(hit):
                offset = window[hit] - begins[stretch[hit]]
                edge = _starts(stretch[hit], offset - np.arange(len(hit)))
                last = np.append(edge[1:], len(hit)) - 1
                part, a, b = stretch[hit][edge], offset[edge], offset[last] + WINDOW
                # Back from the leading stretch to each place where its own document has it.
                twins = order[~later]
                twin_group = group[~later]
                low, high = (np.searchsorted(twin_group, asked[part], side) for side in ("left", "right"))
                twin = twins[ranges(low, high - low)]
                owner.append(docs[twin])
                about.append(tags[twin])
                cuts.append(places[twin] + np.repeat(a, high - low) << 32 | places[twin] + np.repeat(b, high - low))
    owner, about, cuts = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (owner, about, cuts))
    return cuts, owner, about.astype(np.int32)


# -- removal ---------------------------------------------------------------------------------------------------

def _remove(batches):
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())])
    for block in text_blocks(batches):
        total, removed, kept = [], [], []
        own = text_tags(Tokens(block.column("text"), WORDS))
        for text, cuts, tags, tag in zip(block.column("text"), block.column("found"), block.column("tags"), own):
            words = (text.as_py() or "").encode().split()
            total.append(len(words))
            if cuts.is_valid:
                cuts = np.asarray(cuts.values)[np.asarray(tags.values) == tag]
                change = np.bincount(cuts >> 32, minlength=len(words) + 1) - np.bincount(cuts & 0xFFFFFFFF, minlength=len(words) + 1)
                words = list(compress(words, (np.cumsum(change)[:-1] == 0).tolist()))
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield batch(schema, block.column("doc_id"), total, removed, kept)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents without the words of passages that an earlier document has: ``doc_id, n_words, n_removed, kept``.

    "Earlier" means a smaller id.  Words are compared as they are.  What
    counts is whether the other document has the passage in the input, not
    whether it keeps it.  ``kept`` has the remaining words, joined by one space.

    Null texts have no words.  Rows that repeat an id are the same document,
    and with several texts under one id, each row keeps what no smaller id has.
    Rows without an id are left as they are, and remove nothing from others.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shards = max(1, -(-total_bytes(texts) // SHARD_BYTES))

    def per_document(packed: DataFrame, find) -> DataFrame:
        return (packed.groupBy("shard").applyInArrow(lambda t: _parcels(*find(t), shards), "parcel int, values binary, docs binary, tags binary")
                .groupBy("parcel").applyInArrow(_by_document, "owner long, found array<long>, tags array<int>"))

    def with_texts(found: DataFrame, how: str) -> DataFrame:
        # Null-safe in both joins, so that the plan is the same for the texts and Spark shuffles them once.
        return texts.join(found, F.col("doc_id").eqNullSafe(F.col("owner")), how).select("doc_id", "text", "found", "tags")

    shared = per_document(texts.where("doc_id is not null").mapInArrow(
        _gather_minimizers(shards), "shard int, settled boolean, values binary, docs binary"), _shared_minimizers)
    cuts = per_document(with_texts(shared, "inner").mapInArrow(
        _gather_stretches(shards), "shard int, words binary, sizes binary, anchors binary, docs binary, tags binary, places binary, settled binary"),
        _search_shard)
    return with_texts(cuts, "left").mapInArrow(_remove, "doc_id long, n_words long, n_removed long, kept binary")


def documents_without_passages(spark: SparkSession, warehouse: str) -> DataFrame:
    """What is left of every document, as numbers of words and a checksum of the kept words."""
    kept = without_repeated_passages(spark.read.parquet(f"{warehouse}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
