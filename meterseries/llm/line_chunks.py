"""Removing groups of lines that repeat across documents.

Documents are cut by content.  Every two neighbouring lines are compared with
those of all documents, and a chunk goes from where such pairs start to repeat
earlier ones to where they stop.  So a repeated passage of two lines or more
is a chunk of its own, whatever stands around it, and is removed as a whole.
The first occurrence stays.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterseries.llm.frames import batch, stored
from meterseries.llm.words import LINES, Tokens, full_runs, text_blocks


def _line_pairs(batches):
    """Every two neighbouring lines: the number of the first, and a 128-bit digest of their bytes."""
    schema = pa.schema([("doc_id", pa.int64()), ("version", pa.int64()), ("line", pa.int32()), ("key_a", pa.int64()), ("key_b", pa.int64())])
    for block in text_blocks(batches):
        lines = Tokens(block.column("text"), LINES)
        at, counts = full_runs(lines.first, 2)
        row = np.repeat(np.arange(block.num_rows), counts)
        data = lines.data.data
        keys = np.frombuffer(b"".join(blake2b(data[a:b], digest_size=16).digest() for a, b in
                                      zip(lines.starts[at].tolist(), lines.ends[at + 1].tolist())), np.int64).reshape(-1, 2)
        yield batch(schema, *(block.column(c).take(pa.array(row)) for c in ("doc_id", "version")),
                    (at - lines.first[row]).astype(np.int32), keys[:, 0], keys[:, 1])


def _without(texts: pd.Series, pairs: pd.Series) -> pd.DataFrame:
    """Texts without the lines of the given pairs, with their numbers of lines and of lines removed."""
    out, lines, removed = [], [], []
    for text, starts in zip(texts, pairs):
        kept, total, drop = text, 0, set()
        if text is not None and starts is None:
            total = sum(map(bool, text.split("\n")))
        elif text is not None:
            drop = {int(i) + k for i in starts for k in (0, 1)}
            left, gone = [], 0 in drop
            for line in text.split("\n"):  # empty lines belong to the line before them
                if line:
                    gone = total in drop
                    total += 1
                if not gone:
                    left.append(line)
            kept = "\n".join(left)
        out.append(kept)
        lines.append(total)
        removed.append(len(drop))
    return pd.DataFrame({"text": out, "lines": lines, "removed": removed})


def repeated_pairs(docs: DataFrame) -> DataFrame:
    """Neighbouring lines that repeat earlier ones: ``repeats_in, repeats_version`` and ``repeats``, the first line of each pair.

    The first two are the document's id and a hash of its text, since rows
    with the same id may have different texts.  Rows without an id are left out.

    "Earlier" is by document id, then by place in the document.  What counts
    is whether the earlier place has the lines in the input, not whether it
    keeps them.  Two pairs that share a line don't repeat each other.
    """
    text = F.col("text").cast("string")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text")).where("doc_id is not null")
    pairs = stored(texts.mapInArrow(_line_pairs, "doc_id long, version long, line int, key_a long, key_b long"))
    first = (pairs.groupBy(F.col("key_a").alias("same_a"), F.col("key_b").alias("same_b"))
             .agg(F.min(F.struct("doc_id", "version", "line")).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1"))
    same_document = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))
    later = (pairs.join(first, (F.col("key_a") == F.col("same_a")) & (F.col("key_b") == F.col("same_b")))
             .where(~same_document | (F.col("line") > F.col("first.line") + 1)))
    return later.groupBy(F.col("doc_id").alias("repeats_in"), F.col("version").alias("repeats_version")).agg(F.collect_set("line").alias("repeats"))


def remove_repeats(docs: DataFrame, counts: bool = False) -> DataFrame:
    """The documents without line chunks that repeat earlier ones; all columns and rows stay.

    A document of which nothing is left keeps an empty text; null texts stay
    null.  Rows that repeat an id and its text are the same document, so a
    repeated row loses nothing to its twin.  Rows without an id are left as they
    are, and remove nothing from others.  ``counts`` adds ``n_lines`` and
    ``n_removed`` (lines that aren't empty, before the removal).
    """
    found = repeated_pairs(docs)
    same = (docs["doc_id"].cast("long") == found["repeats_in"]) & (F.xxhash64(docs["text"].cast("string")) == found["repeats_version"])
    joined = docs.hint("merge").join(found, same, "left")
    without = F.pandas_udf(_without, "text string, lines int, removed int")
    result = joined.select(*(docs[c] for c in docs.columns if c != "text"),
                           without(docs["text"].cast("string"), found["repeats"]).alias("text"))
    columns = [F.col("text.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return result.select(*columns, *([F.col("text.lines").cast("long").alias("n_lines"),
                                      F.col("text.removed").cast("long").alias("n_removed")] if counts else []))


def documents_without_repeats(spark: SparkSession, warehouse: str) -> DataFrame:
    """All documents without repeated line chunks, with the number of lines each had and lost."""
    docs = spark.read.parquet(f"{warehouse}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs, counts=True)
