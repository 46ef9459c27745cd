"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its subwords (byte n-grams within
words, hashed into a fixed number of buckets).  A linear softmax on this
average gives the language.  Embeddings and softmax are trained together by
stochastic gradient descent on a bounded sample of labelled documents.  Part
of the sample is held back to calibrate the scores and the score below which a
prediction is rejected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterseries.llm.frames import batch, sample
from meterseries.llm.words import text_blocks, text_bytes

UNKNOWN = "und"
BUCKETS = 1 << 14
SUBWORDS = (2, 3, 4)
#: Labelled documents per language that the model is fitted on.
SAMPLE_PER_LANGUAGE = 500

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)


@dataclass
class LanguageModel:
    """What each subword bucket adds to each language's logit, with the calibration of the scores."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    sharpness: float
    accept: float


def subword_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each subword length: the bucket of every subword, and the number of subwords in each row.

    Letters are compared without case (A-Z) and everything else in ASCII
    counts as a space.  A subword may begin or end with a space, which marks
    the edge of a word, but has none inside.
    """
    data, offsets = text_bytes(texts)
    data = _LETTERS[data].astype(np.uint32)
    blank = data == 32
    for n in SUBWORDS:
        size = len(data) - n + 1
        if size <= 0:
            yield np.zeros(0, np.uint16), np.zeros(len(offsets) - 1, np.int64)
            continue
        code = data[:size].copy()
        for j in range(1, n):
            code |= data[j:j + size] << np.uint32(8 * j)
        good = ~(blank[:size] & blank[1:size + 1])
        for j in range(1, n - 1):
            good &= ~blank[j:j + size]
        for j in range(1, n):  # subwords don't cross from one row into the next
            edge = offsets[1:-1] - j
            good[edge[(edge >= 0) & (edge < size)]] = False
        at = np.flatnonzero(good)
        code = (code[at] ^ np.uint32(n)) * np.uint32(0x9E3779B1)
        yield (code ^ (code >> np.uint32(15))) % np.uint32(BUCKETS), np.diff(np.searchsorted(at, offsets))


def _features(docs: DataFrame) -> DataFrame:
    """Bucket counts of each document: ``lang, buckets, counts``, packed; at most one entry per bucket."""
    schema = pa.schema([("lang", pa.string()), ("buckets", pa.binary()), ("counts", pa.binary())])

    def count(batches):
        for block in text_blocks(batches):
            totals = np.zeros((block.num_rows, BUCKETS), np.float32) if block.num_rows < 256 else None
            if totals is None:  # few enough rows at a time for a dense table
                for part in range(0, block.num_rows, 128):
                    yield from count(iter([block.slice(part, 128)]))
                continue
            for buckets, per_row in subword_buckets(block.column("text")):
                key = np.repeat(np.arange(block.num_rows) * BUCKETS, per_row) + buckets
                totals += np.bincount(key, minlength=totals.size).reshape(totals.shape)
            rows, used = np.nonzero(totals)
            ends = np.cumsum(np.bincount(rows, minlength=block.num_rows))[:-1]
            yield batch(schema, block.column("lang"), [x.tobytes() for x in np.split(used.astype(np.uint16), ends)],
                        [x.tobytes() for x in np.split(totals[rows, used], ends)])

    return docs.select("lang", "text").mapInArrow(count, "lang string, buckets binary, counts binary")


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, size: int = 16, epochs: int = 30,
        seed: int = 1) -> LanguageModel | None:
    """Train on ``text, lang`` of at most ``per_language`` documents of each language.

    Documents without text or language are passed over.  Without any labelled
    document there is no model, and None is returned.
    """
    known = labelled.where("lang is not null and text is not null")
    rows = _features(sample(known, per_language, seed, F.col("lang"))).where(F.octet_length("buckets") > 0).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (zlib.crc32(r["buckets"] + r["counts"], seed), r["lang"]))  # an order that doesn't depend on tasks
    languages = sorted({r["lang"] for r in rows})
    y = np.array([languages.index(r["lang"]) for r in rows])

    def shares(part: np.ndarray) -> np.ndarray:
        x = np.zeros((len(part), BUCKETS), np.float32)
        for i, r in enumerate(part):
            counts = np.frombuffer(rows[r]["counts"], np.float32)
            x[i, np.frombuffer(rows[r]["buckets"], np.uint16)] = counts / counts.sum()
        return x

    rng = np.random.default_rng(seed)
    held = np.arange(len(y)) % 5 == 0 if len(y) >= 50 else np.zeros(len(y), bool)
    train = np.flatnonzero(~held)
    embedding = rng.normal(0, 0.5, (BUCKETS, size)).astype(np.float32)
    weights, bias = np.zeros((size, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        for part in np.array_split(rng.permutation(train), max(1, len(train) // 32)):
            x = shares(part)
            mean = x @ embedding
            error = _softmax(mean @ weights + bias)
            error[np.arange(len(part)), y[part]] -= 1
            error /= len(part)
            step = x.T @ (error @ weights.T)
            weights -= 2 * rate * (mean.T @ error)
            bias -= 0.1 * rate * error.sum(0)
            embedding -= 200 * rate * step
    check = np.flatnonzero(held) if held.any() else train
    logits = np.concatenate([shares(part) @ (embedding @ weights) for part in np.array_split(check, 1 + len(check) // 256)]) + bias
    right = logits.argmax(1) == y[check]

    def loss(sharpness: float) -> float:
        return -np.log(_softmax(logits * sharpness)[np.arange(len(check)), y[check]] + 1e-9).mean()

    sharpness = min(np.geomspace(0.05, 3, 40), key=loss)
    sure = _softmax(logits * sharpness).max(1)[right]
    # The level keeps all but one in a thousand of the right predictions, and never asks for more than an even chance.
    accept = min(0.5, float(np.quantile(sure, 0.001))) if len(sure) else 0.0
    return LanguageModel(list(languages), (embedding @ weights).astype(np.float32), bias, float(sharpness), accept)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predicted language of every whole text: ``doc_id, lang_pred, score, accepted``.

    Texts that are null or have no letter get ``und`` with score 0, and so do
    all texts if there is no model.  A language whose calibrated score is too
    low is still given, but not ``accepted``.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])

    def predict(batches):
        for block in text_blocks(batches):
            lettered = block.column("lettered").to_numpy(zero_copy_only=False)
            if model is None:
                yield batch(schema, block.column("doc_id"), [UNKNOWN] * block.num_rows, np.zeros(block.num_rows), np.zeros(block.num_rows, bool))
                continue
            total, seen = np.zeros((block.num_rows, len(model.languages))), np.zeros(block.num_rows)
            for buckets, per_row in subword_buckets(block.column("text")):
                full = np.flatnonzero(per_row)
                if len(full):
                    starts = (np.cumsum(per_row) - per_row)[full]
                    for k in range(len(model.languages)):
                        total[full, k] += np.add.reduceat(model.logits[:, k][buckets], starts, dtype=np.float64)
                seen += per_row
            score = _softmax((total / np.maximum(seen, 1)[:, None] + model.bias) * model.sharpness)
            best, top = score.argmax(1), np.where(lettered, score.max(1), 0.0)
            names = np.where(lettered, np.array(model.languages, object)[best], UNKNOWN)
            yield batch(schema, block.column("doc_id"), names, top, lettered & (top >= model.accept))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, accepted boolean")


def held_out(doc_id="doc_id"):
    """Every fifth document by checksum is kept out of training."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out fifth."""
    docs = spark.read.parquet(f"{warehouse}/documents.parquet")
    found = identify(docs, fit(docs.where(~held_out())))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")
