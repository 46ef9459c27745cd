"""Toxicity categories predicted by a chain of linear models.

The categories are predicted one after the other.  Each model sees the words
and the shape of the text, and how likely the earlier categories are.  In
training, these earlier probabilities are out-of-fold predictions, so a later
model learns from probabilities as uncertain as those it meets in use.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterseries.llm.frames import batch, sample
from meterseries.llm.words import PLAIN_WORDS, Tokens, mix, text_blocks

#: Labelled documents that the models are fitted on.
SAMPLE = 4000
BUCKETS = 1 << 20
PREFIXES = (4, 5, 6)
#: Word features that one model may use.
SELECTED = 1024
FOLDS = 5
SHAPES = 5


@dataclass
class Link:
    """One category's model: word buckets with their weights, then weights of shape and of earlier categories."""

    category: str
    buckets: np.ndarray
    weights: np.ndarray
    dense: np.ndarray
    bias: float
    threshold: float


def _word_buckets(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and of their first 4, 5 and 6 bytes, with the row of each."""
    rows, length = tokens.rows, tokens.ends - tokens.starts
    codes, owners = [tokens.hashes], [rows]
    padded = np.concatenate([tokens.data, np.zeros(8, np.uint8)])
    padded[(padded >= 65) & (padded < 91)] += 32
    head = np.zeros(len(rows), np.uint64)
    for j in range(max(PREFIXES)):
        head = (head << np.uint64(8)) | padded[tokens.starts + j]
        if j + 1 in PREFIXES:
            long = np.flatnonzero(length > j + 1)
            codes.append(mix(head[long] + np.uint64(j + 1 << 56)))
            owners.append(rows[long])
    return (np.concatenate(codes) >> np.uint64(44)).astype(np.int64), np.concatenate(owners)


def _shapes(tokens: Tokens) -> np.ndarray:
    """Per row: shares of capitals, digits, symbols and bytes beyond ASCII, and mean word length."""
    kind = np.zeros(256, np.int8)
    kind[65:91], kind[48:58], kind[128:] = 1, 2, 4
    kind[[b for b in range(33, 127) if not chr(b).isalnum()]] = 3
    kinds, size = kind[tokens.data], np.maximum(np.diff(tokens.offsets), 1)
    sums = [np.diff(np.concatenate([[0], np.cumsum(kinds == k)])[tokens.offsets]) / size for k in (1, 2, 3, 4)]
    return np.stack([*sums, size / np.maximum(tokens.counts, 1) / 20], 1).astype(np.float64)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _logit(p: np.ndarray) -> np.ndarray:
    return np.clip(np.log(np.maximum(p, 1e-9) / np.maximum(1 - p, 1e-9)), -6, 6)


class _Sparse:
    """Documents' distinct buckets as two parallel arrays."""

    def __init__(self, rows: np.ndarray, buckets: np.ndarray, n: int):
        self.rows, self.buckets, self.n = rows, buckets, n


def _fit_one(x: _Sparse, dense: np.ndarray, y: np.ndarray, use: np.ndarray, rounds: int = 300) -> tuple:
    """Choose the most telling buckets on the rows ``use`` and fit a logistic regression to them."""
    mask = np.zeros(x.n, bool)
    mask[use] = True
    inside = mask[x.rows]
    there = np.bincount(x.buckets[inside], minlength=BUCKETS)
    positive = np.bincount(x.buckets[inside & (y[x.rows] > 0)], minlength=BUCKETS)
    share = y[use].mean()
    excess = np.where(there >= 4, np.abs(positive - there * share) / np.sqrt(there * share * (1 - share) + 1), 0)
    chosen = np.sort(np.argsort(-excess, kind="stable")[:SELECTED])
    chosen = chosen[excess[chosen] > 3]
    slot = np.full(BUCKETS, -1)
    slot[chosen] = np.arange(len(chosen))
    at = slot[x.buckets]
    hit = inside & (at >= 0)
    rows, at = x.rows[hit], at[hit]
    w, v, b = np.zeros(len(chosen)), np.zeros(dense.shape[1]), float(_logit(np.array([share]))[0])
    d, target = dense * mask[:, None], y * mask
    step_w, step_v, step_b = np.full(len(chosen), 1e-8), np.full(len(v), 1e-8), 1e-8
    for _ in range(rounds):  # full gradients with per-weight step sizes
        error = (_sigmoid(np.bincount(rows, w[at], x.n) + d @ v + b) - target) * mask
        gw = np.bincount(at, error[rows], len(chosen)) + 0.5 * w
        gv, gb = error @ d + 0.05 * v, error.sum()
        step_w += gw * gw
        step_v += gv * gv
        step_b += gb * gb
        w -= 0.3 * gw / np.sqrt(step_w)
        v -= 0.3 * gv / np.sqrt(step_v)
        b -= 0.3 * gb / np.sqrt(step_b)
    return chosen, w, v, b


def _score(x: _Sparse, dense: np.ndarray, chosen, w, v, b) -> np.ndarray:
    weight = np.zeros(BUCKETS)
    weight[chosen] = w
    return _sigmoid(np.bincount(x.rows, weight[x.buckets], x.n) + dense @ v + b)


def fit(labelled: DataFrame, categories: tuple[str, ...], seed: int = 3) -> list[Link]:
    """Train the chain on ``doc_id, text`` and a 0/1 column for each category.

    All rows are used, and their features are held by the driver, so pass a
    bounded sample (see :func:`toxic_documents`).
    Rows in which a category is null are passed over.  Without labelled rows
    the chain is empty and every document gets probability 0.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("shape", pa.list_(pa.float64())), ("buckets", pa.binary())]
                       + [(c, pa.float64()) for c in categories])

    def features(batches):
        for block in text_blocks(batches):
            tokens = Tokens(block.column("text"), PLAIN_WORDS)
            buckets, rows = _word_buckets(tokens)
            pairs = np.unique(rows * BUCKETS + buckets)
            yield batch(schema, block.column("doc_id"), list(_shapes(tokens)),
                        [x.tobytes() for x in np.split((pairs % BUCKETS).astype(np.int32), np.searchsorted(pairs // BUCKETS, np.arange(1, block.num_rows)))],
                        *(block.column(c) for c in categories))

    known = labelled.where(" and ".join(f"{c} is not null" for c in (*categories, "text", "doc_id")))
    known = known.select("doc_id", "text", *(F.col(c).cast("double").alias(c) for c in categories))
    found = known.mapInArrow(features, "doc_id long, shape array<double>, buckets binary, "
                             + ", ".join(f"{c} double" for c in categories)).toPandas()
    if found.empty:
        return []
    found = found.sort_values("doc_id", kind="stable", ignore_index=True).drop_duplicates("doc_id", ignore_index=True)
    counts = found["buckets"].map(len).to_numpy() // 4
    x = _Sparse(np.repeat(np.arange(len(found)), counts), np.frombuffer(b"".join(found["buckets"]), np.int32), len(found))
    dense = np.stack(found["shape"].to_list())
    fold = np.random.default_rng(seed).permutation(len(found)) % FOLDS
    chain = []
    for category in categories:
        y = (found[category].to_numpy() > 0).astype(float)
        outside = np.zeros(len(found))
        for k in range(FOLDS if len(found) >= 10 * FOLDS else 0):
            outside[fold == k] = _score(x, dense, *_fit_one(x, dense, y, np.flatnonzero(fold != k)))[fold == k]
        model = _fit_one(x, dense, y, np.arange(len(found)))
        levels = np.linspace(0.1, 0.9, 33)
        worth = [2 * (y[outside >= t].sum()) / max(1, (outside >= t).sum() + y.sum()) for t in levels]
        best = np.flatnonzero(np.array(worth) >= max(worth) - 1e-9)
        chain.append(Link(category, *model, float(levels[best[len(best) // 2]]) if y.any() else 1.1))
        dense = np.column_stack([dense, _logit(outside) / 6])
    return chain


def classify(docs: DataFrame, chain: list[Link], categories: tuple[str, ...]) -> DataFrame:
    """Probability of each category for every whole text: ``doc_id, p_<category>..., is_<category>...``.

    Null and empty texts, and all texts if the chain is empty, get
    probability 0 and belong to no category.
    """
    schema = pa.schema([("doc_id", pa.int64()), *((f"p_{c}", pa.float64()) for c in categories),
                        *((f"is_{c}", pa.bool_()) for c in categories)])

    def predict(batches):
        tables = []
        for link in chain:
            weight = np.zeros(BUCKETS, np.float32)
            weight[link.buckets] = link.weights
            tables.append(weight)
        used = np.logical_or.reduce([t != 0 for t in tables]) if tables else None
        for block in text_blocks(batches):
            n = block.num_rows
            scores, marks = np.zeros((len(categories), n)), np.zeros((len(categories), n), bool)
            if chain:
                tokens = Tokens(block.column("text"), PLAIN_WORDS)
                buckets, rows = _word_buckets(tokens)
                hit = np.flatnonzero(used[buckets])
                pairs = np.unique(rows[hit] * BUCKETS + buckets[hit])
                rows, buckets = pairs // BUCKETS, pairs % BUCKETS
                dense, full = _shapes(tokens), tokens.counts > 0
                for k, (link, weight) in enumerate(zip(chain, tables)):
                    p = _sigmoid(np.bincount(rows, weight[buckets], n) + dense @ link.dense + link.bias)
                    dense = np.column_stack([dense, _logit(p) / 6])
                    scores[k] = np.where(full, p, 0)
                    marks[k] = full & (p >= link.threshold)
            yield batch(schema, block.column("doc_id"), *scores, *marks)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        predict, ", ".join(["doc_id long", *(f"p_{c} double" for c in categories), *(f"is_{c} boolean" for c in categories)]))


def toxic_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    """Toxicity of every document, with low quality as the earlier category of the chain."""
    docs = spark.read.parquet(f"{warehouse}/documents.parquet")
    labels = spark.read.parquet(f"{warehouse}/labels.parquet").select(
        "doc_id", (1 - F.col("quality")).alias("junk"), "toxic").where("junk is not null and toxic is not null")
    chosen = sample(labels, SAMPLE, seed=3).dropDuplicates(["doc_id"])
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    categories = ("junk", "toxic")
    return classify(docs, fit(labelled, categories), categories)
