"""Finding e-mail addresses, IP addresses, card and phone numbers in whole texts.

Fixed patterns find the well-formed ones.  A character-level bidirectional
LSTM with CRF transitions, trained in numpy on the pattern matches of a
bounded sample, adds those whose form is a little off.  It reads overlapping
windows.  Each character takes its tag from the window in which it is farthest
from an edge, so the windows of a text give one consistent set of spans.

Every kind holds a digit or an ``@``.  Windows without either are skipped.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterseries.llm.frames import batch, sample
from meterseries.llm.words import text_blocks, text_bytes

KINDS = ("email", "ip", "card", "phone")
#: Documents from which labelled windows are taken, and the most windows used.
SAMPLE = 4000
WINDOWS = 1500
WIDTH, STRIDE, HIDDEN = 64, 32, 12
TAGS = 1 + 2 * len(KINDS)  # outside, then begin and inside of each kind

Span = tuple[str, int, int]

# -- patterns --------------------------------------------------------------------------------------------------

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[^0-9]")
_TRIGGER = re.compile(r"[0-9@]")


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = ord(c) - 48
        total += n if i % 2 == 0 else n * 2 - 9 * (n > 4)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data: ``kind, start, end`` by kind, then start.

    Each kind is matched from left to right without overlaps; a match whose
    digits are not valid is dropped.  The time grows in proportion to the text.
    """
    found: list[Span] = []
    done = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            done = m.end()
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


# -- tagger ----------------------------------------------------------------------------------------------------

_SYMBOLS = " \n@.-_+()%:/=,"


def _characters(text: str) -> np.ndarray:
    """Character classes: digits, small and capital letters, each common symbol, and the rest."""
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    out = np.full(len(code), 4, np.int8)
    out[code >= 128] = 5
    out[(code >= 48) & (code < 58)] = 1
    out[(code >= 97) & (code < 123)] = 2
    out[(code >= 65) & (code < 91)] = 3
    for i, c in enumerate(_SYMBOLS):
        out[code == ord(c)] = 6 + i
    return out


CLASSES = 6 + len(_SYMBOLS)  # class 0 pads the last window


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows with a digit or ``@``, and their character classes."""
    classes = _characters(text)
    last = max(0, -(-(len(text) - WIDTH) // STRIDE))
    hits = np.flatnonzero((classes == 1) | (classes == 6 + _SYMBOLS.index("@"))) // STRIDE
    number = np.unique(np.clip(np.concatenate([hits, hits - 1]), 0, last))
    padded = np.concatenate([classes, np.zeros(WIDTH + STRIDE, np.int8)])
    starts = number * STRIDE
    return starts, padded[starts[:, None] + np.arange(WIDTH)]


def _sigmoid(z):
    return 1 / (1 + np.exp(-z))


def _lstm(x: np.ndarray, wx: np.ndarray, wh: np.ndarray, keep: bool = False):
    """Hidden states (time, window, unit) of one direction; with ``keep`` also what training needs."""
    n, steps, size = len(x), x.shape[1], wh.shape[0]
    h, c, out, cache = np.zeros((n, size), np.float32), np.zeros((n, size), np.float32), np.empty((steps, n, size), np.float32), []
    for t in range(steps):
        z = wx[x[:, t]] + h @ wh
        gates, new = _sigmoid(z[:, :3 * size]), np.tanh(z[:, 3 * size:])
        i, f, o = gates[:, :size], gates[:, size:2 * size], gates[:, 2 * size:]
        before, previous = c, h
        c = f * c + i * new
        top = np.tanh(c)
        h = out[t] = o * top
        if keep:
            cache.append((i, f, o, new, before, top, previous))
    return out, cache


def _lstm_gradient(x, wx, wh, cache, dout):
    size = wh.shape[0]
    dwx, dwh = np.zeros_like(wx), np.zeros_like(wh)
    dh, dc = np.zeros_like(dout[0]), np.zeros_like(dout[0])
    for t in reversed(range(len(cache))):
        i, f, o, new, before, top, previous = cache[t]
        dh = dh + dout[t]
        dc = dc + dh * o * (1 - top * top)
        dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * top * o * (1 - o), dc * i * (1 - new * new)], 1)
        np.add.at(dwx, x[:, t], dz)
        dwh += previous.T @ dz
        dh, dc = dz @ wh.T, dc * f
    return dwx, dwh


def _peak_sum(z: np.ndarray, axis: int) -> np.ndarray:
    top = z.max(axis, keepdims=True)
    return np.log(np.exp(z - top).sum(axis)) + top.squeeze(axis)


def _crf_gradient(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected minus observed counts of tags (as ``scores``) and of moves between tags."""
    steps, n, k = scores.shape
    ahead, back = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = _peak_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
    for t in range(steps - 2, -1, -1):
        back[t] = _peak_sum(moves + (scores[t + 1] + back[t + 1])[:, None, :], 2)
    total = _peak_sum(ahead[-1], 1)
    expected = np.exp(ahead + back - total[None, :, None])
    expected[np.arange(steps)[:, None], np.arange(n)[None, :], tags.T] -= 1
    dmoves = np.zeros_like(moves)
    for t in range(1, steps):
        dmoves += np.exp(ahead[t - 1][:, :, None] + moves + (scores[t] + back[t])[:, None, :] - total[:, None, None]).sum(0)
    np.add.at(dmoves, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), -1)
    return expected, dmoves


def train(x: np.ndarray, tags: np.ndarray, epochs: int = 14, seed: int = 5) -> list[np.ndarray] | None:
    """Weights of the tagger, fitted to windows of character classes and their tags; None without windows."""
    if not len(x):
        return None
    rng = np.random.default_rng(seed)
    shapes = [(CLASSES, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN)] * 2 + [(2 * HIDDEN, TAGS), (1, TAGS), (TAGS, TAGS)]
    weights = [rng.normal(0, 0.3, s).astype(np.float32) for s in shapes]
    first, second = [np.zeros(s, np.float32) for s in shapes], [np.zeros(s, np.float32) for s in shapes]
    step = 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(x)), max(1, len(x) // 50)):
            a, y = x[part], tags[part]
            b = a[:, ::-1]
            (left, cl), (right, cr) = _lstm(a, *weights[:2], keep=True), _lstm(b, *weights[2:4], keep=True)
            states = np.concatenate([left, right[::-1]], 2)
            error, dmoves = _crf_gradient(states @ weights[4] + weights[5], weights[6], y)
            error, dmoves = (error / len(part)).astype(np.float32), dmoves / len(part)
            dstates = error @ weights[4].T
            grads = [*_lstm_gradient(a, *weights[:2], cl, dstates[:, :, :HIDDEN]),
                     *_lstm_gradient(b, *weights[2:4], cr, dstates[::-1, :, HIDDEN:]),
                     np.tensordot(states, error, ((0, 1), (0, 1))), error.sum((0, 1))[None], dmoves]
            step += 1
            for w, g, m, v in zip(weights, grads, first, second):  # Adam
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return weights


def decode(x: np.ndarray, weights: list[np.ndarray]) -> np.ndarray:
    """The most likely tags of each window."""
    left, right = _lstm(x, *weights[:2])[0], _lstm(x[:, ::-1], *weights[2:4])[0]
    scores = np.concatenate([left, right[::-1]], 2) @ weights[4] + weights[5]
    best, path = scores[0], []
    for t in range(1, len(scores)):
        options = best[:, :, None] + weights[6]
        path.append(options.argmax(1))
        best = options.max(1) + scores[t]
    tags = np.empty(x.shape, np.int8)
    tags[:, -1] = best.argmax(1)
    for t in range(len(path) - 1, -1, -1):
        tags[:, t] = path[t][np.arange(len(x)), tags[:, t + 1]]
    return tags


def span_tags(spans: list[Span], length: int) -> np.ndarray:
    """The tag of every character; where spans overlap, the kind listed first in ``KINDS`` wins."""
    tags = np.zeros(length + WIDTH + STRIDE, np.int8)
    for kind, start, end in reversed(spans):
        tags[start:end] = 2 + 2 * KINDS.index(kind)
        tags[start] -= 1
    return tags


def _reconcile(starts: np.ndarray, tags: np.ndarray, length: int) -> np.ndarray:
    """One tag per character from overlapping windows: the one seen farthest from a window's edge."""
    out, depth = np.zeros(length, np.int8), np.full(length, -1)
    inside = np.minimum(np.arange(WIDTH), np.arange(WIDTH)[::-1])
    for start, row in zip(starts, tags):
        n = min(WIDTH, length - start)
        deep = inside[:n].copy()
        deep[:STRIDE // 2 if start == 0 else 0] = WIDTH  # the text's own edge is no cut
        better = deep > depth[start:start + n]
        out[start:start + n][better] = row[:n][better]
        depth[start:start + n][better] = deep[better]
    return out


_FORM = {"email": re.compile(r"[^\s@]+@[^\s@]+\.\w+"), "ip": re.compile(r"\d{1,3}([.,:]\s?\d{1,3}){3}"),
         "card": re.compile(r"\d(\W?\d){12,18}"), "phone": re.compile(r"[+(\d](\W{0,3}\d){8,14}")}


def tagged_spans(text: str, tags: np.ndarray, known: list[Span]) -> list[Span]:
    """Spans in a sequence of tags that have the rough form of their kind and touch no known span.

    A card number with a wrong check digit is no card number, however it is written.
    """
    kind = (tags + 1) // 2
    change = np.flatnonzero(np.diff(np.concatenate([[0], kind, [0]])) | np.concatenate([(tags % 2 == 1), [False]]))
    found = []
    for a, b in zip(change[:-1], change[1:]):
        if kind[a]:
            name = KINDS[kind[a] - 1]
            m = _FORM[name].fullmatch(text[a:b].strip())
            start = int(a) + len(text[a:b]) - len(text[a:b].lstrip())
            if m and name == "card" and not _luhn(_DIGIT.sub("", m[0])):
                continue
            if m and all(start + len(m[0]) <= s or e <= start for _, s, e in known):
                found.append((name, start, start + len(m[0])))
    return found


# -- on tables -------------------------------------------------------------------------------------------------

def _triggers(block: pa.RecordBatch) -> list[int]:
    """Rows whose text has a digit or ``@``."""
    data, offsets = text_bytes(block.column("text"))
    hits = np.flatnonzero(((data >= 48) & (data < 58)) | (data == 64))
    return np.unique(np.searchsorted(offsets, hits, "right") - 1).tolist()


def fit(docs: DataFrame, size: int = SAMPLE, most: int = WINDOWS) -> list[np.ndarray] | None:
    """Train the tagger on windows of at most ``size`` documents, labelled by the patterns."""
    schema = pa.schema([("turn", pa.binary()), ("classes", pa.binary()), ("tags", pa.binary())])

    def label(batches):
        for block in text_blocks(batches):
            rows = []
            for r in _triggers(block):
                text = block.column("text")[r].as_py()
                starts, x = windows(text)
                tags = span_tags(pattern_spans(text), len(text))
                rows += [(hashlib.md5(c.tobytes() + tags[s:s + WIDTH].tobytes()).digest(), c.tobytes(), tags[s:s + WIDTH].tobytes())
                         for s, c in zip(starts, x)]
            if rows:
                yield batch(schema, *map(list, zip(*rows)))

    rows = (sample(docs.where("text is not null"), size, seed=5).select("text")
            .mapInArrow(label, "turn binary, classes binary, tags binary").orderBy("turn").limit(most).collect())
    x, tags = (np.frombuffer(b"".join(bytes(r[c]) for r in rows), np.int8).reshape(-1, WIDTH) for c in ("classes", "tags"))
    return train(x, tags)


def find(docs: DataFrame, weights: list[np.ndarray] | None) -> DataFrame:
    """Personal data of every row: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    The numbers and the checksum are those of the pattern matches.  ``spans``
    lists these and the tagger's additions as ``kind:start:end`` by kind and
    start, in code points, with the end exclusive.  Null texts count as empty.
    Without weights, nothing is added.
    """
    schema = pa.schema([("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in KINDS), ("base_sha256", pa.string()), ("spans", pa.string())])
    nothing = hashlib.sha256(b"").hexdigest()

    def joined(spans: list[Span]) -> str:
        return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))

    def search(batches):
        for block in text_blocks(batches):
            n = block.num_rows
            counts, sums, spans = np.zeros((len(KINDS), n), np.int64), [nothing] * n, [""] * n
            rows = _triggers(block)
            texts = [block.column("text")[r].as_py() for r in rows]
            cut = [windows(t) for t in texts]
            tags = None
            if weights is not None and rows:
                x = np.concatenate([c for _, c in cut])
                tags = np.concatenate([decode(x[i:i + 2048], weights) for i in range(0, len(x), 2048)])
            at = 0
            for r, text, (starts, _) in zip(rows, texts, cut):
                base = pattern_spans(text)
                for kind, _, _ in base:
                    counts[KINDS.index(kind), r] += 1
                sums[r] = hashlib.sha256(joined(base).encode()).hexdigest()
                if tags is not None:
                    seen = tags[at:at + len(starts)]
                    at += len(starts)
                    if seen.any():
                        base = base + tagged_spans(text, _reconcile(starts, seen, len(text)), base)
                spans[r] = joined(base)
            yield batch(schema, block.column("doc_id"), *counts, sums, spans)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        search, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, warehouse: str) -> DataFrame:
    """Personal data in every document."""
    docs = spark.read.parquet(f"{warehouse}/documents.parquet")
    return find(docs, fit(docs))
