"""Made-up documents for the tests, with copies, near copies and odd rows, and plain reference answers."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, component_id string, size int"


def prose(rng: random.Random, n: int) -> str:
    words = ["".join(rng.choice(["ta", "ri", "mo", "ne", "lu", "ko", "se"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]
    return "".join(w + (".\n" if rng.random() < 0.08 else " ") for w in words).strip()


def documents(seed: int = 1) -> list[tuple]:
    """Rows of ``SCHEMA``: two columns have names that the operators use themselves."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.choice([3, 20, 80, 200])) for _ in range(60)]
    for base in texts[:12]:
        words = base.split(" ")
        for _ in range(rng.randint(1, 4)):  # near copies
            changed = list(words)
            changed[rng.randrange(len(changed))] = "anders"
            texts.append(" ".join(changed))
        texts.append(base)
    passage = prose(rng, 60)
    texts += [prose(rng, 30) + "\n" + passage + "\n" + prose(rng, 25) for _ in range(25)]
    texts += [None, "", " \n\t ", "one", "x" * 50_000, "same " * 3000, passage * 30, "Ünïcödé wörds hère", "123 45", "!!!"]
    rng.shuffle(texts)
    rows = [(i, t, "aa" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "clash", 7) for i, t in enumerate(texts)]
    return rows + rows[:3] + [(None, texts[0], None, None, None, None)]


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def near_groups(rows: list[tuple], similarity: int = 85) -> dict:
    """Set size and smallest reachable id of each document, by comparing all that share a shingle."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]):
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(s), top(i)) for i, s in sets.items()}


def without_passages(rows: list[tuple], window: int = 13) -> dict:
    """Kept words of each id and text after removing the windows that start in a document with a smaller id."""
    words = [(doc_id, text, re.findall(WORD, text or "")) for doc_id, text, *_ in rows]
    first = defaultdict(lambda: float("inf"))
    for i, _, w in words:
        for j in range(len(w) - window + 1):
            first[tuple(w[j:j + window])] = min(first[tuple(w[j:j + window])], i)
    kept = {}
    for i, text, w in words:
        gone = set()
        for j in range(len(w) - window + 1):
            if first[tuple(w[j:j + window])] < i:
                gone.update(range(j, j + window))
        kept[i, text] = " ".join(x for j, x in enumerate(w) if j not in gone)
    return kept
