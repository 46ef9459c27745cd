"""Phrase counts and source comparison against plain Python versions, on made-up documents with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from meterseries.llm import collocations, source_divergence
from rows import documents, frame


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def phrase_rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["The", "red", "fox", "ran", "to", "THE", "sea", "été", "x\x00y"]
    texts = [" ".join(rng.choice(words) + rng.choice(["", "", "", ",", ".\n", "\t"]) for _ in range(rng.randint(0, 60)))
             for _ in range(150)]
    texts += [None, "", "one", "same " * 3000, ". , !", " in the long run " * 40]
    return [(i, t, rng.choice(["aa", "bb", None]), "s", None, None) for i, t in enumerate(texts)]


def plain_counts(rows: list[tuple]) -> dict[str, Counter]:
    found = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, 6):
                found["und" if lang is None else lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    return found


def plain_collocations(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    out = []
    for lang, f in plain_counts(rows).items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: c for p, c in f.items() if c >= min_count and len(p) > 1}
        inside = {p[i:i + k] for p, c in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if c >= f[p[i:i + k]]}
        best = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, text.decode(), -a, left, right, n, -score)
                for i, (score, a, text, left, right) in enumerate(sorted(best)[:top])]
    return sorted(out)


def test_collocations_match_a_plain_count(spark):
    rows = phrase_rows()
    found = collocations.collocations(frame(spark, rows), min_count=12, top=150)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 12, 150)


@pytest.mark.parametrize("burst_share, numbered_words", [(8, 4), (2048, 0)])
def test_phrase_counts_do_not_depend_on_how_the_trie_is_spread(spark, burst_share, numbered_words):
    rows = phrase_rows()
    texts = frame(spark, rows).select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    phrases, _, _ = collocations.phrase_counts(texts, 12, burst_share, 500, numbered_words)
    expected = sorted((lang, len(p), a) for lang, f in plain_counts(rows).items() for p, a in f.items() if a >= 12 and len(p) > 1)
    assert sorted((r.lang, len(r.phrase), r.a) for r in phrases.collect()) == expected


def plain_divergence(rows: list[tuple], top: int) -> list[tuple]:
    counts, documents_with = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang or "", source or ""].update(terms)
        documents_with[lang or ""].update(set(terms))
    out = []
    for lang, seen in documents_with.items():
        kept = [t for t, n in seen.items() if n >= 3]
        sources = sorted(s for of, s in counts if of == lang)

        def frequencies(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 1) // total for t in kept}

        p = {s: frequencies(counts[lang, s]) for s in sources}
        q = frequencies(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in sources if o != s)
            terms = sorted((-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t])
            for part, items in (("pair", pairs), ("term", terms[:top])):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)]
    return sorted(out)


def test_sources_match_a_plain_comparison(spark):
    rows = documents() + [(900, None, "zz", "empty", None, None), (901, "", "zz", "s1", None, None)]
    found = source_divergence.divergence(frame(spark, rows), top_terms=20)
    assert sorted(map(tuple, found.collect())) == plain_divergence(rows, 20)


def test_empty_table(spark):
    nothing = frame(spark, documents()).where(F.lit(False))
    assert collocations.collocations(nothing).count() == 0
    assert source_divergence.divergence(nothing).count() == 0
