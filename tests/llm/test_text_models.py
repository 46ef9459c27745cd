"""Language, toxicity, personal data and benchmark leaks: held-out accuracy and exact answers on made-up texts."""

from __future__ import annotations

import os
import random
import re
import sys

import numpy as np

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from rows import documents, frame, prose

from meterseries.llm import decontamination, language, personal_data, toxicity

SYLLABLES = {"aa": ["ta", "ri", "mo", "ne"], "bb": ["schu", "ger", "ung", "ein"], "cc": ["ção", "ñe", "ll", "ita"]}


def _texts(spark, n=240):
    rng = random.Random(4)
    rows = []
    for i in range(n):
        lang = rng.choice(sorted(SYLLABLES))
        words = ["".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(5, 60))]
        toxic = i % 5 == 0
        if toxic:  # made-up insults
            words[rng.randrange(len(words))] = rng.choice(["blorkhead", "blorkface", "snarfling"])
        rows.append((i, " ".join(words), lang, int(toxic), int(i % 7 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, junk int")


def test_language_of_held_out_texts(spark):
    docs = _texts(spark)
    model = language.fit(docs.where("doc_id % 3 > 0"))
    found = language.identify(docs.where("doc_id % 3 = 0"), model).join(docs, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.95
    assert all(0 <= r.score <= 1 for r in found)


def test_language_of_odd_rows(spark):
    rows = documents()
    model = language.fit(_texts(spark))
    for used in (model, None):
        found = language.identify(frame(spark, rows), used).collect()
        assert len(found) == len(rows)
        by_id = {r[0]: r[1] for r in rows}
        for r in found:
            if used is None or r.doc_id is not None and not re.search(r"[^\W\d_]", by_id[r.doc_id] or ""):
                assert (r.lang_pred, r.score, r.accepted) == ("und", 0, False)
            else:
                assert r.lang_pred in SYLLABLES
    assert language.fit(frame(spark, rows).where("false")) is None


def test_toxic_words_are_learned_and_odd_rows_stay_clean(spark):
    docs = _texts(spark)
    chain = toxicity.fit(docs.where("doc_id % 3 > 0"), ("junk", "toxic"))
    found = toxicity.classify(docs.where("doc_id % 3 = 0"), chain, ("junk", "toxic")).join(docs, "doc_id").collect()
    assert np.mean([r.is_toxic == bool(r.toxic) for r in found]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "?!"), (None, "ta ri mo")], "doc_id long, text string")
    assert not any(r.is_toxic for r in toxicity.classify(odd, chain, ("junk", "toxic")).collect())
    assert all(r.p_toxic == 0 for r in toxicity.classify(odd, [], ("junk", "toxic")).collect())
    assert toxicity.fit(docs.where("false"), ("junk", "toxic")) == []


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_patterns_match_their_plain_form():
    rng = random.Random(9)
    pieces = ["ann@x.org", "@", ".", "a", "7", "1.2.3.4", "10.0.0.256", "+49 (30) 123-4567", " ", "-", "é", "4111 1111 1111 1111", "\n", "b@c", "+"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 12)))
        found = personal_data.pattern_spans(text)
        assert [(a, b) for k, a, b in found if k == "email"] == [m.span() for m in EMAIL.finditer(text)]
        assert [(a, b) for k, a, b in found if k == "ip"] == [m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]


def test_known_personal_data():
    text = "Write to jo@mail.example.com or +1 (555) 010-9999; card 4111-1111-1111-1111, host 10.1.2.3. Not 4111111111111112."
    assert [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)] == [
        ("email", "jo@mail.example.com"), ("ip", "10.1.2.3"), ("card", "4111-1111-1111-1111"), ("phone", "+1 (555) 010-9999")]
    assert personal_data.pattern_spans("1" * 200_000 + "a" * 200_000 + "+") == []  # in time that grows with the text only


def test_tagger_learns_the_spans_and_keeps_the_patterns(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, 15) + f" 10.{rng.randint(0, 255)}.{rng.randint(0, 255)}.7 " * (i % 2) + prose(rng, 9) + f" user{i}@host{i}.example.com "
             + prose(rng, 10)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (902, "none here"), (None, "a@b.cd")], "doc_id long, text string")
    weights = personal_data.fit(docs)
    text = rows[5][1]
    starts, x = personal_data.windows(text)
    tags = personal_data._reconcile(starts, personal_data.decode(x, weights), len(text))
    assert (tags > 0).sum() > 0.7 * sum(b - a for _, a, b in personal_data.pattern_spans(text))
    found = {r.doc_id: r for r in personal_data.find(docs, weights).collect()}
    for i, text in rows:
        base = {f"{k}:{a}:{b}" for k, a, b in personal_data.pattern_spans(text)}
        assert base <= set(found[i].spans.split(",")) and found[i].n_email == 1
    assert found[900].spans == found[901].spans == found[902].spans == "" and found[None].n_email == 1
    assert personal_data.fit(docs.where("false")) is None


def test_added_cards_have_a_right_check_digit():
    """Made-up numbers in a form that the patterns don't know."""
    for number, right in (("4111.1111.1111.1111", True), ("4111.1111.1111.1112", False)):
        tags = np.full(len(number), 2 * personal_data.KINDS.index("card") + 2, np.int8)
        tags[0] -= 1
        assert personal_data.tagged_spans(number, tags, []) == [("card", 0, len(number))] * right


def test_leaks_are_found_even_reordered(spark):
    rng = random.Random(8)
    items = [prose(rng, 40) for _ in range(12)]
    accented = items[8] = items[8].replace("o", "ö").replace("e", "é")
    words = items[3].split()
    docs = [(1, prose(rng, 50) + " " + items[0].upper() + "! " + prose(rng, 50)), (2, prose(rng, 300)),
            (3, " ".join([prose(rng, 20), *words[26:], *words[13:26], *words[:13]])), (4, " ".join(items[5].split()[:15])),
            (5, None), (6, ""), (7, items[1] * 200), (7, items[1] * 200), (8, accented.upper())]
    bench = spark.createDataFrame([*enumerate(items), (50, None), (51, "too short"), (52, "")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.overlaps(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()}
    assert {i: r.item_id for i, r in found.items()} == {1: 0, 2: None, 3: 3, 4: None, 5: None, 6: None, 7: 1, 8: 8}
    assert found[3].coverage > 0.9 and len(found[3].tiles) >= 3
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.overlaps(spark.createDataFrame(docs, "doc_id long, text string"), none).where("item_id is not null").count() == 0


def test_all_items_of_a_document_are_found(spark, monkeypatch):
    rng = random.Random(12)
    items = [prose(rng, 30) for _ in range(9)]
    docs = spark.createDataFrame([(1, " ".join([prose(rng, 20), *items[2:7], prose(rng, 20)])), (2, items[4]), (3, prose(rng, 90)), (4, None),
                                  (None, "clean"), (None, items[0]), (2, "clean"), (5, "So, short!"), (5, "so short"), (6, "it is so short")],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (20, "so short")], "item_id long, text string")
    for size in (decontamination.SLICE_BYTES, 400):  # the benchmark at once, and in several slices
        monkeypatch.setattr(decontamination, "SLICE_BYTES", size)
        found = decontamination.overlaps(docs, bench).collect()
        assert sorted((r.doc_id or 0, -1 if r.item_id is None else r.item_id) for r in found) == [
            (0, -1), (0, 0), *((1, i) for i in range(2, 7)), (2, -1), (2, 4), (3, -1), (4, -1), (5, 20), (5, 20), (6, -1)]
        assert all((r.coverage > 0.9 and r.tiles) if r.item_id is not None else (r.coverage, r.tiles) == (0, []) for r in found)


def test_tiles_are_the_longest_matches_first():
    seeds = [(d, i) for d, i, n in ((0, 10, 8), (20, 0, 12), (40, 8, 6)) for d, i in zip(range(d, d + n - 2), range(i, i + n - 2))]
    tiles = decontamination.tile_matches(np.array([s[0] for s in seeds]), np.array([s[1] for s in seeds]), 3)
    assert tiles == [(20, 0, 12), (2, 12, 6)]
