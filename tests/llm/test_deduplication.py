"""Near duplicates, repeated passages and repeated lines against brute-force answers."""

from __future__ import annotations

import math
import os
import random
import sys

import numpy as np

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from rows import documents, frame, near_groups, without_passages

from meterseries.llm import groups, line_chunks, near_duplicates, near_vectors, repeated_passages


def test_near_duplicate_groups_match_all_pairs(spark):
    rows = documents()
    expected = near_groups([r for r in rows if r[0] is not None])
    found = near_duplicates.near_duplicates(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == expected[r.doc_id]
            assert r.kept == (r.doc_id == r.component_id)
    assert sum(i != c for i, (_, c) in expected.items()) > 20


def test_enough_coordinates_for_any_similarity():
    signs = np.random.default_rng(2)
    for similarity in (50, 80, 85, 95):
        agree = signs.binomial(near_duplicates.COORDINATES, similarity / 100, 200_000)
        assert (agree < near_duplicates.matches_for(similarity)).mean() < 2e-4
    assert near_duplicates.matches_for(85) == 30 and near_duplicates.matches_for(100) == near_duplicates.COORDINATES


def test_groups_larger_than_a_block_are_compared_whole(spark):
    pairs = spark.range(40).selectExpr("1L key", "id member", "40L size")
    dealt = groups.in_blocks(pairs, "key", "member", "size", 40, block=7).collect()
    met = set()
    for task in {r.task for r in dealt}:
        together = [r for r in dealt if r.task == task]
        met |= {(a.member, b.member) for a in together for b in together if a.member < b.member}
        assert len(together) < 40
    assert len(met) == 40 * 39 // 2


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.component for r in groups.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 160)}}
    assert groups.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_passages_match_brute_force(spark):
    rows = documents(2)
    # Further texts under ids that are taken: another document's text, alone and with more around it.
    rows += [(i, text, *rows[i][2:]) for i in (3, 20, 41, 70) for text in (rows[i - 1][1], f"front {rows[i + 9][1]} back", "short")]
    expected = without_passages([r for r in rows if r[0] is not None])
    found = repeated_passages.without_repeated_passages(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is not None:
            assert r.n_words - r.n_removed == len(bytes(r.kept).split())
        else:
            assert r.n_removed == 0
    plain = sorted((i, expected[i, text]) for i, text, *_ in rows if i is not None)
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in found if r.doc_id is not None) == plain
    assert sum(r.n_removed > 0 for r in found) > 20


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(0)
    text = np.append(rng.integers(1, 5, 500), 0)
    index = repeated_passages.FMIndex(text)
    for start in range(0, 480, 7):
        low, high = np.array([0]), np.array([len(text)])
        for symbol in text[start:start + 6][::-1]:
            low, high = index.extend(np.array([symbol]), low, high)
        expected = [i for i in range(len(text) - 5) if (text[i:i + 6] == text[start:start + 6]).all()]
        assert sorted(index.order[low[0]:high[0]]) == expected


def test_repeated_line_chunks_go_and_all_else_stays(spark):
    block = "\n".join(f"shared line {i} of the notice" for i in range(30))
    rows = [(1, f"own a\n{block}\nend a", "x", "s", "c", 1), (2, f"own b\nmore b\n{block}\nend b", "x", "s", "c", 2),
            (3, f"own a\n{block}\nend a", None, None, None, None), (4, None, "x", "s", "c", 1), (5, "", "x", "s", "c", 1),
            (6, "one line", "x", "s", "c", 1), (7, "one line", "x", "s", "c", 1)]
    found = {r.doc_id: r for r in line_chunks.remove_repeats(frame(spark, rows), counts=True).collect()}
    assert found[1].text == rows[0][1] and found[1].component_id == "c"
    assert "own b" in found[2].text and "end b" in found[2].text and found[2].n_removed > 20
    left = set(filter(None, found[3].text.split("\n")))  # single lines are never removed
    assert found[3].n_lines == 32 and found[3].n_removed == 32 - len(left) > 20 and left < set(rows[2][1].split("\n"))
    assert found[4].text is None and found[5].text == "" and found[6].text == found[7].text == "one line"


def test_only_lines_that_follow_each_other_elsewhere_are_removed(spark):
    rng = random.Random(3)
    notices = [[f"notice {n} line {i}" for i in range(9)] for n in range(6)]
    rows = []
    for d in range(60):
        lines = [f"own {d} {i}" for i in range(rng.randint(1, 6))] + rng.choice(notices) + [f"end {d} {i}" for i in range(rng.randint(1, 6))]
        rows.append((d, "\n".join(lines + ["again and again"] * (40 * (d % 7 == 0)))))
    found = {r.doc_id: r for r in line_chunks.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), counts=True).collect()}
    seen, repeated, removed = set(), 0, 0
    for d, text in rows:
        lines, left = text.split("\n"), found[d].text.split("\n")
        again = [i for i in range(len(lines) - 1) if (lines[i], lines[i + 1]) in seen or lines[i] == lines[i + 1]]
        may_go = {lines[j] for i in again for j in (i, i + 1)}
        assert [x for x in left if x and x not in may_go] == [x for x in lines if x not in may_go]
        assert found[d].n_lines == len(lines) and found[d].n_lines - found[d].n_removed == sum(map(bool, left))
        seen |= set(zip(lines, lines[1:]))
        repeated, removed = repeated + len({j for i in again for j in (i, i + 1)}), removed + found[d].n_removed
    assert removed > 0.6 * repeated


def test_short_passages_go_whatever_stands_around_them(spark):
    rng = random.Random(5)
    passages = [[f"passage {n} line {i}" for i in range(2 + n % 4)] for n in range(12)]
    rows = [(d, "\n".join([*(f"own {d} {i}" for i in range(rng.randint(1, 4))), *passages[d % 12], *(f"end {d} {i}" for i in range(rng.randint(1, 4)))]))
            for d in range(60)]
    rows += [(100 + d, text) for d, text in rows[:12]]  # whole copies, so all lines around these passages repeat too
    rows += [(200, "twice\ntwice\ntwice"), (201, "\n".join(["often"] * 9))]
    found = {r.doc_id: r.text for r in line_chunks.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for d, text in rows[:60]:
        assert found[d] == (text if d < 12 else "\n".join(x for x in text.split("\n") if not x.startswith("passage")))
    assert all(found[100 + d] == "" for d in range(12))
    assert found[200] == rows[-2][1] and found[201] == "often\noften"


def test_lines_go_only_from_the_text_that_repeats_them(spark):
    shared = "shared 1\nshared 2"
    rows = [(1, f"{shared}\nown a"), (5, f"own b\nown c\n{shared}"), (5, "own d\nown e\nown f\nown g"), (5, "own d\nown e\nown f\nown g"),
            (None, f"own h\nown i\n{shared}"), (None, "own j\nown k\nown l\nown m"), (None, "late 1\nlate 2"), (9, "late 1\nlate 2")]
    found = line_chunks.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(i, "own b\nown c" if text.startswith("own b") else text) for i, text in rows]
    assert sorted((str(r.doc_id), r.text) for r in found) == sorted((str(i), text) for i, text in expected)


def test_near_vectors_match_all_cosines(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))
    vectors = [centres[i % 30] + rng.normal(size=24) * rng.choice([0.02, 0.1, 0.25]) for i in range(150)]
    rows = [(i, v.tolist(), i % 30 % 3) for i, v in enumerate(vectors)]
    rows += [(200 + i, vectors[0].tolist(), 0) for i in range(20)]
    rows += [(300, None, 1), (301, [0.0] * 24, 1), (302, [math.nan] + [1.0] * 23, 1), (303, [None] + [1.0] * 23, 1),
             (304, vectors[0].tolist(), None), (305, [1.0, 2.0], 0), (306, [], 0)]
    sound = [r for r in rows if r[0] < 300]
    unit = np.array([r[1] for r in sound])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in sound])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label[None])
    np.fill_diagonal(near, False)
    found = {r.vec_id: r for r in near_vectors.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    links = np.array([found[r[0]].n_links for r in sound])
    assert links.sum() >= 0.99 * near.sum() and (links <= near.sum(1)).all()
    for i, r in enumerate(sound):
        if links[i] == near[i].sum() and near[i].any():
            assert found[r[0]].component_id <= min(sound[j][0] for j in np.flatnonzero(near[i]))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(300, 307))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.without_repeated_passages(none).count() == 0
    assert line_chunks.remove_repeats(none).count() == 0
    assert near_vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
