"""Archives: exact round trips and salvage of damaged files.  Mixing: targets, repeats and order.  The whole pipeline."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from rows import documents, frame

import corpus_pipeline
from meterseries.llm import mixing, warc


def _archive(n: int, zipped: bool) -> list[bytes]:
    bodies = [f"page {i} ".encode() * (i * 40 + 1) for i in range(n)]
    records = [warc.record_bytes(i, f"http://host/{i}", b, hashlib.sha256(b).hexdigest(), None) for i, b in enumerate(bodies)]
    return [gzip.compress(r) for r in records] if zipped else records


@pytest.mark.parametrize("zipped", [True, False])
def test_records_after_damage_are_recovered(zipped):
    records = _archive(8, zipped)
    whole = b"".join(records)
    good = list(warc.read_records(io.BytesIO(whole)))
    assert [h["x-page-id"] for _, h, *_ in good] == list("01234567")
    # Deliberately damaged: bytes of record 3 overwritten, and the last record cut short.
    start = sum(map(len, records[:3]))
    at = start + len(records[3]) // 2
    broken = whole[:at] + b"\0\xff\0\xff" + whole[at + 4:-20]
    found = list(warc.read_records(io.BytesIO(broken)))
    assert [h["x-page-id"] for _, h, *_ in found if h] == ["0", "1", "2", "4", "5", "6"]
    gaps = [(offset, size) for offset, h, _, size, problem in found if h is None]
    assert gaps == [(start, len(records[3])), (sum(map(len, records[:7])), len(records[7]) - 20)]


def test_damage_in_a_member_of_many_records_costs_only_what_it_touches():
    rng = random.Random(1)
    bodies = [rng.randbytes(20_000) for _ in range(60)]  # hardly gets smaller, so places in the archive can be told
    records = [warc.record_bytes(i, "u", b, hashlib.sha256(b).hexdigest(), None) for i, b in enumerate(bodies)]
    after = gzip.compress(warc.record_bytes(60, "u", b"next member", "", None))

    def read(archive):
        found = list(warc.read_records(io.BytesIO(archive)))
        return [int(h["x-page-id"]) for _, h, *_ in found if h], [(at, size) for at, h, _, size, _ in found if h is None]

    # Deliberately damaged: one byte of record 40, in members that are merely wrapped and in packed ones.
    plain, packed = (bytearray(gzip.compress(b"".join(records), level)) for level in (0, 6))
    assert read(plain + after) == (list(range(61)), []) == read(packed + after)
    at = plain.index(bodies[40][5000:5050])
    plain[at] ^= 255
    ids, gaps = read(plain + after)
    assert ids == [i for i in range(61) if i != 40]
    assert gaps[0][0] <= at < sum(gaps[0]) and sum(size for _, size in gaps) < 150_000
    ids, gaps = read(packed[:len(packed) * 2 // 3] + b"\0" * 5000 + packed[len(packed) * 2 // 3 + 5000:] + after)
    assert ids[:39] == list(range(39)) and ids[-1] == 60 and gaps
    ids, gaps = read(packed[:-300_000])
    assert ids[:44] == list(range(44)) and len(gaps) == 1 and sum(gaps[0]) == len(packed) - 300_000


def test_pages_survive_the_round_trip(spark, scratch):
    long = "<p>" + "é" * 100 + "</p>"
    pages = [(1, "http://a", long), (2, "http://b b\r\n", long), (3, None, None), (4, "u", "short"), (5, "u", "short"),
             (6, "u", "<p>\r\n\r\nWARC/1.1\r\n" + "x" * 300_000), (0, "u", long), (0, "u", long), (None, "u", "n" * 200)]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = warc.write_archives(docs, scratch).cache()
    found = warc.read_archives(archives).collect()
    assert all(r.problem is None for r in found) and len(found) == len(pages)
    assert archives.agg({"records": "sum"}).first()[0] == len(pages)
    html = {p: (h or "").encode() for p, _, h in pages}
    for r in found:
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page_id]), hashlib.sha256(html[r.page_id]).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 0) if r.page_id in (1, 2) else ("response", None))
        assert r.record_type == "revisit" or bytes(r.payload) == html[r.page_id]
    archives.unpersist()


def test_large_ids_and_long_urls_survive_the_round_trip(spark, scratch):
    top, text = 2 ** 63 - 1, "t" * 200
    pages = [(top, "http://a", text), (top - 1, "http://a", text), (-2 ** 63, "http://b", "own"), (5, "http://c/" + "x" * 700_000, "long url")]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch).cache()
    found = {r.page_id: r for r in warc.read_archives(archives, complete=True).collect()}
    assert set(found) == {p for p, *_ in pages} and found[top].refers_to == top - 1 and found[5].url == pages[3][1]
    plain = b"".join(warc.record_bytes(p, u, h.encode(), "", None) for p, u, h in pages[::-1])
    assert [(h["x-page-id"], h["warc-target-uri"]) for _, h, *_ in warc.read_records(io.BytesIO(plain))] == [(str(p), u) for p, u, _ in pages[::-1]]
    with pytest.raises(Exception, match="sound records"):
        warc.read_archives(archives.selectExpr("archive", "records + 1 records"), complete=True).collect()
    archives.unpersist()


def test_mix_meets_its_targets(spark):
    rows = documents()
    mixed = mixing.mix(frame(spark, rows), keep=("lang",)).collect()
    assert len(mixed) == len(rows)
    sizes, taken, target = {}, {}, {}
    for r in mixed:
        assert 0 <= r.taken <= 2 * r.size and r.taken == sum(x.words for x in r.readings)
        assert all(0 <= x.position <= 1 for x in r.readings)
        key = (r.source_size, r.target)
        sizes[key], taken[key], target[key] = r.source_size, taken.get(key, 0) + r.taken, r.target
    total = sum(len((t or "").split()) for _, t, *_ in rows)
    assert sum(target.values()) == pytest.approx(1.5 * total)
    for key in target:
        assert target[key] <= 2 * sizes[key] + 1e-6 and abs(taken[key] - target[key]) <= 1
    again = mixing.mix(frame(spark, rows), keep=("lang",))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, mixed))


def test_capped_sources_pass_their_excess_on(spark):
    sized = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 100), ("z", 0)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sized, (3, 1, 2), 1.5, 2.0).collect()}
    # 2415 words; a is capped at 20, c at 1000, the null source (weight 1) at 200 and z at 0, so b takes the rest.
    assert found == {"a": 20, "c": 1000, None: pytest.approx(200), "b": pytest.approx(1195), "z": 0}


def test_training_order_follows_the_ramp(spark):
    rows = [(i, "w " * 10, None, "late" if i % 2 else "early", None, None) for i in range(2000)]
    mixed = mixing.mix(frame(spark, rows), weights=(1,), share=1.0, tilts=(-0.8, 0.8))
    order = [r.source_size and r.doc_id % 2 for r in mixing.training_order(mixed).collect()]
    assert len(order) == 2000 and sum(order[:500]) < 200 and sum(order[-500:]) > 300


def test_empty_tables(spark):
    assert mixing.mix(frame(spark, []).limit(0)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.write_archives(pages, "/tmp/never-written").count() == 0


def test_pipeline_keeps_clean_documents_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder).cache()
        assert docs.columns == before.columns and 0 < docs.count() <= before.count()
    final = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    positions = [r.position for r in final.select("position").collect()]
    assert positions == sorted(positions) and positions


def test_pipeline_keeps_one_of_documents_that_are_four_fifths_alike(spark):
    rows = []
    for n in range(40):
        words = [f"w{n}x{i}" for i in range(54)]  # 50 runs of five words; another word in the middle changes five of them
        rows += [(2 * n, " ".join(words)), (2 * n + 1, " ".join([*words[:27], "other", *words[28:]]))]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 80, 2))


def test_pipeline_keeps_texts_if_no_language_is_known(spark):
    rows = [(1, "some words", None), (2, "ünï", None), (3, "12 + 3", None), (4, "", None), (5, None, None), (None, "no id", None)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {r.text for r in kept.collect()} == {"some words", "ünï", "no id"}


def test_pipeline_takes_odd_rows(spark, data_dir):
    docs = frame(spark, documents())
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, os.path.join(data_dir, "sf0.001"))
    assert docs.count() > 0
