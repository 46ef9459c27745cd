"""Flow documents as tables, on small made-up documents."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from meterseries.operators import flows as FL
from meterseries.operators import graph

# Made-up documents for the tests; hosts, users and passwords are invented.
def descriptor(entity, start, end, table="day_values", title="t", password="pw-made-up"):
    return {"chart": {"title": title, "tag_id": "by_day", "fetch_strategy": {"type": "fetch_more", "total": 3}},
            "database": {"type": "mysql", "params": {"ip": "db.example", "port": "3306", "user": "u-made-up",
                                                      "passwd": password, "table": table, "dbname": "meter_store",
                                                      "where": {"entity_id": entity, "start": start, "end": end}}}}


def stored(table, total, title="Stored"):
    return {"chart": {"title": title, "tag_id": "minus", "fetch_strategy": {"type": "fetch_more", "total": total}},
            "database": {"type": "mysql", "params": {"ip": "db.example", "port": "3306", "user": "u-made-up",
                                                      "passwd": "pw-made-up", "table": table, "dbname": "result_store"}}}


def doc(lock=1, with_sink=True, extra_pre=(), view_upstream=None):
    body = {
        "source": {"r1": {"id": "r1", "pre": [], "entity": {"id": "0001", "name": "Main"}},
                   "r2": {"id": "r2", "pre": [], "entity": {"id": "0002", "name": "Zweigstelle Süd"}}},
        "operator": {
            "d": {"id": "d", "type": "filter/by_day", "pre": ["r1", "r2"],
                  "outputs": [descriptor("0001", 0, 100, title="Main"),
                              descriptor("0002", "0", "100", title="Süd 南")],
                  "job": {"id": "j1", "status": "SUCCESS", "message": "", "start_at": "2025-07-01 10:00:00",
                          "end_at": "2025-07-01 10:00:04"}},
            "m": {"id": "m", "type": "operator/minus", "pre": ["d", "ghost", *extra_pre],
                  "outputs": [stored("tbl-1", 2)],
                  "job": {"id": "j2", "status": "SUCCESS", "message": "", "start_at": "2025-07-01 10:00:06",
                          "end_at": "2025-07-01 10:00:09"}},
        },
    }
    if with_sink:
        body["sink"] = {"s": {"id": "s", "pre": ["m"], "outputs": [stored("tbl-1", 2)],
                              "job": {"id": "", "status": "PENDING", "message": "", "start_at": "", "end_at": ""}}}
    view = [{"id": "r1", "type": "source/room", "upstream": []}, {"id": "r2", "type": "source/room", "upstream": []},
            {"id": "d", "type": "filter/by_day", "upstream": ["r1", "r2"]},
            {"id": "m", "type": "operator/minus", "upstream": view_upstream or ["d"]},
            {"id": "s", "type": "sink/mysql", "upstream": ["m"]}]
    return json.dumps({"context": {"body": body, "lock": lock, "header": {"flow_id": "f", "view": view}}},
                      ensure_ascii=False)


def docs_frame(spark, rows):
    return spark.createDataFrame(rows, "context_id string, lock long, fetched_at timestamp, doc string")


def frame(spark):
    import datetime as dt
    t = dt.datetime(2025, 7, 1)
    good = doc(lock=2)
    rows = [("c1", 1, t, doc(lock=1)), ("c1", 2, t, good), ("c1", 2, t, good), ("c1", 3, t, good[:-40]),
            ("c2", 5, t, doc(lock=5, with_sink=False, view_upstream=["d", "r1"]))]
    return docs_frame(spark, rows)


def test_validity_and_latest(spark):
    docs = frame(spark)
    read = FL.read_flows(docs).collect()
    assert [r.valid for r in read].count(False) == 1
    bad = [r for r in read if not r.valid][0]
    assert bad.flow_id is None and bad.n_operators is None
    latest = {r.context_id: r.lock for r in FL.latest_flows(docs).collect()}
    assert latest == {"c1": 2, "c2": 5}
    no_sink = [r for r in read if r.context_id == "c2"][0]
    assert (no_sink.n_sources, no_sink.n_operators, no_sink.n_sinks) == (2, 2, 0)


def test_inputs_in_order_with_unknown_predecessor(spark):
    latest = FL.latest_flows(frame(spark)).where("context_id = 'c1'")
    rows = FL.flow_inputs(latest).where("node_id = 'm'").orderBy("pre_index", "out_index").collect()
    assert [(r.pre_id, r.out_index, r.operand, r.entity_id, r.start_ms) for r in rows] == [
        ("d", 0, 0, "0001", 0), ("d", 1, 1, "0002", 0), ("ghost", None, None, None, None)]
    specs = FL.descriptor_specs(latest).where("node_id = 'm'").orderBy("operand").collect()
    assert [s.url for s in specs] == ["jdbc:mysql://db.example:3306/meter_store"] * 2
    assert [s.end_ms for s in specs] == [100, 100]


def test_nodes_edges_and_validation(spark):
    latest = FL.latest_flows(frame(spark))
    nodes = {(r.context_id, r.node_id): r for r in FL.flow_nodes(latest).collect()}
    assert nodes[("c1", "s")].node_type == "sink/mysql"
    assert nodes[("c1", "d")].job_start is not None and nodes[("c1", "s")].job_start is None
    dangling = {(r.context_id, r.node_id, r.pre_id) for r in FL.dangling_predecessors(latest).collect()}
    assert dangling == {("c1", "m", "ghost"), ("c2", "m", "ghost")}
    mismatch = {(r.context_id, r.node_id): (r.only_pre, r.only_view) for r in FL.view_mismatch(latest).collect()}
    assert mismatch[("c2", "m")] == (["ghost"], ["r1"])
    assert mismatch[("c2", "s")] == ([], ["m"])
    shared = {r.node_id: r.n_flows for r in FL.shared_node_ids(latest).collect()}
    assert shared["d"] == 2 and "s" not in shared


def test_credentials_counted_but_never_output(spark):
    docs = frame(spark)
    out = FL.credential_exposure(docs)
    rows = out.collect()
    assert all("pw-made-up" not in str(r) for r in rows)
    assert {(r.user, r.host) for r in rows} == {("u-made-up", "db.example")}
    assert "passwd" not in FL.FLOW_DDL


def test_set_outputs_replaces_only_chosen_nodes(spark):
    latest = FL.latest_flows(frame(spark)).where("context_id = 'c1'")
    updated = FL.set_outputs(latest, FL.add_minus_updates(latest))
    summary = {r.node_id: (r.n_outputs, r.first_table, r.first_total) for r in FL.output_summary(updated).collect()}
    assert summary["m"] == (1, "r_m", 2)
    assert summary["d"] == (2, "day_values", 3)
    title = updated.select(F.col("flow.body.operator")["m"]["outputs"][0]["chart"]["title"]).first()[0]
    assert title == "Stored"


def test_graph_questions(spark):
    import datetime as dt
    t = dt.datetime(2025, 7, 1)
    cyclic = json.loads(doc(lock=1))
    cyclic["context"]["body"]["operator"]["d"]["pre"].append("m")
    docs = docs_frame(spark, [("c1", 1, t, doc(lock=1)), ("c3", 1, t, json.dumps(cyclic))])
    latest = FL.latest_flows(docs)
    assert {(r.context_id, r.node_id) for r in graph.flow_cycles(latest).collect()} == {("c3", "d"), ("c3", "m")}
    depth = {(r.context_id, r.node_id): r.depth for r in graph.node_depth(latest).collect()}
    assert depth[("c1", "r1")] == 0 and depth[("c1", "d")] == 1 and depth[("c1", "m")] == 2 and depth[("c1", "s")] == 3
    assert depth[("c3", "d")] is None and depth[("c3", "s")] is None and depth[("c3", "r1")] == 0
    rooms = {(r.node_id, r.room_id) for r in graph.lineage_rooms(latest).where("context_id = 'c1'").collect()}
    assert rooms == {("r1", "0001"), ("r2", "0002"), ("d", "0001"), ("d", "0002"), ("m", "0001"), ("m", "0002"),
                     ("s", "0001"), ("s", "0002")}
    comps = {r.context_id: (r.component, r.size) for r in graph.flow_components(latest).collect()}
    assert comps == {"c1": ("c1", 2), "c3": ("c1", 2)}


def test_components_follow_chains(spark):
    import datetime as dt
    t = dt.datetime(2025, 7, 1)

    def tiny(ids):
        return json.dumps({"context": {"body": {"operator": {i: {"id": i, "pre": []} for i in ids}}}})

    docs = docs_frame(spark, [("a", 1, t, tiny(["x"])), ("b", 1, t, tiny(["x", "y"])), ("c", 1, t, tiny(["y", "z"])),
                              ("d", 1, t, tiny(["w"]))])
    comps = {r.context_id: (r.component, r.size) for r in graph.flow_components(FL.latest_flows(docs)).collect()}
    assert comps == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1)}


def test_components_of_a_long_chain_take_few_rounds(spark, monkeypatch):
    import datetime as dt
    order = [(i * 37) % 100 for i in range(100)]  # neighbours in the chain have unrelated names
    texts = [json.dumps({"context": {"body": {"operator": {f"n{k}": {"id": f"n{k}", "pre": []} for k in (i, i + 1)}}}})
             for i in range(100)]
    docs = docs_frame(spark, [(f"c{order[i]:02d}", 1, dt.datetime(2025, 7, 1), text) for i, text in enumerate(texts)])
    checkpoint, written = graph._checkpoint, []
    monkeypatch.setattr(graph, "_checkpoint", lambda df: written.append(1) or checkpoint(df))
    comps = {(r.component, r.size) for r in graph.flow_components(FL.latest_flows(docs)).collect()}
    assert comps == {("c00", 100)} and len(written) < 12


def test_run_order_puts_predecessors_first(spark):
    import datetime as dt
    t = dt.datetime(2025, 7, 1)
    latest = FL.latest_flows(docs_frame(spark, [("c1", 1, t, doc(lock=1))]))
    order = {r.node_id: r.step for r in graph.run_order(latest).collect()}
    assert sorted(order.values()) == list(range(1, 6))
    assert order["r1"] < order["d"] < order["m"] < order["s"] and order["r2"] < order["d"]


def test_cycle_and_lineage_sql_agree_on_a_cyclic_flow(spark):
    import datetime as dt

    import duckdb
    import pandas as pd

    from frames import diff_frames
    from meterseries.plans.flow_jobs import CYCLES_SQL, LINEAGE_SQL

    cyclic = json.loads(doc(lock=1))
    cyclic["context"]["body"]["operator"]["d"]["pre"].append("m")
    t = dt.datetime(2025, 7, 1)
    rows = [("c1", 1, t, doc(lock=1)), ("c3", 1, t, json.dumps(cyclic))]
    latest = FL.latest_flows(docs_frame(spark, rows))
    flow_docs = pd.DataFrame(rows, columns=["context_id", "lock", "fetched_at", "doc"])
    con = duckdb.connect()
    con.register("flow_docs", flow_docs)
    assert diff_frames(graph.flow_cycles(latest).toPandas(), con.sql(CYCLES_SQL).df()) is None
    assert diff_frames(graph.lineage_rooms(latest).toPandas(), con.sql(LINEAGE_SQL).df()) is None


@pytest.mark.parametrize("text, valid", [
    ('{"context": {"lock": 1}}', True), (' {"context": {}} \n', True), ("{'context': {}}", False), ('{"context": {}} trailing', False),
    ('{"context": {}}]', False), ('{"context": {}}, {"context": {}}', False), ('{"context": {"lock": 1', False), ('{"context": 5}', False),
    ('[{"context": {}}]', False), ("", False), (None, False)])
def test_only_whole_json_objects_are_valid(spark, text, valid):
    docs = spark.createDataFrame([("c", 1, None, text)], "context_id string, lock long, fetched_at timestamp, doc string")
    assert FL.parse_flows(docs).first().valid == valid
