"""Graph questions over predecessor links: reachability, lineage, depth, cycles, components.

A flow's graph lies in its own document, so questions about one flow are
answered row by row, without a shuffle: a small Arrow-batched helper walks
the document's links in time linear in what it returns.  Only
:func:`flow_components`, which links flows to each other, runs in rounds.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterseries.operators.flows import KINDS, as_long, flow_nodes_raw
from meterseries.workspace import checkpoint_root


ARROW = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "array<string>": pa.list_(pa.string())}


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _known_links(nodes: list[dict]) -> dict[str, set[str]]:
    """Each node's predecessors that are nodes of the same flow."""
    pre = {n["node_id"]: set() for n in nodes}
    for n in nodes:
        pre[n["node_id"]] |= {p for p in n["pre"] or [] if p in pre}
    return pre


def _ancestors(nodes: list[dict]) -> list[dict]:
    """All pairs (src, dst) where src is reached from dst through one or more predecessor links."""
    pre = _known_links(nodes)
    pairs = []
    for dst in pre:
        found, waiting = set(), list(pre[dst])
        while waiting:
            src = waiting.pop()
            if src not in found:
                found.add(src)
                waiting.extend(pre[src])
        pairs.extend({"src": src, "dst": dst} for src in found)
    return pairs


def _depths(nodes: list[dict]) -> list[dict]:
    """Longest chain of links behind each node; None for nodes on a cycle or fed by one."""
    pre = _known_links(nodes)
    later = {n: [] for n in pre}
    for n, sources in pre.items():
        for p in sources:
            later[p].append(n)
    missing = {n: len(sources) for n, sources in pre.items()}
    depth = {n: 0 for n, k in missing.items() if k == 0}
    ready = list(depth)
    for n in ready:
        for m in later[n]:
            depth[m] = max(depth.get(m, 0), depth[n] + 1)
            missing[m] -= 1
            if missing[m] == 0:
                ready.append(m)
    return [{"node_id": n, "depth": depth[n] if missing[n] == 0 else None} for n in pre]


def _operands(nodes: list[dict]) -> list[dict]:
    """The series that each add, minus and sink node reads when a flow runs from its sources.

    A by_day node yields a series per slice, add and minus nodes yield one,
    and a sink passes on the first that reaches it.  Other nodes, and nodes on
    a cycle or fed by one, yield none.
    """
    by_id = {n["node_id"]: n for n in reversed(nodes)}
    depth = {d["node_id"]: d["depth"] for d in _depths(nodes) if d["depth"] is not None}
    yielded = {}
    rows = []
    for node_id in sorted(depth, key=depth.get):
        node = by_id[node_id]
        if node["type"] == "filter/by_day":
            yielded[node_id] = len(node["slices"] or [])
        if node["type"] not in ("operator/add", "operator/minus", "sink"):
            continue
        found = [(p, k) for p in node["pre"] or [] for k in range(yielded.get(p, 0))]
        if node["type"] == "sink":
            found = found[:1]
        yielded[node_id] = 1 if found or node["type"] != "sink" else 0
        rows.extend({"node_id": node_id, "type": node["type"], "depth": depth[node_id], "operand": i, "pre_id": p,
                     "series": k} for i, (p, k) in enumerate(found))
    return rows


def _computations(nodes: list[dict]) -> list[dict]:
    """What each add and minus node computes, and the slices behind it, under names that equal computations share.

    A name is made of the slice, or of the operation and its operands' names,
    so ids and contexts don't matter.  ``level`` is 0 for slices, and above
    that of all operands for nodes.
    """
    def name(*parts) -> str:
        return hashlib.blake2b(repr(parts).encode("utf-8", "surrogatepass"), digest_size=16).hexdigest()

    by_id = {n["node_id"]: n for n in reversed(nodes)}
    depth = {d["node_id"]: d["depth"] for d in _depths(nodes) if d["depth"] is not None}
    yielded, rows = {}, []
    for node_id in sorted(depth, key=depth.get):
        node = by_id[node_id]
        if node["type"] == "filter/by_day":
            slices = [(0, name("slice", *s.values()), s) for s in node["slices"] or []]
            rows.extend({"node_id": node_id, "type": "slice", "result": result, "level": 0, **s} for _, result, s in slices)
            yielded[node_id] = [(0, result) for _, result, _ in slices]
        operands = [x for p in node["pre"] or [] for x in yielded.get(p, [])]
        if node["type"] == "sink":
            yielded[node_id] = operands[:1]
        if node["type"] in ("operator/add", "operator/minus"):
            names = [result for _, result in operands]
            level, result = 1 + max((at for at, _ in operands), default=0), name(node["type"], names)
            yielded[node_id] = [(level, result)]
            rows.append({"node_id": node_id, "type": node["type"], "result": result, "level": level, "operands": names})
    return rows


def _per_flow(latest: DataFrame, walk: Callable[[list[dict]], list[dict]], **fields: str) -> DataFrame:
    """``context_id`` and the ``fields`` (name and type) of each element that ``walk`` returns for a flow's nodes."""
    def a_slice(output: Column) -> Column:
        params = output["database"]["params"]
        return F.struct(params["table"].alias("table_name"), params["where"]["entity_id"].alias("entity_id"),
                        as_long(params["where"]["start"]).alias("start_ms"), as_long(params["where"]["end"]).alias("end_ms"))

    def entries(kind: str) -> Column:
        nodes = F.map_entries(F.col("flow.body")[kind])
        has_where = lambda o: o["database"]["params"]["where"].isNotNull()
        return F.coalesce(F.transform(nodes, lambda e: F.struct(
            e["key"].alias("node_id"), e["value"]["pre"].alias("pre"),
            F.when(F.lit(kind == "operator"), e["value"]["type"]).otherwise(kind).alias("type"),
            F.transform(F.filter(e["value"]["outputs"], has_where), a_slice).alias("slices"))),
            F.array().cast("array<struct<node_id:string,pre:array<string>,type:string,slices:array<struct<"
                           "table_name:string,entity_id:string,start_ms:bigint,end_ms:bigint>>>>"))

    element = pa.list_(pa.struct([(name, ARROW[kind]) for name, kind in fields.items()]))
    ddl = ", ".join(f"{name}: {kind}" for name, kind in fields.items())

    def batch(flows: pa.Array) -> pa.Array:
        return pa.array([walk(nodes) for nodes in flows.to_pylist()], element)

    # Ship this module's helpers to executors by value, so they need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    walked = F.arrow_udf(batch, f"array<struct<{ddl}>>")(F.concat(*[entries(k) for k in KINDS]))
    return latest.select("context_id", F.explode(walked).alias("_x")).select("context_id", "_x.*")


def reachability(latest: DataFrame) -> DataFrame:
    """All pairs ``context_id, src, dst`` joined by a chain of one or more links from ``src`` to ``dst``."""
    return _per_flow(latest, _ancestors, src="string", dst="string")


def flow_cycles(latest: DataFrame) -> DataFrame:
    """Nodes that reach themselves through one or more links: ``context_id, node_id``."""
    r = reachability(latest)
    return r.where(F.col("src") == F.col("dst")).select("context_id", F.col("src").alias("node_id"))


def lineage_rooms(latest: DataFrame) -> DataFrame:
    """Rooms whose data reach each node: ``context_id, node_id, room_id``.

    A node's rooms are the entities of source nodes among its ancestors (and
    itself, if it is a source) plus the ``where`` entities of its ancestors'
    outputs.
    """
    n = flow_nodes_raw(latest)
    info = n.select("context_id", F.col("node_id").alias("src"),
                    F.when(F.col("kind") == "source", F.col("node.entity.id")).alias("_entity"),
                    F.transform(F.coalesce(F.col("node.outputs"), F.array()),
                                lambda o: o["database"]["params"]["where"]["entity_id"]).alias("_where"))
    r = reachability(latest).where(F.col("src") != F.col("dst"))
    ancestors = r.join(info, ["context_id", "src"], "inner")
    from_sources = ancestors.select("context_id", F.col("dst").alias("node_id"), F.col("_entity").alias("room_id"))
    from_outputs = ancestors.select("context_id", F.col("dst").alias("node_id"),
                                    F.explode("_where").alias("room_id"))
    itself = info.select("context_id", F.col("src").alias("node_id"), F.col("_entity").alias("room_id"))
    return (from_sources.unionByName(from_outputs).unionByName(itself)
            .where(F.col("room_id").isNotNull()).distinct())


def node_depth(latest: DataFrame) -> DataFrame:
    """Longest chain of links back to a node without links: ``context_id, node_id, depth``.

    Nodes on a cycle, or reached from one, have no such chain and get NULL.
    """
    return _per_flow(latest, _depths, node_id="string", depth="int")


def run_operands(latest: DataFrame) -> DataFrame:
    """What each computed node reads when its flow runs from the sources.

    ``context_id, node_id, type, depth, operand, pre_id, series``: operand
    number ``operand`` is series ``series`` (from 0) of node ``pre_id``.
    """
    return _per_flow(latest, _operands, node_id="string", type="string", depth="int", operand="int", pre_id="string",
                     series="int")


def computations(latest: DataFrame) -> DataFrame:
    """Each add and minus node that yields a series when its flow runs from the sources, and each slice behind them.

    ``context_id, node_id, type, result, level, operands, table_name,
    entity_id, start_ms, end_ms``.  Nodes and slices with the same ``result``
    are the same computation; ``operands`` names its operands' results.
    """
    return _per_flow(latest, _computations, node_id="string", type="string", result="string", level="int", operands="array<string>",
                     table_name="string", entity_id="string", start_ms="long", end_ms="long")


def run_order(latest: DataFrame) -> DataFrame:
    """A run order of every flow: ``context_id, step, node_id, depth``, predecessors first.

    Nodes are ordered by depth, then node id; ``step`` counts from 1 within
    each flow.  Nodes on or after a cycle have no depth and no step.
    """
    depths = node_depth(latest).where(F.col("depth").isNotNull())
    w = Window.partitionBy("context_id").orderBy("depth", "node_id")
    return depths.select("context_id", F.row_number().over(w).cast("int").alias("step"), "node_id", "depth")


def flow_components(latest: DataFrame) -> DataFrame:
    """Group flows linked through shared node ids: ``context_id, component, size``.

    Each context's label is a context of the same group, at first itself.  In
    every round, a context learns the smallest label that one of its node ids
    leads to, and passes it on to the context it was labelled with; and labels
    are replaced by the labels of their contexts.  So labels jump further each
    time, and rounds grow with the logarithm of the longest chain of copied
    flows.  Labels are combined map-side, so a node id may be shared by many.
    """
    keys = _checkpoint(flow_nodes_raw(latest).select("context_id", "node_id").distinct())
    label = _checkpoint(latest.select("context_id").distinct().withColumn("label", F.col("context_id")))
    while True:
        further = label.select(F.col("context_id").alias("label"), F.col("label").alias("_far"))
        jumped = label.join(further, "label")
        key_label = keys.join(jumped, "context_id").groupBy("node_id").agg(F.min("_far").alias("_kl"))
        via_keys = keys.join(key_label, "node_id").groupBy("context_id").agg(F.min("_kl").alias("_cl"))
        learned = jumped.join(via_keys, "context_id", "left").withColumn("_best", F.least("_far", "_cl"))
        told = F.explode(F.array(*(F.struct(F.col(c).alias("context_id"), F.col("_best").alias("label"))
                                   for c in ("context_id", "label"))))
        nxt = _checkpoint(learned.select(told.alias("_x")).groupBy("_x.context_id").agg(F.min("_x.label").alias("label")))
        changed = nxt.join(label.withColumnRenamed("label", "_old"), "context_id") \
            .where(F.col("label") != F.col("_old"))
        label = nxt
        if changed.isEmpty():
            break
    sizes = label.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return label.join(sizes, "label").select("context_id", F.col("label").alias("component"), "size")
