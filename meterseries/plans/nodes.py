"""Run workflow nodes as Spark jobs: add, minus, by_day, room selection, sink and write-back.

All add and minus nodes of all flows are computed by one job: their input
descriptors become one specs table, the slices of every operand come from
one join per source table, and one aggregation folds every node's operands
by position.  Running a single node is the same job restricted to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterseries.functions.values import format_value, parse_value
from meterseries.operators.arithmetic import fold_series
from meterseries.operators.flows import as_long, flow_inputs_raw, flow_nodes_raw, latest_flows, write_flows
from meterseries.operators.graph import computations, run_operands
from meterseries.operators.position import with_position
from meterseries.operators.results import stale_results
from meterseries.operators.slices import filter_entity, filter_time_range, select_entities, time_range
from meterseries.plans.series_jobs import series_order
from meterseries.sources.store import read_store, sink_table, store_series
from meterseries.workspace import checkpoint_root

ARITHMETIC = {"operator/add": "add", "operator/minus": "minus"}


def operand_specs(latest: DataFrame, node_types: tuple[str, ...] = tuple(ARITHMETIC)) -> DataFrame:
    """One row per operand of every node of ``node_types``: where to read it.

    ``context_id, node_id, node_type, operand, table_name, has_where, entity_id, start_ms, end_ms``.
    """
    i = flow_inputs_raw(latest).where(F.col("out").isNotNull() & F.col("node.type").isin(list(node_types)))
    params = F.col("out.database.params")
    return i.select("context_id", "node_id", F.col("node.type").alias("node_type"), F.col("operand").cast("int"),
                    params["table"].alias("table_name"), params["where"].isNotNull().alias("has_where"),
                    params["where"]["entity_id"].alias("entity_id"),
                    as_long(params["where"]["start"]).alias("start_ms"),
                    as_long(params["where"]["end"]).alias("end_ms"))


SERIES = ["context_id", "node_id", "operand"]


def slice_rows(specs: DataFrame, tables: dict[str, DataFrame], keys: list[str]) -> DataFrame:
    """The slice that each spec with ``has_where`` names: ``keys, pos, timestamp, value`` (text).

    A slice has the rows of ``tables[table_name]`` with the exact entity and
    ``start <= timestamp < end``, numbered by timestamp, id and value text.
    """
    sliced = None
    for name, table in tables.items():
        s = specs.where(F.col("has_where") & (F.col("table_name") == name)).select(
            *keys, F.col("entity_id").alias("_e"), "start_ms", "end_ms")
        rows = table.select("id", "entity_id", "timestamp", "value")
        cond = (rows["entity_id"] == s["_e"]) & time_range(s["start_ms"], s["end_ms"], "left")
        part = rows.join(s, cond, "inner").select(*keys, "id", "timestamp", "value")
        sliced = part if sliced is None else sliced.unionByName(part)
    return with_position(sliced, by=keys, order_by=series_order(), large_series=0).select(
        *keys, "pos", "timestamp", "value")


def operand_values(specs: DataFrame, tables: dict[str, DataFrame], stored: DataFrame) -> DataFrame:
    """Every operand's series, a slice or a stored result: ``context_id, node_id, operand, pos, value`` (text)."""
    from_store = (specs.where(~F.col("has_where")).select(*SERIES, "table_name")
                  .join(stored.select("table_name", "pos", "value"), "table_name", "inner")
                  .select(*SERIES, "pos", "value"))
    return slice_rows(specs, tables, SERIES).drop("timestamp").unionByName(from_store)


def mispaired_positions(latest: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Positions at which a node combines different times: ``context_id, node_id, n_pos, n_mispaired, first_mispaired``.

    One row per add or minus node with two or more slices as operands.  A
    missing or repeated row in one slice shifts all that follow it.  Stored
    results have no times and are left out.
    """
    node = ["context_id", "node_id"]
    specs = _materialized(operand_specs(latest).where("has_where"))
    several = specs.groupBy(*node).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    positions = (slice_rows(specs, tables, SERIES).groupBy(*node, "pos")
                 .agg(F.count(F.lit(1)).alias("k"), (F.min("timestamp") != F.max("timestamp")).alias("mispaired")))
    found = (positions.join(several, node).where(F.col("k") == F.col("n")).groupBy(*node)
             .agg(F.count(F.lit(1)).alias("n_pos"), F.count(F.when(F.col("mispaired"), 1)).alias("n_mispaired"),
                  F.min(F.when(F.col("mispaired"), F.col("pos"))).alias("first_mispaired")))
    return several.join(found, node, "left").select(
        *node, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_pos", "n_mispaired")], "first_mispaired")


def _materialized(specs: DataFrame) -> DataFrame:
    """Write a small document-derived table once to the shared checkpoint folder.

    Every branch of a node job (slices per table, stored operands, operand
    counts, rewritten documents) reads it, so the documents are parsed once
    instead of once per branch.
    """
    checkpoint_root(specs.sparkSession)
    return specs.checkpoint(eager=True)


def fold_nodes(specs: DataFrame, tables: dict[str, DataFrame], stored: DataFrame,
               op: str | None = None) -> DataFrame:
    """Fold every node's operands in one aggregation: ``context_id, node_id, pos, value``."""
    values = operand_values(specs, tables, stored)
    by = ("context_id", "node_id")
    n = specs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.first(F.when(F.col("node_type") == "operator/minus", "minus").otherwise("add")).alias("op"))
    return fold_series(values, n, op, by=by)


def run_arithmetic_nodes(latest: DataFrame, tables: dict[str, DataFrame], stored: DataFrame,
                         node_types: tuple[str, ...] = tuple(ARITHMETIC), op: str | None = None) -> DataFrame:
    """Positional results of every add/minus node: ``context_id, node_id, pos, value``.

    ``op`` forces one operation for all nodes; by default each node's type
    decides.  A node's operand count comes from its descriptors, so an empty
    operand empties its result.
    """
    return fold_nodes(_materialized(operand_specs(latest, node_types)), tables, stored, op)


def _narrowed(specs: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables cut to the entities and the time span that one node's specs name.

    The specs of one node are few, so they become literals, and the filters
    reach the scan.
    """
    spans = {r.table_name: r for r in specs.where("has_where").groupBy("table_name").agg(
        F.collect_set("entity_id").alias("ids"), F.min("start_ms").alias("start"), F.max("end_ms").alias("end")).collect()}

    def cut(name: str, table: DataFrame) -> DataFrame:
        if name not in spans:
            return table.where(F.lit(False))
        span = spans[name]
        return filter_time_range(filter_entity(table, *span.ids), span.start, span.end)

    return {name: cut(name, table) for name, table in tables.items()}


def run_one_node(flow_docs: DataFrame, context_id: str, node_id: str, tables: dict[str, DataFrame],
                 stored: DataFrame, op: str) -> DataFrame:
    """``pos, value`` of one node of one flow's latest valid version, folded with ``op``."""
    latest = latest_flows(flow_docs.where(F.col("context_id") == F.lit(context_id)))
    specs = _materialized(operand_specs(latest).where(F.col("node_id") == F.lit(node_id)))
    return fold_nodes(specs, _narrowed(specs, tables), stored, op).select("pos", "value")


def by_day_rows(flow_docs: DataFrame, context_id: str, node_id: str, day_values: DataFrame) -> DataFrame:
    """A by_day node's output: daily rows of each output's room strictly inside its range, ordered."""
    latest = latest_flows(flow_docs.where(F.col("context_id") == F.lit(context_id)))
    where = F.col("out.database.params.where")
    specs = _materialized(
        flow_nodes_raw(latest).where(F.col("node_id") == F.lit(node_id))
        .select(F.posexplode("node.outputs").alias("out_index", "out")).where(where.isNotNull())
        .select(F.col("out_index").cast("int"), F.col("out.chart.title").alias("title"),
                F.lit("day_values").alias("table_name"), F.lit(True).alias("has_where"),
                where["entity_id"].alias("entity_id"), as_long(where["start"]).alias("start_ms"),
                as_long(where["end"]).alias("end_ms")))
    rows = _narrowed(specs, {"day_values": day_values})["day_values"].select("id", "entity_id", "value", "timestamp")
    named = specs.drop("table_name", "has_where").withColumnRenamed("entity_id", "_e")
    cond = (rows["entity_id"] == named["_e"]) & time_range(named["start_ms"], named["end_ms"], "neither")
    return (rows.join(named, cond, "inner")
            .select("out_index", "title", "id", "entity_id", "value", "timestamp")
            .orderBy("out_index", "timestamp", "id"))


def room_selection(rooms: DataFrame, project_id: str | None = None, build_id: str | None = None,
                   floor_id: str | None = None, room_id: str | None = None) -> DataFrame:
    """A source/room node: rooms beneath a hierarchy path as ``entity_id, name``."""
    return select_entities(rooms, project_id, build_id, floor_id, room_id)


def publish(saved_series: DataFrame, table_name: str, target: str) -> DataFrame:
    """Run a sink node: write the stored result ``table_name`` to ``target`` (replacing it), read back.

    ``target`` is a catalog table (see
    :func:`meterseries.sources.store.sink_table`).  Returns ``pos, value``
    (double) as written.
    """
    rows = saved_series.where(F.col("table_name") == F.lit(table_name)).select(
        F.col("pos").cast("long"), parse_value("value").alias("value"))
    return sink_table(rows, target, mode="overwrite")


def write_back(flow_docs: DataFrame, tables: dict[str, DataFrame], stored: DataFrame, store_root: str,
               docs_root: str, run_tag: str) -> DataFrame:
    """Store every add/minus node result as its own table and write updated documents.

    Results of all nodes are written in one partitioned write (one partition
    per result table).  Table names are ``r_`` plus a digest of the run tag,
    context and node, unique per node.  Each latest document is rewritten
    with the node's outputs replaced by one descriptor naming the stored
    table and its row count, and written as JSON text under ``docs_root``
    without credentials.  Returns ``context_id, node_id, table_name, total``.
    """
    latest = _materialized(latest_flows(flow_docs).drop("doc"))  # the texts hold passwords
    nodes = (flow_nodes_raw(latest).where((F.col("kind") == "operator") & F.col("node.type").isin(list(ARITHMETIC)))
             .select("context_id", "node_id",
                     F.concat(F.lit("r_"), F.substring(F.sha2(F.concat_ws("/", F.lit(run_tag), "context_id", "node_id"),
                                                              256), 1, 32)).alias("table_name")))
    results = run_arithmetic_nodes(latest, tables, stored)
    store_series(results.join(nodes, ["context_id", "node_id"], "inner").select("table_name", "pos", "value"),
                 store_root)
    written = read_store(flow_docs.sparkSession, store_root).groupBy("table_name") \
        .agg(F.count(F.lit(1)).alias("_n"))
    updates = (nodes.join(written, "table_name", "left")
               .select("context_id", "node_id", "table_name", F.coalesce("_n", F.lit(0)).cast("long").alias("total")))
    write_flows(latest_flows(flow_docs), docs_root, _materialized(updates))
    return updates


def run_flows(latest: DataFrame, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Run every flow from the meter tables, each node's result feeding the next.

    A by_day node yields one series per output with a slice, an add or minus
    node the fold of all its predecessors' series, and a sink its first
    predecessor's first series.  Other nodes, and nodes on a cycle or fed by
    one, yield none.  Nodes run in layers: all nodes of all flows with equally
    long chains behind them are one job, and each layer is written below
    ``out`` before the next reads it.  Returns ``context_id, node_id, type,
    pos, value`` of every add, minus and sink node.
    """
    operands = _materialized(run_operands(latest))
    params = F.col("out.database.params")
    slices = _materialized(
        flow_nodes_raw(latest).where((F.col("kind") == "operator") & (F.col("node.type") == "filter/by_day"))
        .select("context_id", "node_id", F.posexplode(F.filter(
            "node.outputs", lambda o: o["database"]["params"]["where"].isNotNull())).alias("series", "out"))
        .select("context_id", "node_id", "series", params["table"].alias("table_name"), F.lit(True).alias("has_where"),
                params["where"]["entity_id"].alias("entity_id"), as_long(params["where"]["start"]).alias("start_ms"),
                as_long(params["where"]["end"]).alias("end_ms")))
    return _run_layers(slices, operands, tables, out)


def _run_layers(slices: DataFrame, operands: DataFrame, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Compute the slices, then the nodes of each depth from what lies below them."""
    spark = slices.sparkSession
    columns = "context_id string, node_id string, series int, pos long, value double"
    (slice_rows(slices, tables, ["context_id", "node_id", "series"])
     .select("context_id", "node_id", "series", "pos", parse_value("value").alias("value"))
     .write.parquet(f"{out}/layer=0"))
    by = ["context_id", "node_id"]
    layers = [r.depth for r in operands.select("depth").distinct().orderBy("depth").collect()]
    for depth in layers:
        layer = operands.where(F.col("depth") == depth)
        done = spark.read.schema(columns).parquet(out)
        values = (layer.select(*by, "operand", "pre_id", "series")
                  .join(done.withColumnRenamed("node_id", "pre_id"), ["context_id", "pre_id", "series"])
                  .select(*by, "operand", "pos", "value"))
        n = layer.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.first(
            F.when(F.col("type") == "operator/minus", "minus").otherwise("add")).alias("op"))
        (fold_series(values, n, None, by=by).withColumn("series", F.lit(0))
         .write.parquet(f"{out}/layer={depth}"))
    types = operands.select(*by, "type").distinct()
    return (spark.read.schema(columns + ", layer int").parquet(out).where("layer > 0").join(types, by)
            .select(*by, "type", "pos", "value"))


def run_shared(latest: DataFrame, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Run every flow from the meter tables, computing and storing each distinct result once.

    Equal slices, and add or minus nodes with equal operands in the same
    order, are one computation, in whichever flow they occur.  Its series is
    stored below ``<out>/store`` as the table ``result``.  Returns ``context_id,
    node_id, result, result_context, result_node, n_nodes, total`` for every
    add and minus node that yields a series: ``result_context`` and
    ``result_node`` name the first node with that result, ``n_nodes`` counts
    them, and ``total`` is the number of positions.
    """
    found = _materialized(computations(latest))
    alone = F.lit("").alias("context_id")  # results belong to no flow
    slices = _materialized(found.where("type = 'slice'").select(
        alone, F.col("result").alias("node_id"), F.lit(0).alias("series"), "table_name", F.lit(True).alias("has_where"),
        "entity_id", "start_ms", "end_ms").distinct())
    nodes = found.where("type <> 'slice'")
    operands = _materialized(nodes.select("result", "type", "level", "operands").distinct().select(
        alone, F.col("result").alias("node_id"), "type", F.col("level").alias("depth"),
        F.posexplode("operands").alias("operand", "pre_id"), F.lit(0).alias("series")))
    series = _run_layers(slices, operands, tables, f"{out}/nodes")
    store_series(series.select(F.col("node_id").alias("table_name"), "pos", "value"), f"{out}/store")
    totals = read_store(latest.sparkSession, f"{out}/store").groupBy(F.col("table_name").alias("result")).agg(
        F.count(F.lit(1)).alias("_total"))
    first = nodes.groupBy("result").agg(F.min(F.struct("context_id", "node_id")).alias("_first"), F.count(F.lit(1)).alias("n_nodes"))
    return nodes.join(first, "result").join(totals, "result", "left").select(
        "context_id", "node_id", "result", F.col("_first.context_id").alias("result_context"),
        F.col("_first.node_id").alias("result_node"), "n_nodes", F.coalesce("_total", F.lit(0)).alias("total"))


def refresh_store(latest: DataFrame, tables: dict[str, DataFrame], saved: DataFrame, out: str) -> DataFrame:
    """Compute outdated results anew and write the store with them at ``<out>/store``; ``saved`` stays as it is.

    Due are the add and minus nodes whose inputs were corrected after their
    run.  Only their flows run.  A result goes to the table that the node's
    first output without a slice names; if several due nodes name one, the
    first of them fills it.  Returns the new store: ``table_name, pos, value,
    refreshed``.
    """
    node = ["context_id", "node_id"]
    own = F.get(F.filter("node.outputs", lambda o: o["database"]["params"]["where"].isNull()), 0)["database"]["params"]["table"]
    named = flow_nodes_raw(latest).where("kind = 'operator'").select(*node, own.alias("table_name")).where("table_name is not null")
    runs = computations(latest).where("type <> 'slice'").select(*node)
    due = _materialized(stale_results(latest, tables).where("stale").select(*node).join(runs, node, "left_semi").join(named, node)
                        .groupBy("table_name").agg(F.min(F.struct(*node)).alias("_first")).select("table_name", "_first.*"))
    series = run_flows(latest.join(due.select("context_id").distinct(), "context_id", "left_semi"), tables, f"{out}/nodes")
    fresh = series.join(due, node).select("table_name", "pos", format_value("value").alias("value"), F.lit(True).alias("refreshed"))
    kept = saved.join(due.select("table_name"), "table_name", "left_anti")
    (kept.select("table_name", "pos", "value", F.lit(False).alias("refreshed")).unionByName(fresh)
     .write.parquet(f"{out}/store"))
    return latest.sparkSession.read.schema("table_name string, pos long, value string, refreshed boolean").parquet(f"{out}/store")


def publish_sinks(series: DataFrame, store_root: str) -> None:
    """Store the series of each sink of :func:`run_flows` under a name made of its flow and node."""
    store_series(series.where("type = 'sink'").select(
        F.concat_ws("/", "context_id", "node_id").alias("table_name"), "pos", "value"), store_root)
