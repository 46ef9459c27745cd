"""Stored results that are out of date, and stored results that nothing names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterseries.functions.clock import WALL_PATTERN
from meterseries.operators.flows import KINDS, as_long, flow_nodes_raw, parse_flows
from meterseries.operators.graph import reachability
from meterseries.operators.slices import time_range
from meterseries.workspace import checkpoint_root


def stale_results(latest: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Stored add and minus results against input rows that came after the node started.

    ``context_id, node_id, n_changed, last_change, stale``.  A node's inputs
    are the slices that all nodes before it in its flow name; a row that
    several of them cover counts once.
    """
    node = ["context_id", "node_id"]
    checkpoint_root(latest.sparkSession)
    started = F.when(F.col("node.job.start_at").rlike(WALL_PATTERN),
                     F.try_to_timestamp(F.concat("node.job.start_at", F.lit("+08:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")))
    all_nodes = flow_nodes_raw(latest)
    results = (all_nodes.where((F.col("kind") == "operator") & F.col("node.type").isin("operator/add", "operator/minus") &
                               (F.col("node.job.start_at") != "") &
                               F.exists("node.outputs", lambda o: o["database"]["params"]["where"].isNull()))
               .select(*node, started.alias("started")).checkpoint())
    params = F.col("out.database.params")
    slices = all_nodes.select("context_id", F.col("node_id").alias("src"), F.explode("node.outputs").alias("out")).where(
        params["where"].isNotNull()).select(
        "context_id", "src", params["table"].alias("table_name"), params["where"]["entity_id"].alias("input_id"),
        as_long(params["where"]["start"]).alias("start_ms"), as_long(params["where"]["end"]).alias("end_ms"))
    inputs = (results.join(reachability(latest).withColumnRenamed("dst", "node_id"), node)
              .join(slices, ["context_id", "src"]).drop("src").distinct().checkpoint())

    # No row older than the first start can count, so the scans skip what was loaded before it.
    first_start = results.agg(F.unix_micros(F.min("started"))).first()[0]

    def changed(name: str, table: DataFrame) -> DataFrame:
        late = table.where(F.col("last_update") > F.timestamp_micros(F.lit(first_start).cast("long"))).select("id", "entity_id", "timestamp", "last_update")
        own = inputs.where(F.col("table_name") == name)
        return late.join(own, (late["entity_id"] == own["input_id"]) & (late["last_update"] > own["started"]) &
                         time_range(own["start_ms"], own["end_ms"], "left")).select(*node, "table_name", "id", "last_update")

    rows = reduce(DataFrame.unionByName, [changed(name, table) for name, table in tables.items()])
    counts = (rows.groupBy(*node, "table_name", "id").agg(F.max("last_update").alias("last_update"))
              .groupBy(*node).agg(F.count(F.lit(1)).alias("n"), F.max("last_update").alias("last_change")))
    n = F.coalesce("n", F.lit(0))
    return results.join(counts, node, "left").select(*node, n.alias("n_changed"), "last_change", (n > 0).alias("stale"))


def unused_results(saved: DataFrame, flow_docs: DataFrame) -> DataFrame:
    """Stored results that no fetched document names: ``table_name, n_rows``.

    A valid document names the tables of its nodes' outputs.  A damaged one
    can't be read, so every stored name that occurs anywhere in its text
    counts.  Such names are found by equality: the text is cut into all its
    pieces as long as some stored name.
    """
    sizes = saved.where("table_name is not null").groupBy("table_name").agg(F.count(F.lit(1)).alias("n_rows"))
    parsed = parse_flows(flow_docs)
    maps = F.array(*[F.map_values(F.col("flow.body")[k]) for k in KINDS])
    named = (parsed.where("valid").select(F.explode(maps).alias("nodes")).select(F.explode("nodes").alias("node"))
             .select(F.explode("node.outputs").alias("out")).select(F.col("out.database.params.table").alias("table_name")))
    lengths = [r.n for r in sizes.select(F.length("table_name").alias("n")).distinct().collect()]
    damaged = parsed.where("not valid")
    for n in lengths:
        pieces = F.array_distinct(F.regexp_extract_all("doc", F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)))
        named = named.unionByName(damaged.select(F.explode(pieces).alias("table_name")))
    return sizes.join(named, "table_name", "left_anti")
