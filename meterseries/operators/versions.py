"""What changed between the saved versions of each flow document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterseries.operators.flows import as_long, flow_nodes_raw, parse_flows


def _compared(node: Column) -> Column:
    """The parts of a node whose change counts; absent lists equal empty ones, quoted numbers equal numbers."""
    def output(o: Column) -> Column:
        params = o["database"]["params"]
        where = params["where"]
        return F.struct(params["table"].alias("table"), where["entity_id"].alias("entity_id"),
                        as_long(where["start"]).alias("start"), as_long(where["end"]).alias("end"))

    return F.struct(
        F.struct(node["type"].alias("type"), node["entity"]["id"].alias("entity_id"),
                 F.when(F.size(node["pre"]) > 0, node["pre"]).alias("pre")).alias("wiring"),
        F.when(F.size(node["outputs"]) > 0, F.transform(node["outputs"], output)).alias("outputs"),
        node["job"]["status"].alias("status"))


def flow_changes(flow_docs: DataFrame) -> DataFrame:
    """Nodes that each saved version added, removed, rewired or ran, against the version before it.

    ``context_id, lock, kind, node_id, change, wiring_changed,
    outputs_changed, old_status, new_status``.  Every node is compared in one
    aggregation: it counts as new under its own version and as old under the
    next one.
    """
    order = Window.partitionBy("context_id").orderBy("lock")
    versions = (parse_flows(flow_docs).where("valid").dropDuplicates(["context_id", "lock"])
                .select("context_id", "flow", "lock", F.lag("lock").over(order).alias("previous"),
                        F.lead("lock").over(order).alias("next")))
    nodes = flow_nodes_raw(versions, keep=("lock", "previous", "next")).select(
        "context_id", "lock", "previous", "next", "kind", "node_id", _compared(F.col("node")).alias("node")).select(
        "context_id", "kind", "node_id", "node",
        F.explode(F.array(F.struct(F.when(F.col("previous").isNotNull(), F.col("lock")).alias("lock"), F.lit(True).alias("new")),
                          F.struct(F.col("next").alias("lock"), F.lit(False).alias("new")))).alias("at"))
    pairs = (nodes.where("at.lock is not null").groupBy("context_id", F.col("at.lock").alias("lock"), "kind", "node_id")
             .agg(F.max(F.when(~F.col("at.new"), F.col("node"))).alias("old"),
                  F.max(F.when(F.col("at.new"), F.col("node"))).alias("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")

    def differs(part: str) -> Column:
        return F.when(F.col("old").isNotNull() & F.col("new").isNotNull(),
                      ~F.col(f"old.{part}").eqNullSafe(F.col(f"new.{part}")))

    return pairs.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "context_id", "lock", "kind", "node_id", change.alias("change"), differs("wiring").alias("wiring_changed"),
        differs("outputs").alias("outputs_changed"), F.col("old.status").alias("old_status"),
        F.col("new.status").alias("new_status"))
