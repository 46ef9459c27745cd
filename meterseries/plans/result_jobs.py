"""Jobs that compute flows anew, and jobs that check what is stored for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterseries.operators import results, versions
from meterseries.operators.flows import latest_flows
from meterseries.plans import nodes
from meterseries.plans.flow_jobs import NODE_VALUES_SQL, PARSED_DOCS_SQL, REACH_SQL
from meterseries.sources.tables import read_day_values, read_flow_docs, read_saved_series, scan_readings
from meterseries.workspace import new_location

# Reference SQL (DuckDB dialect) for the jobs below, used to check the DataFrame plans.
MISPAIRED_SQL = NODE_VALUES_SQL + """
, sliced AS (SELECT context_id, node_id, count(*) AS n FROM specs WHERE has_where GROUP BY ALL HAVING count(*) > 1)
, timed AS (
  SELECT s.context_id, s.node_id, r."timestamp" AS t,
         row_number() OVER (PARTITION BY s.context_id, s.node_id, s.operand ORDER BY r."timestamp") AS pos
  FROM specs s JOIN src r ON r.t = s.table_name AND r.entity_id = s.entity_id
   AND r."timestamp" >= s.start_ms AND r."timestamp" < s.end_ms
  WHERE s.has_where
), common AS (
  SELECT context_id, node_id, pos, count(DISTINCT t) > 1 AS bad FROM timed JOIN sliced USING (context_id, node_id)
  GROUP BY context_id, node_id, pos, n HAVING count(*) = n
)
SELECT context_id, node_id, count(pos) AS n_pos, count(*) FILTER (WHERE bad) AS n_mispaired,
       min(pos) FILTER (WHERE bad) AS first_mispaired
FROM sliced LEFT JOIN common USING (context_id, node_id) GROUP BY ALL"""

OUTDATED_SQL = REACH_SQL + """
, outs AS (
  SELECT context_id, kind, node_id, node, json_extract(node, '$.outputs[' || j || '].database.params') AS p
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(node, '$.outputs'), 0) AS BIGINT))) AS j FROM nodes)
), stored AS (
  SELECT DISTINCT context_id, node_id,
         timezone('UTC', strptime(json_extract_string(node, '$.job.start_at'), '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR) AS started
  FROM outs WHERE kind = 'operator' AND json_extract_string(node, '$.type') IN ('operator/add', 'operator/minus')
    AND json_extract(p, '$.where') IS NULL AND json_extract_string(node, '$.job.start_at') <> ''
), src AS (
  SELECT 'readings' AS t, id, entity_id, "timestamp", last_update FROM readings
  UNION ALL SELECT 'day_values', id, entity_id, "timestamp", last_update FROM day_values
), late AS (
  SELECT s.context_id, s.node_id, r.t, r.id, max(r.last_update) AS last_update
  FROM stored s JOIN reach a ON a.context_id = s.context_id AND a.dst = s.node_id
  JOIN outs o ON o.context_id = a.context_id AND o.node_id = a.src
  JOIN src r ON r.t = json_extract_string(o.p, '$.table') AND r.entity_id = json_extract_string(o.p, '$.where.entity_id')
   AND r."timestamp" >= TRY_CAST(json_extract_string(o.p, '$.where.start') AS BIGINT)
   AND r."timestamp" < TRY_CAST(json_extract_string(o.p, '$.where.end') AS BIGINT)
  WHERE timezone('UTC', timezone('UTC', r.last_update)) > s.started
  GROUP BY ALL
)
SELECT context_id, node_id, count(l.id) AS n_changed, max(l.last_update) AS last_change, count(l.id) > 0 AS stale
FROM stored LEFT JOIN late l USING (context_id, node_id) GROUP BY ALL"""

UNNAMED_SQL = "WITH " + PARSED_DOCS_SQL + """
, named AS (
  SELECT unnest(json_extract_string(doc, '$.context.body.*.*.outputs[*].database.params.table')) AS table_name
  FROM parsed WHERE valid
), sizes AS (SELECT table_name, count(*) AS n_rows FROM saved_series GROUP BY table_name)
SELECT table_name, n_rows FROM sizes s
WHERE NOT EXISTS (SELECT 1 FROM named n WHERE n.table_name = s.table_name)
  AND NOT EXISTS (SELECT 1 FROM parsed p WHERE NOT valid AND contains(p.doc, s.table_name))"""

CHANGE_LOG_SQL = "WITH " + PARSED_DOCS_SQL + """
, versions AS (
  SELECT context_id, "lock", doc, lag("lock") OVER (PARTITION BY context_id ORDER BY "lock") AS prev
  FROM (SELECT context_id, "lock", any_value(doc) AS doc FROM parsed WHERE valid GROUP BY ALL)
), nodes AS (
  SELECT context_id, "lock", prev, kind, node_id,
         json_extract(doc, '$.context.body.' || kind || '."' || node_id || '"') AS node
  FROM (SELECT *, unnest(coalesce(json_keys(doc, '$.context.body.' || kind), [])) AS node_id
        FROM versions, (VALUES ('source'), ('operator'), ('sink')) AS k(kind))
), facts AS (
  SELECT context_id, "lock", prev, kind, node_id,
         [json_extract_string(node, '$.type'), json_extract_string(node, '$.entity.id')]
           || coalesce(json_extract_string(node, '$.pre[*]'), []) AS wiring,
         list_transform(coalesce(json_extract(node, '$.outputs[*].database.params'), []), lambda p: [
           json_extract_string(p, '$.table'), json_extract_string(p, '$.where.entity_id'),
           json_extract_string(p, '$.where.start'), json_extract_string(p, '$.where.end')]) AS outputs,
         json_extract_string(node, '$.job.status') AS status
  FROM nodes
), new AS (SELECT * FROM facts WHERE prev IS NOT NULL
), old AS (
  SELECT v."lock" AS at, f.* FROM facts f JOIN versions v ON v.context_id = f.context_id AND v.prev = f."lock"
)
SELECT coalesce(n.context_id, o.context_id) AS context_id, coalesce(n."lock", o.at) AS "lock",
       coalesce(n.kind, o.kind) AS kind, coalesce(n.node_id, o.node_id) AS node_id,
       CASE WHEN o.node_id IS NULL THEN 'added' WHEN n.node_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN o.node_id IS NOT NULL AND n.node_id IS NOT NULL THEN n.wiring IS DISTINCT FROM o.wiring END AS wiring_changed,
       CASE WHEN o.node_id IS NOT NULL AND n.node_id IS NOT NULL THEN n.outputs IS DISTINCT FROM o.outputs END AS outputs_changed,
       o.status AS old_status, n.status AS new_status
FROM new n FULL JOIN old o ON n.context_id = o.context_id AND n."lock" = o.at AND n.kind = o.kind AND n.node_id = o.node_id
WHERE o.node_id IS NULL OR n.node_id IS NULL OR n.wiring IS DISTINCT FROM o.wiring OR n.outputs IS DISTINCT FROM o.outputs
   OR n.status IS DISTINCT FROM o.status"""


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return latest_flows(read_flow_docs(spark, root))


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {"readings": scan_readings(spark, root), "day_values": read_day_values(spark, root)}


def results_from_sources(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run every flow from the meter tables and store each sink's series as a table of its own.

    Returns ``context_id, node_id, pos, value`` of every add, minus and sink node.
    """
    out = out or new_location(spark, "flow_runs")
    series = nodes.run_flows(_latest(spark, root), _tables(spark, root), f"{out}/nodes")
    nodes.publish_sinks(series, f"{out}/sinks")
    return series.select("context_id", "node_id", "pos", "value")


def shared_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run all flows, computing a result that several nodes have in common only once; says which nodes share which."""
    shared = nodes.run_shared(_latest(spark, root), _tables(spark, root), out or new_location(spark, "shared_results"))
    return shared.drop("result")


def refreshed_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The result store with outdated results computed anew, written to a new place."""
    return nodes.refresh_store(_latest(spark, root), _tables(spark, root), read_saved_series(spark, root),
                               out or new_location(spark, "refreshed_store"))


def mispaired(spark: SparkSession, root: str) -> DataFrame:
    """Add and minus nodes with the positions at which they combine values of different times."""
    return nodes.mispaired_positions(_latest(spark, root), _tables(spark, root))


def outdated_results(spark: SparkSession, root: str) -> DataFrame:
    """Stored results whose input rows came or were corrected after the node started."""
    return results.stale_results(_latest(spark, root), _tables(spark, root))


def unnamed_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored results that no document names; all others are written to a new store at ``out``."""
    saved = read_saved_series(spark, root)
    out = out or new_location(spark, "cleaned_store")
    results.unused_results(saved, read_flow_docs(spark, root)).write.parquet(f"{out}/unused")
    unused = spark.read.schema("table_name string, n_rows long").parquet(f"{out}/unused")
    saved.join(unused, "table_name", "left_anti").write.parquet(f"{out}/store")
    return unused


def change_log(spark: SparkSession, root: str) -> DataFrame:
    """What each saved version of a flow added, removed, rewired or ran."""
    return versions.flow_changes(read_flow_docs(spark, root))
