"""Jobs over the archive of flow documents, and jobs that run flow nodes against the metering tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterseries.functions.values import is_good, parse_value
from meterseries.operators import flows as FL
from meterseries.operators import copies, graph
from meterseries.plans import nodes
from meterseries.sources.store import materialize, sink_table, write_version
from meterseries.sources.tables import (read_day_values, read_flow_docs, read_rooms, read_saved_series,
                                        scan_readings)
from meterseries.workspace import new_location


# Reference SQL (DuckDB dialect) for the jobs below, used to check the DataFrame plans.
PARSED_DOCS_SQL = """
parsed AS (
  SELECT context_id, "lock", fetched_at, doc,
         coalesce(CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT'
                       AND json_type(doc, '$.context') = 'OBJECT' END, false) AS valid
  FROM flow_docs
)"""
_LATEST_SQL = "WITH " + PARSED_DOCS_SQL + """
, latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY context_id ORDER BY "lock" DESC) AS rn FROM parsed WHERE valid)
  WHERE rn = 1
), nodes AS (
  SELECT context_id, kind, node_id, json_extract(doc, '$.context.body.' || kind || '."' || node_id || '"') AS node, doc
  FROM (SELECT context_id, kind, doc,
               unnest(coalesce(json_keys(doc, '$.context.body.' || kind), [])) AS node_id
        FROM latest, (VALUES ('source'), ('operator'), ('sink')) AS k(kind))
), keys AS (SELECT DISTINCT context_id, node_id FROM nodes)"""

FETCHED_DOCUMENTS_SQL = "WITH " + PARSED_DOCS_SQL + """
SELECT context_id, "lock", fetched_at, valid,
       CASE WHEN valid THEN json_extract_string(doc, '$.context.header.flow_id') END AS flow_id,
       CASE WHEN valid THEN CAST(len(coalesce(json_keys(doc, '$.context.body.operator'), [])) AS INTEGER) END AS n_operators,
       CASE WHEN valid THEN CAST(len(coalesce(json_keys(doc, '$.context.body.source'), [])) AS INTEGER) END AS n_sources,
       CASE WHEN valid THEN CAST(len(coalesce(json_keys(doc, '$.context.body.sink'), [])) AS INTEGER) END AS n_sinks
FROM parsed"""

DOCUMENT_VERSIONS_SQL = "WITH " + PARSED_DOCS_SQL + """
SELECT context_id, count(*) AS n_fetches, count(DISTINCT "lock") AS n_versions,
       count(*) FILTER (WHERE NOT valid) AS n_malformed, max("lock") AS max_lock,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM parsed GROUP BY context_id"""

OUTPUTS_TABLE_SQL = _LATEST_SQL + """
, outs AS (
  SELECT context_id, node_id, i AS out_index, json_extract(node, '$.outputs[' || i || ']') AS o
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(node, '$.outputs'), 0) AS BIGINT))) AS i FROM nodes)
)
SELECT context_id, node_id, CAST(out_index AS INTEGER) AS out_index,
       json_extract_string(o, '$.database.type') AS db_type,
       json_extract_string(o, '$.database.params.dbname') AS dbname,
       json_extract_string(o, '$.database.params.table') AS table_name,
       json_extract_string(o, '$.database.params.where.entity_id') AS entity_id,
       TRY_CAST(json_extract_string(o, '$.database.params.where.start') AS BIGINT) AS start_ms,
       TRY_CAST(json_extract_string(o, '$.database.params.where.end') AS BIGINT) AS end_ms,
       json_extract_string(o, '$.chart.title') AS title,
       TRY_CAST(json_extract_string(o, '$.chart.fetch_strategy.total') AS BIGINT) AS total
FROM outs"""

EDGES_TABLE_SQL = _LATEST_SQL + """
, e AS (
  SELECT context_id, node_id AS to_id, i AS pre_index, json_extract_string(node, '$.pre[' || i || ']') AS from_id
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(node, '$.pre'), 0) AS BIGINT))) AS i FROM nodes)
)
SELECT e.context_id, e.to_id, CAST(e.pre_index AS INTEGER) AS pre_index, e.from_id, k.node_id IS NOT NULL AS known
FROM e LEFT JOIN keys k ON k.context_id = e.context_id AND k.node_id = e.from_id"""

DANGLING_LINKS_SQL = "SELECT DISTINCT context_id, to_id AS node_id, from_id AS pre_id FROM (" + EDGES_TABLE_SQL + \
    ") WHERE NOT known"

STORED_CREDENTIALS_SQL = "WITH " + PARSED_DOCS_SQL + """
, nodes AS (
  SELECT context_id, json_extract(doc, '$.context.body.' || kind || '."' || node_id || '"') AS node
  FROM (SELECT context_id, kind, doc, unnest(coalesce(json_keys(doc, '$.context.body.' || kind), [])) AS node_id
        FROM parsed, (VALUES ('source'), ('operator'), ('sink')) AS k(kind) WHERE valid)
), outs AS (
  SELECT context_id, json_extract(node, '$.outputs[' || i || '].database.params') AS p
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(node, '$.outputs'), 0) AS BIGINT))) AS i FROM nodes)
)
SELECT json_extract_string(p, '$.user') AS "user", json_extract_string(p, '$.ip') AS host,
       count(*) AS n_descriptors, count(DISTINCT context_id) AS n_contexts
FROM outs WHERE coalesce(length(json_extract_string(p, '$.passwd')), 0) > 0 GROUP BY ALL"""

ROOMS_IN_FLOWS_SQL = _LATEST_SQL + """
, src AS (SELECT context_id, node_id, json_extract_string(node, '$.entity.id') AS room_id FROM nodes WHERE kind = 'source')
SELECT s.room_id, count(DISTINCT s.context_id) AS n_flows, count(DISTINCT (s.context_id, s.node_id)) AS n_nodes,
       any_value(r.build_id) AS build_id, any_value(r.project_id) AS project_id
FROM src s LEFT JOIN rooms r ON r.room_id = s.room_id WHERE s.room_id IS NOT NULL GROUP BY s.room_id"""

TABLE_READERS_SQL = _LATEST_SQL + """
, pre AS (
  SELECT context_id, node_id, json_extract_string(node, '$.pre[' || i || ']') AS pre_id
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(node, '$.pre'), 0) AS BIGINT))) AS i FROM nodes)
), reads AS (
  SELECT p.context_id, p.node_id, json_extract_string(q.node, '$.outputs[' || j || '].database.params.table') AS t
  FROM pre p JOIN (SELECT *, unnest(range(CAST(coalesce(json_array_length(node, '$.outputs'), 0) AS BIGINT))) AS j
                   FROM nodes) q ON q.context_id = p.context_id AND q.node_id = p.pre_id
)
SELECT t AS table_name, count(DISTINCT context_id) AS n_flows, count(DISTINCT (context_id, node_id)) AS n_nodes
FROM reads WHERE t IS NOT NULL GROUP BY t"""


_WALL = "strptime(NULLIF({0}, ''), '%Y-%m-%d %H:%M:%S')"

NODES_TABLE_SQL = _LATEST_SQL + f"""
, views AS (
  SELECT context_id, json_extract_string(v, '$.id') AS vid, json_extract_string(v, '$.type') AS vtype
  FROM (SELECT context_id, unnest(json_extract(doc, '$.context.header.view[*]')) AS v FROM latest)
)
SELECT n.context_id, n.kind, n.node_id,
       coalesce(json_extract_string(n.node, '$.type'),
                (SELECT min(vtype) FROM views w WHERE w.context_id = n.context_id AND w.vid = n.node_id)) AS node_type,
       CAST(coalesce(json_array_length(n.node, '$.pre'), 0) AS INTEGER) AS n_pre,
       json_extract_string(n.node, '$.entity.id') AS entity_id,
       json_extract_string(n.node, '$.job.status') AS job_status,
       {_WALL.format("json_extract_string(n.node, '$.job.start_at')")} AS job_start,
       {_WALL.format("json_extract_string(n.node, '$.job.end_at')")} AS job_end
FROM nodes n"""

_INPUT_ROWS_SQL = _LATEST_SQL + """
, pre AS (
  SELECT context_id, node_id, i AS pre_index, json_extract_string(node, '$.pre[' || i || ']') AS pre_id
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(node, '$.pre'), 0) AS BIGINT))) AS i
        FROM nodes WHERE kind = 'operator')
), pred AS (
  SELECT context_id, node_id, j AS out_index, json_extract(node, '$.outputs[' || j || ']') AS o
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(node, '$.outputs'), 0) AS BIGINT))) AS j FROM nodes)
), inp AS (
  SELECT p.context_id, p.node_id, p.pre_index, p.pre_id, q.out_index, q.o
  FROM pre p LEFT JOIN pred q ON q.context_id = p.context_id AND q.node_id = p.pre_id
), numbered AS (
  SELECT *, CASE WHEN o IS NOT NULL THEN row_number() OVER (PARTITION BY context_id, node_id, o IS NOT NULL
                                                           ORDER BY pre_index, out_index) - 1 END AS operand
  FROM inp
)"""

INPUTS_TABLE_SQL = _INPUT_ROWS_SQL + """
SELECT context_id, node_id, CAST(pre_index AS INTEGER) AS pre_index, pre_id, CAST(out_index AS INTEGER) AS out_index,
       CAST(operand AS INTEGER) AS operand, json_extract_string(o, '$.database.params.table') AS table_name,
       json_extract_string(o, '$.database.params.where.entity_id') AS entity_id,
       TRY_CAST(json_extract_string(o, '$.database.params.where.start') AS BIGINT) AS start_ms,
       TRY_CAST(json_extract_string(o, '$.database.params.where.end') AS BIGINT) AS end_ms
FROM numbered"""

SPECS_TABLE_SQL = _INPUT_ROWS_SQL + """
SELECT context_id, node_id, CAST(operand AS INTEGER) AS operand,
       'jdbc:' || json_extract_string(o, '$.database.type') || '://' || json_extract_string(o, '$.database.params.ip')
         || ':' || json_extract_string(o, '$.database.params.port') || '/'
         || json_extract_string(o, '$.database.params.dbname') AS url,
       json_extract_string(o, '$.database.params.table') AS table_name,
       json_extract_string(o, '$.database.params.where.entity_id') AS entity_id,
       TRY_CAST(json_extract_string(o, '$.database.params.where.start') AS BIGINT) AS start_ms,
       TRY_CAST(json_extract_string(o, '$.database.params.where.end') AS BIGINT) AS end_ms
FROM numbered WHERE o IS NOT NULL"""

RUN_WALL_TIMES_SQL = _LATEST_SQL + f"""
, j AS (
  SELECT context_id, {_WALL.format("json_extract_string(node, '$.job.start_at')")} AS s,
         {_WALL.format("json_extract_string(node, '$.job.end_at')")} AS e
  FROM nodes
)
SELECT context_id, count(*) AS n_jobs, date_diff('second', min(s), max(e)) AS wall_s,
       sum(date_diff('second', s, e)) AS busy_s, date_diff('second', min(s), max(e)) - sum(date_diff('second', s, e)) AS idle_s
FROM j WHERE s IS NOT NULL AND e IS NOT NULL GROUP BY context_id"""

REUSED_NODE_IDS_SQL = _LATEST_SQL + """
SELECT node_id, count(DISTINCT context_id) AS n_flows,
       coalesce(list_sort(list(DISTINCT json_extract_string(node, '$.type'))
                          FILTER (WHERE json_extract_string(node, '$.type') IS NOT NULL)), []) AS node_types
FROM nodes GROUP BY node_id HAVING count(DISTINCT context_id) > 1"""

_STORED_OUTPUTS_SQL = _LATEST_SQL + """
, outs AS (
  SELECT context_id, node_id, j AS out_index, json_extract(node, '$.outputs[' || j || ']') AS o
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(node, '$.outputs'), 0) AS BIGINT))) AS j FROM nodes)
), stored AS (
  SELECT context_id, node_id, CAST(out_index AS INTEGER) AS out_index,
         json_extract_string(o, '$.database.params.table') AS table_name,
         TRY_CAST(json_extract_string(o, '$.chart.fetch_strategy.total') AS BIGINT) AS doc_total
  FROM outs WHERE json_extract(o, '$.database.params.where') IS NULL
), st AS (
  SELECT table_name, count(*) AS n_rows, max(pos) AS max_pos,
         count(*) FILTER (WHERE value IS NULL OR NOT regexp_full_match(trim(value),
                          '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS n_bad
  FROM saved_series GROUP BY table_name
)"""

STORED_OPERANDS_SQL = _STORED_OUTPUTS_SQL + """
SELECT s.context_id, s.node_id, s.out_index, s.table_name, coalesce(t.n_rows, 0) AS n_rows, t.max_pos,
       coalesce(t.n_bad, 0) AS n_bad
FROM stored s LEFT JOIN st t USING (table_name) WHERE s.table_name IS NOT NULL"""

TOTAL_CHECKS_SQL = _STORED_OUTPUTS_SQL + """
SELECT s.context_id, s.node_id, s.out_index, s.table_name, s.doc_total, coalesce(t.n_rows, 0) AS n_rows,
       coalesce(t.n_rows, 0) - s.doc_total AS diff, t.n_rows IS NULL AS missing
FROM stored s LEFT JOIN st t USING (table_name) WHERE s.table_name IS NOT NULL AND s.doc_total IS NOT NULL"""

INGEST_DOCUMENTS_SQL = _LATEST_SQL + """
SELECT l.context_id, l."lock", l.fetched_at, json_extract_string(l.doc, '$.context.header.flow_id') AS flow_id,
       (SELECT count(*) FROM keys k WHERE k.context_id = l.context_id) AS n_nodes
FROM latest l"""

PLANT_BUILDING_ROOMS_SQL = """
SELECT room_id AS entity_id, room_name AS name FROM rooms
WHERE (project_id, build_id) = (SELECT (project_id, build_id) FROM rooms WHERE room_id = '0001')"""

FIRST_BY_DAY_NODE_SQL = _LATEST_SQL + """
, chosen AS (
  SELECT context_id, node_id, node FROM nodes
  WHERE kind = 'operator' AND json_extract_string(node, '$.type') = 'filter/by_day'
  ORDER BY context_id, node_id LIMIT 1
), outs AS (
  SELECT i AS out_index, json_extract(node, '$.outputs[' || i || ']') AS o
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(node, '$.outputs'), 0) AS BIGINT))) AS i FROM chosen)
)
SELECT CAST(o.out_index AS INTEGER) AS out_index, json_extract_string(o.o, '$.chart.title') AS title,
       d.id, d.entity_id, d.value, d."timestamp"
FROM outs o JOIN day_values d
  ON d.entity_id = json_extract_string(o.o, '$.database.params.where.entity_id')
 AND d."timestamp" > TRY_CAST(json_extract_string(o.o, '$.database.params.where.start') AS BIGINT)
 AND d."timestamp" < TRY_CAST(json_extract_string(o.o, '$.database.params.where.end') AS BIGINT)
WHERE json_extract(o.o, '$.database.params.where') IS NOT NULL
ORDER BY out_index, d."timestamp", d.id"""

TITLES_SQL = _INPUT_ROWS_SQL + """
, ops AS (
  SELECT context_id, node_id, CASE json_extract_string(node, '$.type') WHEN 'operator/add' THEN ' + ' ELSE ' - ' END AS sym
  FROM nodes WHERE kind = 'operator' AND json_extract_string(node, '$.type') IN ('operator/add', 'operator/minus')
), named AS (
  SELECT n.context_id, n.node_id, n.operand,
         CASE WHEN json_extract(n.o, '$.database.params.where') IS NOT NULL
              THEN coalesce(r.room_name, json_extract_string(n.o, '$.database.params.where.entity_id'))
              ELSE coalesce(json_extract_string(n.o, '$.chart.title'), '?') END AS name
  FROM numbered n LEFT JOIN rooms r ON r.room_id = json_extract_string(n.o, '$.database.params.where.entity_id')
  WHERE n.o IS NOT NULL
)
SELECT o.context_id, o.node_id,
       coalesce(CASE WHEN o.sym = ' + '
                     THEN (SELECT string_agg(name, ' + ' ORDER BY operand) FROM named m
                           WHERE m.context_id = o.context_id AND m.node_id = o.node_id)
                     ELSE (SELECT string_agg(name, ' - ' ORDER BY operand) FROM named m
                           WHERE m.context_id = o.context_id AND m.node_id = o.node_id) END, '') AS title
FROM ops o"""

OUTPUTS_AFTER_UPDATE_SQL = _LATEST_SQL + """
SELECT context_id, kind, node_id,
       CASE WHEN is_op THEN 1 ELSE CAST(coalesce(json_array_length(node, '$.outputs'), 0) AS INTEGER) END AS n_outputs,
       CASE WHEN is_op THEN 'r_' || node_id ELSE json_extract_string(node, '$.outputs[0].database.params.table') END
         AS first_table,
       CASE WHEN is_op THEN CAST(coalesce(json_array_length(node, '$.pre'), 0) AS BIGINT)
            ELSE TRY_CAST(json_extract_string(node, '$.outputs[0].chart.fetch_strategy.total') AS BIGINT) END
         AS first_total
FROM (SELECT *, kind = 'operator' AND coalesce(json_extract_string(node, '$.type') IN ('operator/add', 'operator/minus'),
                                               false) AS is_op FROM nodes)"""

SAVED_DOCUMENTS_SQL = _LATEST_SQL + """
SELECT l.context_id, json_extract_string(l.doc, '$.context.header.flow_id') AS flow_id, l."lock",
       CAST((SELECT count(*) FROM nodes n WHERE n.context_id = l.context_id) AS INTEGER) AS n_nodes,
       false AS has_secret
FROM latest l"""


NODE_VALUES_SQL = _INPUT_ROWS_SQL + """
, ops AS (
  SELECT context_id, node_id, CASE json_extract_string(node, '$.type') WHEN 'operator/minus' THEN 'minus' ELSE 'add' END AS op
  FROM nodes WHERE kind = 'operator' AND json_extract_string(node, '$.type') IN ('operator/add', 'operator/minus')
), specs AS (
  SELECT n.context_id, n.node_id, n.operand, json_extract_string(n.o, '$.database.params.table') AS table_name,
         json_extract(n.o, '$.database.params.where') IS NOT NULL AS has_where,
         json_extract_string(n.o, '$.database.params.where.entity_id') AS entity_id,
         TRY_CAST(json_extract_string(n.o, '$.database.params.where.start') AS BIGINT) AS start_ms,
         TRY_CAST(json_extract_string(n.o, '$.database.params.where.end') AS BIGINT) AS end_ms
  FROM numbered n JOIN ops USING (context_id, node_id) WHERE n.o IS NOT NULL
), n_ops AS (SELECT context_id, node_id, count(*) AS n FROM specs GROUP BY ALL
), src AS (
  SELECT 'readings' AS t, id, entity_id, value, "timestamp" FROM readings
  UNION ALL SELECT 'day_values', id, entity_id, value, "timestamp" FROM day_values
), vals AS (
  SELECT s.context_id, s.node_id, s.operand, r.value,
         row_number() OVER (PARTITION BY s.context_id, s.node_id, s.operand
                            ORDER BY r."timestamp", r.id, r.value NULLS FIRST) AS pos
  FROM specs s JOIN src r ON r.t = s.table_name AND r.entity_id = s.entity_id
   AND r."timestamp" >= s.start_ms AND r."timestamp" < s.end_ms
  WHERE s.has_where
  UNION ALL
  SELECT s.context_id, s.node_id, s.operand, v.value, v.pos
  FROM specs s JOIN saved_series v ON v.table_name = s.table_name WHERE NOT s.has_where
), parsed_vals AS (
  SELECT context_id, node_id, operand, pos,
         CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN CAST(trim(value) AS DOUBLE) END AS v
  FROM vals
), folded AS (
  SELECT p.context_id, p.node_id, p.pos, o.op,
         CASE WHEN count(p.v) = count(*) THEN list_reduce(list(p.v ORDER BY p.operand), lambda a, b: a + b) END AS plus,
         CASE WHEN count(p.v) = count(*) THEN list_reduce(list(p.v ORDER BY p.operand), lambda a, b: a - b) END AS less
  FROM parsed_vals p JOIN ops o USING (context_id, node_id) JOIN n_ops c USING (context_id, node_id)
  GROUP BY p.context_id, p.node_id, p.pos, o.op, c.n HAVING count(*) = c.n
)"""

ALL_NODE_RESULTS_SQL = NODE_VALUES_SQL + """
SELECT context_id, node_id, pos, CASE op WHEN 'minus' THEN less ELSE plus END AS value FROM folded"""


def _first_node_result_sql(node_type: str, column: str) -> str:
    return NODE_VALUES_SQL + f"""
, chosen AS (
  SELECT context_id, node_id FROM nodes
  WHERE kind = 'operator' AND json_extract_string(node, '$.type') = '{node_type}'
  ORDER BY context_id, node_id LIMIT 1
)
SELECT f.pos, f.{column} AS value FROM folded f JOIN chosen USING (context_id, node_id)"""


FIRST_ADD_NODE_SQL = _first_node_result_sql("operator/add", "plus")
FIRST_MINUS_NODE_SQL = _first_node_result_sql("operator/minus", "less")


REACH_SQL = "WITH RECURSIVE " + _LATEST_SQL[len("WITH "):] + """
, links AS (
  SELECT DISTINCT p.context_id, p.src, p.dst FROM (
    SELECT context_id, node_id AS dst, json_extract_string(node, '$.pre[' || i || ']') AS src
    FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(node, '$.pre'), 0) AS BIGINT))) AS i FROM nodes)
  ) p JOIN keys k ON k.context_id = p.context_id AND k.node_id = p.src
), reach(context_id, src, dst) AS (
  SELECT context_id, src, dst FROM links
  UNION
  SELECT r.context_id, r.src, l.dst FROM reach r JOIN links l ON l.context_id = r.context_id AND l.src = r.dst
)"""

CYCLES_SQL = REACH_SQL + """
SELECT DISTINCT context_id, src AS node_id FROM reach WHERE src = dst"""

LINEAGE_SQL = REACH_SQL + """
, info AS (
  SELECT context_id, node_id, CASE WHEN kind = 'source' THEN json_extract_string(node, '$.entity.id') END AS entity,
         node
  FROM nodes
), wheres AS (
  SELECT context_id, node_id, json_extract_string(node, '$.outputs[' || j || '].database.params.where.entity_id') AS room
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(node, '$.outputs'), 0) AS BIGINT))) AS j FROM info)
)
SELECT DISTINCT context_id, node_id, room_id FROM (
  SELECT context_id, node_id, entity AS room_id FROM info
  UNION ALL
  SELECT r.context_id, r.dst, i.entity FROM reach r JOIN info i ON i.context_id = r.context_id AND i.node_id = r.src
  WHERE r.src <> r.dst
  UNION ALL
  SELECT r.context_id, r.dst, w.room FROM reach r JOIN wheres w ON w.context_id = r.context_id AND w.node_id = r.src
  WHERE r.src <> r.dst
) WHERE room_id IS NOT NULL"""


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return FL.latest_flows(read_flow_docs(spark, root))


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {"readings": scan_readings(spark, root), "day_values": read_day_values(spark, root)}


# --- documents as tables -------------------------------------------------------------


def fetched_documents(spark: SparkSession, root: str) -> DataFrame:
    return FL.read_flows(read_flow_docs(spark, root))


def document_versions(spark: SparkSession, root: str) -> DataFrame:
    return FL.version_history(read_flow_docs(spark, root))


def nodes_table(spark: SparkSession, root: str) -> DataFrame:
    return FL.flow_nodes(_latest(spark, root))


def outputs_table(spark: SparkSession, root: str) -> DataFrame:
    return FL.flow_outputs(_latest(spark, root))


def inputs_table(spark: SparkSession, root: str) -> DataFrame:
    return FL.flow_inputs(_latest(spark, root))


def specs_table(spark: SparkSession, root: str) -> DataFrame:
    return FL.descriptor_specs(_latest(spark, root))


def edges_table(spark: SparkSession, root: str) -> DataFrame:
    return FL.flow_edges(_latest(spark, root))


def dangling_links(spark: SparkSession, root: str) -> DataFrame:
    return FL.dangling_predecessors(_latest(spark, root))


def view_differences(spark: SparkSession, root: str) -> DataFrame:
    return FL.view_mismatch(_latest(spark, root))


def reused_node_ids(spark: SparkSession, root: str) -> DataFrame:
    return FL.shared_node_ids(_latest(spark, root))


def stored_credentials(spark: SparkSession, root: str) -> DataFrame:
    return FL.credential_exposure(read_flow_docs(spark, root))


def run_wall_times(spark: SparkSession, root: str) -> DataFrame:
    return FL.wall_time(_latest(spark, root))


def rooms_in_flows(spark: SparkSession, root: str) -> DataFrame:
    return FL.room_consumers(_latest(spark, root), read_rooms(spark, root))


def table_readers(spark: SparkSession, root: str) -> DataFrame:
    return FL.table_consumers(_latest(spark, root))


def titles(spark: SparkSession, root: str) -> DataFrame:
    return FL.series_titles(_latest(spark, root), read_rooms(spark, root))


def _stored_stats(saved: DataFrame) -> DataFrame:
    return saved.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("pos").alias("max_pos"),
        F.count(F.when(~is_good("value"), 1)).alias("n_bad"))


def stored_operands(spark: SparkSession, root: str) -> DataFrame:
    """Descriptors naming stored results, resolved to the stored series' size and bad values."""
    outs = FL.stored_outputs(_latest(spark, root)).where(F.col("table_name").isNotNull())
    st = _stored_stats(read_saved_series(spark, root))
    return (outs.join(st, "table_name", "left")
            .select("context_id", "node_id", "out_index", "table_name",
                    F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "max_pos",
                    F.coalesce("n_bad", F.lit(0)).alias("n_bad")))


def total_checks(spark: SparkSession, root: str) -> DataFrame:
    """Recorded totals of stored-result descriptors against the stored tables' row counts."""
    outs = FL.stored_outputs(_latest(spark, root)).where(F.col("doc_total").isNotNull() &
                                                         F.col("table_name").isNotNull())
    st = _stored_stats(read_saved_series(spark, root)).select("table_name", F.col("n_rows").alias("_n"))
    n = F.coalesce("_n", F.lit(0))
    return (outs.join(st, "table_name", "left")
            .select("context_id", "node_id", "out_index", "table_name", "doc_total", n.alias("n_rows"),
                    (n - F.col("doc_total")).alias("diff"), F.col("_n").isNull().alias("missing")))


def outputs_after_update(spark: SparkSession, root: str) -> DataFrame:
    """Every node's outputs after each add/minus node gets one result descriptor ``r_<node_id>``."""
    latest = _latest(spark, root)
    return FL.output_summary(FL.set_outputs(latest, FL.add_minus_updates(latest)))


def saved_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each context's latest document without credentials to a new folder; read it back.

    Returns ``context_id, flow_id, lock, n_nodes, has_secret`` from the written text.
    """
    out = out or new_location(spark, "flows")
    FL.write_flows(_latest(spark, root), out)
    written = spark.read.schema("context_id string, lock long, doc string").json(out)
    flow = F.from_json("doc", FL.FLOW_DDL)["context"]
    return written.select("context_id", flow["header"]["flow_id"].alias("flow_id"), "lock", FL.node_count(flow).alias("n_nodes"),
                          F.col("doc").rlike(r'"(passwd|user)"\s*:').alias("has_secret"))


def ingest_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine malformed documents and store the latest valid version of each context.

    Writes ``<out>/quarantine`` (raw text of malformed fetches) and
    ``<out>/latest``; returns the latest table read back:
    ``context_id, lock, fetched_at, flow_id, n_nodes``.
    """
    out = out or new_location(spark, "flows_ingest")
    parsed = FL.parse_flows(read_flow_docs(spark, root))
    parsed.where(~F.col("valid")).select("context_id", "lock", "fetched_at", "doc") \
        .write.mode("errorifexists").parquet(f"{out}/quarantine")
    latest = FL.latest_valid(parsed).select(
        "context_id", "lock", "fetched_at", F.col("flow.header.flow_id").alias("flow_id"),
        F.size(FL.all_node_ids(F.col("flow"))).cast("long").alias("n_nodes"))
    latest.write.mode("errorifexists").parquet(f"{out}/latest")
    return spark.read.parquet(f"{out}/latest")


# --- graph questions -------------------------------------------------------------------


def lineage(spark: SparkSession, root: str) -> DataFrame:
    return graph.lineage_rooms(_latest(spark, root))


def depths(spark: SparkSession, root: str) -> DataFrame:
    return graph.node_depth(_latest(spark, root))


def run_orders(spark: SparkSession, root: str) -> DataFrame:
    """A predecessors-first run order of every flow's latest version."""
    return graph.run_order(_latest(spark, root))


def cycles(spark: SparkSession, root: str) -> DataFrame:
    return graph.flow_cycles(_latest(spark, root))


def components(spark: SparkSession, root: str) -> DataFrame:
    return graph.flow_components(_latest(spark, root))


# --- running nodes ---------------------------------------------------------------------


def first_node(latest: DataFrame, kind: str, node_type: str | None = None) -> tuple[str, str] | None:
    """The (context_id, node_id) that sorts first among nodes of ``kind`` (and ``node_type``)."""
    n = FL.flow_nodes_raw(latest).where(F.col("kind") == kind)
    if node_type is not None:
        n = n.where(F.col("node.type") == node_type)
    row = n.select("context_id", "node_id").orderBy("context_id", "node_id").first()
    return (row["context_id"], row["node_id"]) if row else None


def _run_first(spark: SparkSession, root: str, node_type: str, op: str) -> DataFrame:
    docs = read_flow_docs(spark, root)
    chosen = first_node(FL.latest_flows(docs), "operator", node_type)
    if chosen is None:
        return spark.createDataFrame([], "pos long, value double")
    return nodes.run_one_node(docs, chosen[0], chosen[1], _tables(spark, root),
                              read_saved_series(spark, root), op)


def first_add_node(spark: SparkSession, root: str) -> DataFrame:
    """Result of the first add node (smallest context id, then node id) of the latest documents."""
    return _run_first(spark, root, "operator/add", "add")


def first_minus_node(spark: SparkSession, root: str) -> DataFrame:
    """Result of the first minus node of the latest documents."""
    return _run_first(spark, root, "operator/minus", "minus")


def first_by_day_node(spark: SparkSession, root: str) -> DataFrame:
    """Output rows of the first by_day node of the latest documents."""
    docs = read_flow_docs(spark, root)
    chosen = first_node(FL.latest_flows(docs), "operator", "filter/by_day")
    if chosen is None:
        return spark.createDataFrame(
            [], "out_index int, title string, id long, entity_id string, value string, timestamp long")
    return nodes.by_day_rows(docs, chosen[0], chosen[1], read_day_values(spark, root))


def plant_building_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Rooms of the building that holds room 0001, as a source/room selection would resolve them."""
    rooms = read_rooms(spark, root)
    row = rooms.where(F.col("room_id") == "0001").select("project_id", "build_id").first()
    if row is None:
        return nodes.room_selection(rooms, room_id="0001")
    return nodes.room_selection(rooms, project_id=row["project_id"], build_id=row["build_id"])


def _new_table(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex}"


def first_sink(spark: SparkSession, root: str, target: str | None = None, documents: str | None = None) -> DataFrame:
    """Publish the stored result behind the first sink whose source table exists; return what was written.

    ``target`` is a catalog table, by default a new one.  The sink's document,
    with the predecessor's descriptor republished as the sink's output, is
    written as a new version below ``documents``.
    """
    docs = read_flow_docs(spark, root)
    saved = read_saved_series(spark, root)
    latest = FL.latest_flows(docs)
    sinks = FL.flow_inputs_raw(latest, ("sink",)).where((F.col("pre_index") == 0) & (F.col("out_index") == 0))
    have = sinks.join(saved.select(F.col("table_name").alias("_t")).distinct(),
                      F.col("out.database.params.table") == F.col("_t"), "left_semi")
    row = (have.select("context_id", "node_id", F.col("out.database.params.table").alias("table_name"))
           .orderBy("context_id", "node_id").first())
    if row is None:
        return spark.createDataFrame([], "pos long, value double")
    written = nodes.publish(saved, row["table_name"], target or _new_table("sink"))
    flow = FL.latest_flows(docs.where(F.col("context_id") == F.lit(row["context_id"])))
    edited = FL.edited_document(F.col("doc"), F.lit(None).cast(FL.UPDATES_DDL), sink=row["node_id"])
    write_version(flow.select(edited.alias("value")), documents or new_location(spark, "sink-documents"), fmt="text")
    return written


def all_node_results(spark: SparkSession, root: str) -> DataFrame:
    """Positional results of every add and minus node of every flow: ``context_id, node_id, pos, value``."""
    return nodes.run_arithmetic_nodes(_latest(spark, root), _tables(spark, root), read_saved_series(spark, root))


def store_node_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store every node result as its own table and write updated documents that name them."""
    out = out or new_location(spark, "write_back")
    return nodes.write_back(read_flow_docs(spark, root), _tables(spark, root), read_saved_series(spark, root),
                            f"{out}/store", f"{out}/documents", uuid.uuid4().hex)


def _largest_stored_table(saved: DataFrame) -> str | None:
    row = (saved.groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("table_name").asc()).first())
    return row["table_name"] if row else None


def stored_copy(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the largest saved series as a new table; return its descriptor."""
    saved = read_saved_series(spark, root)
    name = _largest_stored_table(saved)
    series = saved.where(F.col("table_name") == F.lit(name)).select("pos", "value")
    existing = saved.select("table_name").distinct()
    desc = materialize(series, out or new_location(spark, "result_store"))
    clash = desc.join(existing, "table_name", "left_semi")
    if not clash.isEmpty():
        raise RuntimeError("new result table name already exists")
    return desc


def published_table(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the largest saved series as ``pos, value`` (double) to a new catalog table and read it back."""
    saved = read_saved_series(spark, root)
    name = _largest_stored_table(saved)
    rows = saved.where(F.col("table_name") == F.lit(name)).select(
        F.col("pos").cast("long"), parse_value("value").alias("value"))
    return sink_table(rows, table or _new_table("result"))



def copied_flows(spark: SparkSession, root: str) -> DataFrame:
    """Groups of flows that are equal but for their node ids: ``context_id, copy_group, n_flows``."""
    return copies.flow_copies(_latest(spark, root))
