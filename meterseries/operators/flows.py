"""Workflow documents as tables.

A flow document is one JSON text per fetched version: ``context.body`` holds
three maps (``source``, ``operator``, ``sink``) of nodes keyed by node id, and
``context.header.view`` the drawn canvas.  Documents are parsed once with an
explicit schema (never inferred: inference would turn every node id into a
struct field); malformed text stays in a corrupt-record column.

A document is one row, so everything that looks inside one flow (predecessor
lookup, node listing, view comparison) is a per-row expression: map lookups,
``transform``, ``filter`` and ``explode``.  Those run in whole partitions
without any shuffle, however many documents there are.  Only questions that
span documents (shared ids, per-table consumers) group or join.

Credentials (``user``, ``passwd``) are not part of the schema, so they never
enter a DataFrame.  Only :func:`credential_exposure` reads them, and it keeps
a flag instead of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterseries.functions.clock import parse_wall

KINDS = ("source", "operator", "sink")

# Numbers inside documents are read as text and cast, because some writers quote them.
WHERE_DDL = "struct<entity_id:string, start:string, end:string>"
DATABASE_DDL = (f"struct<type:string, params:struct<ip:string, port:string, dbname:string, "
                f"table:string, where:{WHERE_DDL}>>")
CHART_DDL = ("struct<title:string, tag_id:string, fetch_strategy:struct<type:string, total:string, "
             "range_from:string, range_to:string>>")
OUTPUT_DDL = f"struct<chart:{CHART_DDL}, database:{DATABASE_DDL}>"
JOB_DDL = "struct<id:string, status:string, message:string, start_at:string, end_at:string>"
PARAMS_DDL = "struct<job_data:struct<node_id:string, type:string, start:string, end:string>>"
NODE_DDL = (f"struct<id:string, type:string, pre:array<string>, entity:struct<id:string, name:string>, "
            f"outputs:array<{OUTPUT_DDL}>, job:{JOB_DDL}, params:{PARAMS_DDL}>")
VIEW_DDL = "struct<id:string, type:string, upstream:array<string>>"
FLOW_DDL = (f"context struct<lock:string, header:struct<flow_id:string, view:array<{VIEW_DDL}>>, "
            f"body:struct<source:map<string,{NODE_DDL}>, operator:map<string,{NODE_DDL}>, "
            f"sink:map<string,{NODE_DDL}>>>, _corrupt_record string")

# Only for the credential audit: descriptors with their connection user, host and password.
SECRET_DB_DDL = "struct<params:struct<ip:string, user:string, passwd:string>>"
SECRET_NODE_DDL = f"struct<outputs:array<struct<database:{SECRET_DB_DDL}>>>"
SECRET_FLOW_DDL = (f"context struct<body:struct<source:map<string,{SECRET_NODE_DDL}>, "
                   f"operator:map<string,{SECRET_NODE_DDL}>, sink:map<string,{SECRET_NODE_DDL}>>>")

JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

_STR = T.StringType()


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(k, v) for k, v in fields.items()])


# The output descriptor type, field for field the same as OUTPUT_DDL.
OUTPUT_TYPE = _struct(
    chart=_struct(title=_STR, tag_id=_STR,
                  fetch_strategy=_struct(type=_STR, total=_STR, range_from=_STR, range_to=_STR)),
    database=_struct(type=_STR, params=_struct(ip=_STR, port=_STR, dbname=_STR, table=_STR,
                                               where=_struct(entity_id=_STR, start=_STR, end=_STR))),
)
VIEW_TYPE = _struct(id=_STR, type=_STR, upstream=T.ArrayType(_STR))


def as_long(c: Column) -> Column:
    """A document number (bare or quoted) as bigint; anything else gives NULL."""
    return c.try_cast("long")


# ---------------------------------------------------------------------------
# Parsing and versions


def is_json_object(text: str) -> Column:
    """True when the whole text is one JSON object.

    The JSON readers accept single quotes and anything after the first value.
    Parsed as the only element of an array, such text fails or gives more than
    one element; a stray bracket at the end is caught by the last character.
    """
    one = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("]"))).try_cast("array<variant>")
    return F.coalesce((F.size(one) == 1) & F.col(text).rlike(r"}[ \t\r\n]*\z"), F.lit(False))


def parse_flows(flow_docs: DataFrame) -> DataFrame:
    """Parse every fetched document: ``context_id, lock, fetched_at, valid, flow, doc``.

    ``valid`` is true when the text is a JSON object whose ``context`` member
    is an object.  ``flow`` is the parsed ``context`` (NULL when not valid).
    """
    parsed = F.when(is_json_object("doc"), F.from_json(F.col("doc"), FLOW_DDL, JSON_OPTIONS))
    return (flow_docs.withColumn("_p", parsed)
            .select("context_id", "lock", "fetched_at",
                    F.col("_p.context").isNotNull().alias("valid"),
                    F.col("_p.context").alias("flow"), "doc"))


def latest_valid(parsed: DataFrame) -> DataFrame:
    """Each context's valid version with the largest lock (copies of a version are identical)."""
    w = Window.partitionBy("context_id").orderBy(F.col("lock").desc())
    return (parsed.where("valid").withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def latest_flows(flow_docs: DataFrame) -> DataFrame:
    return latest_valid(parse_flows(flow_docs))


def read_flows(flow_docs: DataFrame) -> DataFrame:
    """One row per fetch: validity, flow id and the sizes of the three body maps."""
    p = parse_flows(flow_docs)

    def count(kind: str) -> Column:
        return F.when(F.col("valid"), F.coalesce(F.size(F.col(f"flow.body.{kind}")), F.lit(0))).cast("int")

    return p.select("context_id", "lock", "fetched_at", "valid",
                    F.when(F.col("valid"), F.col("flow.header.flow_id")).alias("flow_id"),
                    count("operator").alias("n_operators"), count("source").alias("n_sources"),
                    count("sink").alias("n_sinks"))


def version_history(flow_docs: DataFrame) -> DataFrame:
    """Per context: fetches, distinct versions, malformed fetches, largest lock and fetch span."""
    p = parse_flows(flow_docs)
    return p.groupBy("context_id").agg(
        F.count(F.lit(1)).alias("n_fetches"), F.count_distinct("lock").alias("n_versions"),
        F.count(F.when(~F.col("valid"), 1)).alias("n_malformed"), F.max("lock").alias("max_lock"),
        F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"))


# ---------------------------------------------------------------------------
# Per-document expressions


def lookup_node(flow: Column, node_id: Column) -> Column:
    """The node named ``node_id`` in any body map of ``flow`` (NULL when unknown)."""
    return F.coalesce(*[F.try_element_at(flow["body"][k], node_id) for k in KINDS])


def is_node(flow: Column, node_id: Column) -> Column:
    """True when ``node_id`` is a key of some body map of ``flow``."""
    return F.coalesce(F.exists(F.array(*[F.coalesce(F.map_contains_key(flow["body"][k], node_id), F.lit(False))
                                         for k in KINDS]), lambda x: x), F.lit(False))


def all_node_ids(flow: Column) -> Column:
    """Distinct keys over the three body maps (missing maps count as empty)."""
    return F.array_distinct(F.concat(*[F.coalesce(F.map_keys(flow["body"][k]), F.array().cast("array<string>"))
                                       for k in KINDS]))


def flow_nodes_raw(latest: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per body-map entry: ``context_id, kind, node_id, node`` plus ``flow`` and ``keep``."""
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col("flow.body")[k].alias("m")) for k in KINDS])
    return (latest.select("context_id", "flow", *keep, F.explode(kinds).alias("_k"))
            .select("context_id", "flow", *keep, F.col("_k.kind").alias("kind"),
                    F.explode(F.col("_k.m")).alias("node_id", "node")))


def flow_nodes(latest: DataFrame) -> DataFrame:
    """Every node of every flow with kind, type, predecessor count, entity and job state."""
    n = flow_nodes_raw(latest)
    view_type = F.get(F.filter(F.col("flow.header.view"), lambda v: v["id"] == F.col("node_id")), 0)["type"]
    return n.select(
        "context_id", "kind", "node_id",
        F.coalesce(F.col("node.type"), view_type).alias("node_type"),
        F.coalesce(F.size("node.pre"), F.lit(0)).cast("int").alias("n_pre"),
        F.col("node.entity.id").alias("entity_id"),
        F.col("node.job.status").alias("job_status"),
        parse_wall(F.col("node.job.start_at")).alias("job_start"),
        parse_wall(F.col("node.job.end_at")).alias("job_end"))


def flow_outputs_raw(latest: DataFrame) -> DataFrame:
    """One row per output descriptor: ``context_id, kind, node_id, node, out_index, out``."""
    n = flow_nodes_raw(latest)
    return n.select("context_id", "flow", "kind", "node_id", "node",
                    F.posexplode(F.col("node.outputs")).alias("out_index", "out"))


def _descriptor_columns(out: Column) -> list[Column]:
    params = out["database"]["params"]
    return [out["database"]["type"].alias("db_type"), params["dbname"].alias("dbname"),
            params["table"].alias("table_name"), params["where"]["entity_id"].alias("entity_id"),
            as_long(params["where"]["start"]).alias("start_ms"), as_long(params["where"]["end"]).alias("end_ms")]


def flow_outputs(latest: DataFrame) -> DataFrame:
    """Every output descriptor of every node, flattened, without credentials."""
    o = flow_outputs_raw(latest)
    out = F.col("out")
    return o.select("context_id", "node_id", F.col("out_index").cast("int"), *_descriptor_columns(out),
                    out["chart"]["title"].alias("title"),
                    as_long(out["chart"]["fetch_strategy"]["total"]).alias("total"))


def input_entries(flow: Column, node: Column) -> Column:
    """The node's inputs as an array, in predecessor order then output order.

    Each element is ``pre_index, pre_id, out_index, operand, out``.  A
    predecessor that is unknown or has no outputs gives one element with
    NULL ``out_index``, ``operand`` and ``out``; ``operand`` numbers the
    elements that have an output 0, 1, 2, ...
    """
    empty = F.array().cast(T.ArrayType(OUTPUT_TYPE))

    def per_pre(p: Column, i: Column) -> Column:
        outs = F.coalesce(lookup_node(flow, p)["outputs"], empty)
        placeholder = F.array(F.struct(i.alias("pre_index"), p.alias("pre_id"),
                                       F.lit(None).cast("int").alias("out_index"),
                                       F.lit(None).cast(OUTPUT_TYPE).alias("out")))
        real = F.transform(outs, lambda o, j: F.struct(i.alias("pre_index"), p.alias("pre_id"),
                                                        j.alias("out_index"), o.alias("out")))
        return F.when(F.size(outs) > 0, real).otherwise(placeholder)

    entries = F.flatten(F.transform(F.coalesce(node["pre"], F.array().cast("array<string>")), per_pre))
    return F.transform(entries, lambda e, k: F.struct(
        e["pre_index"].alias("pre_index"), e["pre_id"].alias("pre_id"), e["out_index"].alias("out_index"),
        F.when(e["out"].isNotNull(),
               F.size(F.filter(F.slice(entries, 1, k), lambda x: x["out"].isNotNull()))).alias("operand"),
        e["out"].alias("out")))


def flow_inputs_raw(latest: DataFrame, kinds: tuple[str, ...] = ("operator",)) -> DataFrame:
    """One row per input entry of the nodes of ``kinds``, with the predecessor's descriptor ``out``."""
    n = flow_nodes_raw(latest).where(F.col("kind").isin(list(kinds)))
    return n.select("context_id", "kind", "node_id", "node",
                    F.explode(input_entries(F.col("flow"), F.col("node"))).alias("e")) \
        .select("context_id", "kind", "node_id", "node", "e.*")


def flow_inputs(latest: DataFrame) -> DataFrame:
    """Input descriptors of every operator: outputs of its direct predecessors, in order."""
    i = flow_inputs_raw(latest)
    params = F.col("out.database.params")
    return i.select("context_id", "node_id", F.col("pre_index").cast("int"), "pre_id",
                    F.col("out_index").cast("int"), F.col("operand").cast("int"),
                    params["table"].alias("table_name"), params["where"]["entity_id"].alias("entity_id"),
                    as_long(params["where"]["start"]).alias("start_ms"),
                    as_long(params["where"]["end"]).alias("end_ms"))


def descriptor_url(out: Column) -> Column:
    """``jdbc:{type}://{ip}:{port}/{dbname}``, NULL when any part is missing."""
    db = out["database"]
    p = db["params"]
    return F.concat(F.lit("jdbc:"), db["type"], F.lit("://"), p["ip"], F.lit(":"), p["port"], F.lit("/"), p["dbname"])


def descriptor_specs(latest: DataFrame) -> DataFrame:
    """Read specs of every operator input: ``context_id, node_id, operand, url, table_name, entity_id, start_ms, end_ms``."""
    i = flow_inputs_raw(latest).where(F.col("out").isNotNull())
    params = F.col("out.database.params")
    return i.select("context_id", "node_id", F.col("operand").cast("int"), descriptor_url(F.col("out")).alias("url"),
                    params["table"].alias("table_name"), params["where"]["entity_id"].alias("entity_id"),
                    as_long(params["where"]["start"]).alias("start_ms"),
                    as_long(params["where"]["end"]).alias("end_ms"))


def flow_edges(latest: DataFrame) -> DataFrame:
    """Every predecessor link: ``context_id, to_id, pre_index, from_id, known``."""
    n = flow_nodes_raw(latest)
    e = n.select("context_id", "flow", F.col("node_id").alias("to_id"),
                 F.posexplode(F.col("node.pre")).alias("pre_index", "from_id"))
    return e.select("context_id", "to_id", F.col("pre_index").cast("int"), "from_id",
                    is_node(F.col("flow"), F.col("from_id")).alias("known"))


def dangling_predecessors(latest: DataFrame) -> DataFrame:
    """Predecessor ids that name no node of their flow: ``context_id, node_id, pre_id``."""
    return (flow_edges(latest).where(~F.col("known"))
            .select("context_id", F.col("to_id").alias("node_id"), F.col("from_id").alias("pre_id")).distinct())


def view_mismatch(latest: DataFrame) -> DataFrame:
    """Nodes whose predecessor set differs from their drawn upstream set."""
    empty = F.array().cast("array<string>")
    view = F.coalesce(F.col("flow.header.view"), F.array().cast(T.ArrayType(VIEW_TYPE)))
    ids = F.array_distinct(F.concat(all_node_ids(F.col("flow")), F.transform(view, lambda v: v["id"])))
    per_doc = latest.select("context_id", "flow", F.explode(ids).alias("node_id"))
    pre = F.coalesce(lookup_node(F.col("flow"), F.col("node_id"))["pre"], empty)
    up = F.flatten(F.transform(F.filter(view, lambda v: v["id"] == F.col("node_id")),
                               lambda v: F.coalesce(v["upstream"], empty)))
    out = per_doc.select("context_id", "node_id",
                         F.array_sort(F.array_except(pre, up)).alias("only_pre"),
                         F.array_sort(F.array_except(up, pre)).alias("only_view"))
    return out.where((F.size("only_pre") > 0) | (F.size("only_view") > 0))


def shared_node_ids(latest: DataFrame) -> DataFrame:
    """Node ids found in more than one flow, with the distinct types they carry."""
    n = flow_nodes_raw(latest)
    return (n.groupBy("node_id")
            .agg(F.count_distinct("context_id").alias("n_flows"),
                 F.array_sort(F.collect_set(F.col("node.type"))).alias("node_types"))
            .where(F.col("n_flows") > 1))


def credential_exposure(flow_docs: DataFrame) -> DataFrame:
    """Descriptors that store a password, per (user, host), without the password text.

    Reads every parseable fetch (all versions, repeats included).  The
    password is reduced to a presence flag in the same projection that
    parses it, so its text never leaves the parser.
    """
    parsed = flow_docs.where(is_json_object("doc")).select("context_id", F.from_json("doc", SECRET_FLOW_DDL, JSON_OPTIONS)["context"].alias("c"))
    kinds = F.array(*[F.col("c.body")[k] for k in KINDS])
    nodes = (parsed.where(F.col("c").isNotNull())
             .select("context_id", F.explode(kinds).alias("m"))
             .select("context_id", F.explode("m").alias("node_id", "node")))
    outs = nodes.select("context_id", F.explode("node.outputs").alias("o")).select(
        "context_id", F.col("o.database.params.user").alias("user"), F.col("o.database.params.ip").alias("host"),
        (F.coalesce(F.length("o.database.params.passwd"), F.lit(0)) > 0).alias("has_password"))
    return (outs.where("has_password").groupBy("user", "host")
            .agg(F.count(F.lit(1)).alias("n_descriptors"), F.count_distinct("context_id").alias("n_contexts")))


def wall_time(latest: DataFrame) -> DataFrame:
    """Per flow run: jobs, wall time, time inside nodes and time between them, in seconds."""
    n = flow_nodes_raw(latest).select(
        "context_id", parse_wall(F.col("node.job.start_at")).alias("s"), parse_wall(F.col("node.job.end_at")).alias("e"))
    done = n.where(F.col("s").isNotNull() & F.col("e").isNotNull())
    out = done.groupBy("context_id").agg(
        F.count(F.lit(1)).alias("n_jobs"), F.min("s").alias("_s"), F.max("e").alias("_e"),
        F.sum(F.timestamp_diff("SECOND", F.col("s"), F.col("e"))).alias("busy_s"))
    wall = F.timestamp_diff("SECOND", F.col("_s"), F.col("_e"))
    return out.select("context_id", "n_jobs", wall.alias("wall_s"), F.col("busy_s").cast("long"),
                      (wall - F.col("busy_s")).cast("long").alias("idle_s"))


def room_consumers(latest: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per room used as a source: flows and nodes using it, and its building and project."""
    src = flow_nodes_raw(latest).where(F.col("kind") == "source") \
        .select("context_id", "node_id", F.col("node.entity.id").alias("room_id")).where(F.col("room_id").isNotNull())
    per_room = src.groupBy("room_id").agg(
        F.count_distinct("context_id").alias("n_flows"),
        F.count_distinct("context_id", "node_id").alias("n_nodes"))
    return per_room.join(rooms.select("room_id", "build_id", "project_id"), "room_id", "left")


def table_consumers(latest: DataFrame) -> DataFrame:
    """Per table: flows and nodes that read it through a direct predecessor's output."""
    i = flow_inputs_raw(latest, KINDS).where(F.col("out").isNotNull()) \
        .select("context_id", "node_id", F.col("out.database.params.table").alias("table_name")) \
        .where(F.col("table_name").isNotNull())
    return i.groupBy("table_name").agg(
        F.count_distinct("context_id").alias("n_flows"),
        F.count_distinct("context_id", "node_id").alias("n_nodes"))


def stored_outputs(latest: DataFrame) -> DataFrame:
    """Outputs that name a stored result (no ``where``): ``context_id, node_id, out_index, table_name, total``."""
    o = flow_outputs_raw(latest).where(F.col("out.database.params.where").isNull())
    return o.select("context_id", "node_id", F.col("out_index").cast("int"),
                    F.col("out.database.params.table").alias("table_name"),
                    as_long(F.col("out.chart.fetch_strategy.total")).alias("doc_total"))


def series_titles(latest: DataFrame, rooms: DataFrame) -> DataFrame:
    """Title of each add or minus node: its operands' names joined by ' + ' or ' - '."""
    ops = flow_nodes_raw(latest).where(
        (F.col("kind") == "operator") & F.col("node.type").isin("operator/add", "operator/minus")) \
        .select("context_id", "node_id", F.when(F.col("node.type") == "operator/add", " + ").otherwise(" - ").alias("sym"))
    inputs = flow_inputs_raw(latest).where(F.col("out").isNotNull() & F.col("node.type").isin(
        "operator/add", "operator/minus"))
    named = inputs.select("context_id", "node_id", "operand",
                          F.col("out.database.params.where").isNotNull().alias("_has_where"),
                          F.col("out.database.params.where.entity_id").alias("_entity"),
                          F.col("out.chart.title").alias("_title"))
    names = rooms.select(F.col("room_id").alias("_entity"), F.col("room_name").alias("_room_name"))
    named = named.join(names, "_entity", "left").select(
        "context_id", "node_id", "operand",
        F.when(F.col("_has_where"), F.coalesce("_room_name", "_entity"))
        .otherwise(F.coalesce("_title", F.lit("?"))).alias("name"))
    grouped = named.groupBy("context_id", "node_id").agg(
        F.array_sort(F.collect_list(F.struct("operand", "name"))).alias("_names"))
    return ops.join(grouped, ["context_id", "node_id"], "left").select(
        "context_id", "node_id",
        F.coalesce(F.when(F.col("sym") == " + ", F.array_join(F.transform("_names", lambda x: x["name"]), " + "))
                   .otherwise(F.array_join(F.transform("_names", lambda x: x["name"]), " - ")),
                   F.lit("")).alias("title"))


# ---------------------------------------------------------------------------
# Rewriting documents


def result_descriptor(title: Column, tag_id: Column, table: Column, total: Column) -> Column:
    """The output descriptor of a stored result, shaped like every other output."""
    return F.struct(
        F.struct(title.alias("title"), tag_id.alias("tag_id"),
                 F.struct(F.lit("fetch_more").alias("type"), total.cast("string").alias("total"),
                          F.lit(None).cast("string").alias("range_from"),
                          F.lit(None).cast("string").alias("range_to")).alias("fetch_strategy")).alias("chart"),
        F.struct(F.lit("mysql").alias("type"),
                 F.struct(F.lit(None).cast("string").alias("ip"), F.lit(None).cast("string").alias("port"),
                          F.lit("result_store").alias("dbname"), table.alias("table"),
                          F.lit(None).cast(WHERE_DDL).alias("where")).alias("params")).alias("database"),
    ).cast(OUTPUT_TYPE)


def set_outputs(latest: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace chosen nodes' outputs with one stored-result descriptor, across many documents.

    ``updates`` holds ``context_id, node_id, table_name, total``.  They are
    grouped into one map per flow and joined to the documents by
    ``context_id``; each body map is then rewritten in place with
    ``transform_values``.  The new descriptor keeps the old first output's
    chart title and tag.
    """
    per_flow = updates.groupBy("context_id").agg(
        F.map_from_entries(F.collect_list(F.struct(
            "node_id", F.struct("table_name", F.col("total").cast("long").alias("total"))))).alias("_u"))
    joined = latest.join(per_flow, "context_id", "left")

    def rewrite(kind: str) -> Column:
        def one(k: Column, v: Column) -> Column:
            u = F.try_element_at(F.col("_u"), k)
            old = F.get(v["outputs"], 0)["chart"]
            new = F.array(result_descriptor(old["title"], old["tag_id"], u["table_name"], u["total"]))
            return F.when(u.isNotNull(), v.withField("outputs", new)).otherwise(v)
        return F.transform_values(F.col("flow.body")[kind], one)

    body = F.struct(*[rewrite(k).alias(k) for k in KINDS])
    return joined.withColumn("flow", F.col("flow").withField("body", body)).drop("_u")


def add_minus_updates(latest: DataFrame) -> DataFrame:
    """One update per add or minus node: table ``'r_' + node_id`` and total = its predecessor count."""
    return (flow_nodes_raw(latest).where((F.col("kind") == "operator") &
                                         F.col("node.type").isin("operator/add", "operator/minus"))
            .select("context_id", "node_id", F.concat(F.lit("r_"), F.col("node_id")).alias("table_name"),
                    F.coalesce(F.size("node.pre"), F.lit(0)).cast("long").alias("total")))


def output_summary(flows: DataFrame) -> DataFrame:
    """Per node: outputs count and the first output's table and total."""
    n = flow_nodes_raw(flows)
    first = F.get(F.col("node.outputs"), 0)
    return n.select("context_id", "kind", "node_id",
                    F.coalesce(F.size("node.outputs"), F.lit(0)).cast("int").alias("n_outputs"),
                    first["database"]["params"]["table"].alias("first_table"),
                    as_long(first["chart"]["fetch_strategy"]["total"]).alias("first_total"))


def node_count(flow: Column) -> Column:
    """Total number of nodes over the three body maps."""
    return sum((F.coalesce(F.size(flow["body"][k]), F.lit(0)) for k in KINDS), F.lit(0)).cast("int")


SECRETS = ("ip", "user", "passwd")
_FIELDS = "map<string,variant>"
UPDATES_DDL = "map<string,struct<table_name:string,total:bigint>>"


def _put(fields: Column, key: str, value: Column) -> Column:
    """The object with one member replaced; an object without that member stays as it is."""
    return F.when(F.map_contains_key(fields, F.lit(key)), F.map_concat(
        F.map_filter(fields, lambda k, _: k != key), F.create_map(F.lit(key), value))).otherwise(fields)


def _without_secrets(output: Column) -> Column:
    """An output descriptor without its connection's host, user and password."""
    fields = output.try_cast(_FIELDS)
    database = F.try_element_at(fields, F.lit("database")).try_cast(_FIELDS)
    params = F.try_element_at(database, F.lit("params")).try_cast(_FIELDS)
    cleaned = F.map_filter(params, lambda k, _: ~k.isin(*SECRETS))
    return F.when(params.isNull(), output).otherwise(
        F.to_variant_object(_put(fields, "database", F.to_variant_object(_put(database, "params", F.to_variant_object(cleaned))))))


def _stored_output(old: Column, update: Column) -> Column:
    """The list of outputs of a node whose result is stored: one descriptor with the old title and tag."""
    def chart(name: str) -> Column:
        return F.try_variant_get(old, f"$[0].chart.{name}", "string").alias(name)
    descriptor = F.struct(
        F.struct(chart("title"), chart("tag_id"), F.struct(F.lit("fetch_more").alias("type"), update["total"].alias("total"))
                 .alias("fetch_strategy")).alias("chart"),
        F.struct(F.lit("mysql").alias("type"), F.struct(F.lit("result_store").alias("dbname"), update["table_name"].alias("table"))
                 .alias("params")).alias("database"))
    return F.parse_json(F.to_json(F.array(descriptor), {"ignoreNullFields": "false"}))


def edited_document(doc: Column, updates: Column, sink: str | None = None) -> Column:
    """Document text without credentials, and with new outputs for the operator nodes in the map ``updates``.

    The sink node ``sink``, if given, republishes the first output of its
    first predecessor as its own only output.  The document is edited as a VARIANT, so every other member keeps its value
    and type, known to this library or not.
    """
    top = F.try_parse_json(doc).cast(_FIELDS)
    context = top["context"].cast(_FIELDS)
    body = F.try_element_at(context, F.lit("body")).cast("map<string,map<string,map<string,variant>>>")

    def republished(fields: Column) -> Column:
        pre = F.try_variant_get(F.try_element_at(fields, F.lit("pre")), "$[0]", "string")
        source = F.coalesce(*[F.try_element_at(F.try_element_at(body, F.lit(k)), pre) for k in KINDS])
        output = F.try_variant_get(F.try_element_at(source, F.lit("outputs")), "$[0]", "variant")
        return F.map_concat(F.map_filter(fields, lambda k, _: k != "outputs"), F.create_map(
            F.lit("outputs"), F.to_variant_object(F.array(_without_secrets(output)))))

    def node(kind: Column, node_id: Column, fields: Column) -> Column:
        edited = with_outputs(kind, node_id, fields)
        if sink is None:
            return edited
        return F.when((kind == "sink") & (node_id == F.lit(sink)), republished(fields)).otherwise(edited)

    def with_outputs(kind: Column, node_id: Column, fields: Column) -> Column:
        old = F.try_element_at(fields, F.lit("outputs"))
        cleaned = F.to_variant_object(F.transform(old.try_cast("array<variant>"), _without_secrets))
        update = F.when(kind == "operator", F.try_element_at(updates, node_id))
        return F.when(update.isNotNull(), F.map_concat(F.map_filter(fields, lambda k, _: k != "outputs"),
                                                       F.create_map(F.lit("outputs"), _stored_output(old, update)))
                      ).otherwise(_put(fields, "outputs", F.coalesce(cleaned, old)))

    nodes = F.transform_values(body, lambda kind, m: F.transform_values(m, lambda i, fields: node(kind, i, fields)))
    return F.to_json(_put(top, "context", F.to_variant_object(_put(context, "body", F.to_variant_object(nodes)))),
                     {"ignoreNullFields": "false"})


def write_flows(latest: DataFrame, path: str, updates: DataFrame | None = None) -> None:
    """Write each flow's document, without credentials, as one row under a new folder ``path``.

    ``latest`` has the document texts in ``doc``.  ``updates`` (``context_id,
    node_id, table_name, total``) names operator nodes whose outputs become
    one descriptor of a stored result.  The rows are JSON lines with
    ``context_id`` and ``doc``, the document's text.  The write fails if
    ``path`` exists, so a job never writes over its input.
    """
    docs = latest.select("context_id", "lock", "doc")
    update = F.struct("table_name", F.col("total").cast("long").alias("total"))
    if updates is None:
        docs = docs.withColumn("updates", F.lit(None).cast(UPDATES_DDL))
    else:
        docs = docs.join(updates.groupBy("context_id").agg(
            F.map_from_entries(F.collect_list(F.struct("node_id", update))).alias("updates")), "context_id", "left")
    (docs.select("context_id", "lock", edited_document(F.col("doc"), F.col("updates")).alias("doc"))
     .write.mode("errorifexists").json(path))
