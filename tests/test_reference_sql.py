"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from frames import diff_frames
from meterseries.plans import  ingest, series_jobs

TABLES = ["readings", "day_values", "rooms", "flow_docs", "node_runs", "saved_series"]

FOLDERS = ["sf0.01", "odd"]


def _duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def test_sorted_daily_rows_come_in_order(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    expected = _duck(root).sql(series_jobs.DAILY_IN_ORDER_SQL).df()
    rows = series_jobs.daily_in_order(spark, root).toPandas()
    assert diff_frames(rows, expected) is None
    keys = list(zip(rows["entity_id"], rows["timestamp"], rows["id"]))
    assert keys == sorted(keys, key=lambda k: (k[0].encode("utf-8"), k[1], k[2]))
