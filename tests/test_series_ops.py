"""Positional arithmetic, slicing and numbering on small hand-built series."""

from __future__ import annotations

from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterseries.operators.arithmetic import align_by_position, series_add, series_minus
from meterseries.operators import rollups, runs
from meterseries.operators.position import with_position
from meterseries.operators.slices import filter_entity, filter_time_range, read_literal_slices, specs_frame

INDEXED = "operand int, pos long, value string"


def indexed(spark, *series):
    rows = [(i, p + 1, v) for i, s in enumerate(series) for p, v in enumerate(s)]
    return spark.createDataFrame(rows, INDEXED)


def values(df):
    return [r["value"] for r in df.orderBy("pos").collect()]


@pytest.mark.parametrize("series,expected", [
    ((["1", "2"], ["10", "20"]), [11.0, 22.0]),
    ((["1", "2", "3"], ["10"]), [11.0]),
    ((["1"], []), []),
    ((["1.50"],), [1.5]),
    ((["1", "2"], ["1", "2"]), [2.0, 4.0]),
    ((["1e16"], ["1"], ["-1e16"]), [0.0]),
    ((["1", "x"], ["1"]), [2.0]),
    ((["x"], ["1"]), [None]),
    (([None], ["1"]), [None]),
    ((["  2 "], ["+3"]), [5.0]),
])
def test_add(spark, series, expected):
    assert values(series_add(indexed(spark, *series), len(series))) == expected


def test_no_operands_give_no_rows(spark):
    assert series_add(spark.createDataFrame([], INDEXED), 0).count() == 0


def test_minus_folds_left(spark):
    assert values(series_minus(indexed(spark, ["10"], ["3"], ["2"]), 3)) == [5.0]


def test_bad_value_fails_when_strict(spark):
    with pytest.raises(Exception):
        series_add(indexed(spark, ["x"], ["1"]), 2, on_bad="error").collect()


def test_gap_pairs_by_position(spark):
    # Days 1, 2, 3 against days 1 and 3: positions pair day 2 with day 3.
    rows = [(0, 1, 1, "1"), (0, 2, 2, "2"), (0, 3, 3, "3"), (1, 4, 1, "10"), (1, 5, 3, "30")]
    df = spark.createDataFrame(rows, "operand int, id long, timestamp long, value string")
    numbered = with_position(df, by=("operand",), order_by=("timestamp", "id"))
    assert values(series_add(numbered.select("operand", "pos", "value"), 2)) == [11.0, 32.0]


def test_bounds_and_exact_ids(spark):
    rows = [(1, "0001", "1", 10), (2, "0001", "1", 15), (3, "0001", "1", 20),
            (4, "01", "1", 15), (5, "1", "1", 15), (6, " 0001", "1", 15), (7, "A1", "1", 15)]
    df = spark.createDataFrame(rows, "id long, entity_id string, value string, timestamp long")
    picked = filter_entity(df, "0001")
    assert sorted(r.timestamp for r in filter_time_range(picked, 10, 20).collect()) == [10, 15]
    assert [r.timestamp for r in filter_time_range(picked, 10, 20, closed="neither").collect()] == [15]
    assert {r.id for r in picked.collect()} == {1, 2, 3}


def test_tied_times_break_by_id(spark):
    df = spark.createDataFrame([(7, "e", 5, "a"), (3, "e", 5, "b")], "id long, entity_id string, timestamp long, value string")
    out = {r.id: r.pos for r in with_position(df).collect()}
    assert out == {3: 1, 7: 2}


def test_repeated_spec_reads_rows_again(spark):
    df = spark.createDataFrame([(1, "0001", "1", 10), (2, "0002", "2", 10)],
                               "id long, entity_id string, value string, timestamp long")
    out = read_literal_slices(df, [("0001", 0, 100), ("0002", 0, 100), ("0001", 0, 100)])
    assert sorted((r.operand, r.id) for r in out.collect()) == [(0, 1), (1, 2), (2, 1)]


def test_specs_frame_numbers_in_order(spark):
    assert [r.operand for r in specs_frame(spark, [("a", 0, 1), ("b", 0, 1)]).orderBy("operand").collect()] == [0, 1]


def test_align_cuts_the_longer(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "pos long, value string")
    right = spark.createDataFrame([(1, "x"), (2, "y")], "pos long, value string")
    out = align_by_position(left, right).orderBy("pos").collect()
    assert [(r.pos, r.left_value, r.right_value) for r in out] == [(1, "a", "x"), (2, "b", "y")]


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["h", "c", "d"]), st.integers(0, 400_000), st.integers(0, 5),
              st.sampled_from(["1", "2", None])),
    min_size=0, max_size=60)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, large=st.sampled_from([0, 5, 1000]))
def test_two_phase_numbering_equals_plain_window(spark, rows, large):
    df = spark.createDataFrame(rows, "entity_id string, timestamp long, id long, value string")
    order = ("timestamp", "id", F.col("value").asc_nulls_first())
    two = with_position(df, order_by=order, large_series=large).select("entity_id", "pos", "timestamp", "id", "value")
    one = with_position(df, order_by=order, time_column=None).select("entity_id", "pos", "timestamp", "id", "value")
    key = lambda r: (r.entity_id, r.pos)
    assert sorted(two.collect(), key=key) == sorted(one.collect(), key=key)


series_strategy = st.lists(st.lists(st.floats(-1e6, 1e6, allow_nan=False).map(lambda x: round(x, 2)),
                                    min_size=0, max_size=8), min_size=1, max_size=4)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series=series_strategy)
def test_fold_equals_python_left_fold(spark, series):
    df = indexed(spark, *[[repr(v) for v in s] for s in series])
    n = min(len(s) for s in series)
    expected = []
    for p in range(n):
        acc = series[0][p]
        for s in series[1:]:
            acc = acc - s[p]
        expected.append(acc)
    got = values(series_minus(df, len(series)))
    assert got == expected
    assert values(series_minus(df.repartition(5), len(series))) == expected


def test_by_day_excludes_both_bounds_and_orders(spark):
    from meterseries.operators.slices import by_day

    daily = spark.createDataFrame([(3, "a", "1", 20), (1, "a", "1", 10), (2, "a", "1", 15), (4, "b", "1", 15),
                                   (5, "c", "1", 15)], "id long, entity_id string, value string, timestamp long")
    chosen = spark.createDataFrame([("b",), ("a",)], "entity_id string")
    rows = by_day(daily, chosen, 10, 20).collect()
    assert [(r.entity_id, r.timestamp, r.tag_id) for r in rows] == [("a", 15, "by_day"), ("b", 15, "by_day")]


def test_series_title_joins_names_in_operand_order(spark):
    from meterseries.operators.summary import series_title

    specs = spark.createDataFrame([("n", 1, "0002"), ("n", 0, "0001"), ("n", 2, "9999")],
                                  "node string, operand int, entity_id string")
    names = spark.createDataFrame([("0001", "Main"), ("0002", "Süd")], "entity_id string, name string")
    assert series_title(specs, names, "-", by=("node",)).first().title == "Main - Süd - 9999"


def test_rollups_of_a_few_known_days(spark):
    day = 86_400_000
    rooms = spark.createDataFrame([("a", "f1", "b1", "p"), ("b", "f2", "b1", "p"), ("c", "f1", "b2", "p")],
                                  "room_id string, floor_id string, build_id string, project_id string")
    daily = spark.createDataFrame([("a", 0, 1.0), ("a", day, 2.0), ("b", 0, 4.0), ("c", 0, 8.0), ("unknown", 0, 16.0)],
                                  "entity_id string, timestamp long, value double")
    totals = {(r.build_id, r.timestamp): (r.value, r.n_rooms) for r in rollups.building_daily_totals(daily, rooms).collect()}
    assert totals == {("b1", 0): (5.0, 2), ("b1", day): (2.0, 1), ("b2", 0): (8.0, 1)}
    levels = {tuple(r) for r in rollups.hierarchy_rollup(daily, rooms).collect()}
    assert levels == {(3, "p", "b1", "f1", 3.0, 1), (3, "p", "b1", "f2", 4.0, 1), (3, "p", "b2", "f1", 8.0, 1),
                      (2, "p", "b1", None, 7.0, 2), (2, "p", "b2", None, 8.0, 1), (1, "p", None, None, 15.0, 3),
                      (0, None, None, None, 15.0, 3)}


def test_run_log_of_a_few_known_runs(spark):
    at = lambda hour, minute=0: datetime(2025, 7, 1, hour, minute)
    # run, node, status, start and end by the wall clock (8 hours ahead), time of the report
    log = [("r1", "n1", "RUNNING", "2025-07-01 10:00:00", None, at(2)),
           ("r1", "n1", "failed ", "2025-07-01 10:00:00", "2025-07-01 10:00:30", at(2, 1)),
           ("r2", "n1", "SUCCESS", "2025-07-01 11:00:00", "2025-07-01 11:00:10", at(3, 1)),
           ("r2", "n1", "SUCCESS", "2025-07-01 11:00:00", "2025-07-01 11:00:10", at(3, 1)),
           ("r3", "n1", "FAILED", "2025-07-01 12:00:00", "2025-07-01 12:00:20", at(4, 1)),
           ("r4", "n2", "RUNNING", "2025-07-01 12:00:00", None, at(4)),
           ("r5", "n3", "FAILED", "2025-07-01 13:30:00", "2025-07-01 13:30:20", at(5, 31))]
    runs_log = spark.createDataFrame([(r, "c", n, "operator/add", s, a, b, t) for r, n, s, a, b, t in log],
                                     "run_id string, context_id string, node_id string, node_type string, status string, "
                                     "start_at string, end_at string, reported_at timestamp")
    assert [tuple(r) for r in runs.job_durations(runs_log).collect()] == [("operator/add", 4, 3, 20.0, 30)]
    assert [r.run_id for r in runs.stuck_runs(runs_log).collect()] == ["r4"]
    assert {tuple(r) for r in runs.retry_history(runs_log).collect()} == {("c", "n1", "r2", 1), ("c", "n3", None, 1)}
