"""Physical plans: scans are pruned, no Python runs in the hot path, shuffles do not grow with operands."""

from __future__ import annotations

import os

from meterseries.operators.arithmetic import series_add
from meterseries.plans import feed_jobs, flow_jobs, series_jobs
from meterseries.plans.series_jobs import JANUARY_END_MS, JANUARY_START_MS, numbered_operands
from meterseries.sources.tables import scan_readings


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_pushes_filters_and_prunes_columns(spark, data_dir):
    p = plan(series_jobs.plant_sum(spark, os.path.join(data_dir, "sf0.01")))
    assert "PushedFilters: [IsNotNull(timestamp), In(entity_id, [0001,0002,0003])" in p
    assert "ReadSchema: struct<id:bigint,entity_id:string,value:string,timestamp:bigint>" in p
    assert "BroadcastHashJoin" in p


def test_no_python_in_core_plans(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for job in (series_jobs.plant_sum, feed_jobs.hourly_energy, feed_jobs.reconcile, flow_jobs.all_node_results,
                flow_jobs.inputs_table):
        p = plan(job(spark, root))
        assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p, job.__name__


def test_shuffles_do_not_grow_with_operands(spark, data_dir):
    readings = scan_readings(spark, os.path.join(data_dir, "sf0.01"))

    def exchanges(n):
        specs = [(f"{i:04d}", JANUARY_START_MS, JANUARY_END_MS) for i in range(1, n + 1)]
        return plan(series_add(numbered_operands(readings, specs), n)).count("Exchange hashpartitioning")

    assert exchanges(2) == exchanges(6)


def test_current_rows_are_reduced_before_the_shuffle(spark, data_dir):
    p = plan(feed_jobs.hourly_energy(spark, os.path.join(data_dir, "sf0.01")))
    assert "WindowGroupLimit" in p and "Partial" in p
