"""Shapes of the physical plans: no Python in the hot path, small sides broadcast, filters pushed."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from orderwell import jobs


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_marts_run_without_python(spark, sf001):
    for job in (jobs.monthly_revenue, jobs.run_data_tests, jobs.slowest_nodes, jobs.check_unique_keys):
        plan = plan_of(job(spark, sf001))
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan


def test_geography_is_broadcast(spark, sf001):
    plan = plan_of(jobs.monthly_revenue(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "geo_regions" in plan and "geo_nations" in plan


def test_scans_read_only_used_columns(spark, sf001):
    plan = plan_of(jobs.credits_by_day(spark, sf001))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "credits_used_compute" not in scan
