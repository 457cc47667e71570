"""Operational and run-result reports against their reference statements."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderwell import jobs
from orderwell.plans import monitoring, quarantine, reference_sql, run_reports
from orderwell.sources import run_results
from tests.compare import assert_same, duck

CASES = [
    (jobs.credits_by_warehouse, "warehouse_credits"),
    (jobs.credits_by_day, "transform_credits_by_day"),
    (jobs.slowest_tagged_queries, "slowest_model_queries"),
    (jobs.failed_loads, "failed_file_loads"),
    (jobs.table_load_history, "orders_load_history"),
    (jobs.budget_thresholds, "transform_budget_levels"),
    (jobs.reconcile_load_log, "load_log_reconciliation"),
    (jobs.read_run_results, "run_result_nodes"),
    (jobs.unreadable_run_documents, "unreadable_run_documents"),
    (jobs.run_summary, "run_summaries"),
    (jobs.run_problems, "run_problem_nodes"),
    (jobs.slowest_nodes, "slowest_run_nodes"),
]


def test_ordered_reports_come_back_in_order(spark, sf001):
    credits = [r.credits for r in jobs.credits_by_warehouse(spark, sf001).collect()]
    assert credits == sorted(credits, reverse=True)
    days = [r.day for r in jobs.credits_by_day(spark, sf001).collect()]
    assert days == sorted(days)


UTC = dt.timezone.utc


def test_budget_levels_restart_each_month(spark):
    def t(d, h):
        return dt.datetime(2026, d[0], d[1], h)
    rows = [("W", t((1, 1), 0), Decimal("20")), ("W", t((1, 1), 1), Decimal("10")),
            ("W", t((1, 2), 0), Decimal("3")), ("W", t((2, 1), 0), Decimal("29.999999999")),
            ("W", t((2, 1), 0), Decimal("29.999999999")), ("X", t((2, 1), 5), Decimal("99"))]
    metering = spark.createDataFrame(rows, "warehouse_name string, start_time timestamp, credits_used decimal(38,9)")
    got = {(r.month.month, r.percent): (r.action, r.reached_at)
           for r in monitoring.budget_thresholds(metering, "W", 30).collect()}
    assert got == {(1, 75): ("NOTIFY", t((1, 1), 1)), (1, 100): ("SUSPEND", t((1, 1), 1)),
                   (1, 110): ("SUSPEND_IMMEDIATE", t((1, 2), 0)), (2, 75): ("NOTIFY", t((2, 1), 0))}


def test_run_results_skip_broken_documents(spark):
    # Made-up run documents for the test; the second is cut off mid-write.
    good = ('{"results": [{"unique_id": "model.p.a", "status": "success", "execution_time": 2.0},'
            '{"unique_id": "test.p.b.x1", "status": "fail", "execution_time": 2.0, "message": "Grüße"},'
            '{"unique_id": "model.p.c", "status": "warn", "execution_time": 0, "message": null}]}')
    table = spark.createDataFrame([("r1", good), ("r1", good), ("r2", good[:40])], "run_id string, document string")
    nodes = run_results.read_run_results(table)
    assert nodes.count() == 3
    assert [r.run_id for r in run_results.unreadable_runs(table).collect()] == ["r2"]
    summary = run_reports.run_summary(nodes).first()
    assert (summary.nodes, summary.problems, summary.failed) == (3, 2, True)
    problems = {r.unique_id: (r.status, r.message) for r in run_reports.run_problems(nodes).collect()}
    assert problems == {"test.p.b.x1": ("FAIL", "Grüße"), "model.p.c": ("WARN", "")}
    slow = [(r.rank, r.node) for r in run_reports.slowest_nodes(nodes, top=2).collect()]
    assert sorted(slow) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.credits_by_query_tag, "credits_by_tag"), (jobs.node_failure_episodes, "node_failure_episodes"),
    (jobs.customer_segment_restatement, "segment_restatement"), (jobs.quarantine_failing_orders, "quarantine_reasons"),
], ids=lambda x: getattr(x, "__name__", ""))
def test_report_over_several_tables_matches_reference(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), reference_sql(sql))


def test_credits_follow_running_time_across_hours(spark):
    at = dt.datetime(2026, 1, 1)
    hour, half = dt.timedelta(hours=1), dt.timedelta(minutes=30)
    # Made up: a span of two hours, one of half an hour in which nothing runs though the rest of that hour is used, and a repeated row.
    metered = [("W", at, at + 2 * hour, 8.0), ("W", at + 2 * hour, at + 2 * hour + half, 1.0), ("W", at + 2 * hour + half, at + 3 * hour, 2.0),
               ("W", at + 20 * hour, at + 21 * hour, 0.5)]
    ran = [("a", "x", "W", at + half, at + hour + half), ("b", None, "W", at, at + hour),
           ("c", "x", "W", at + 2 * hour + half, at + 9 * hour), ("d", "y", "V", at, at + hour)]
    found = monitoring.credits_by_query_tag(
        spark.createDataFrame([*metered, metered[0]], "warehouse_name string, start_time timestamp, end_time timestamp, credits_used double"),
        spark.createDataFrame(ran, "query_id string, query_tag string, warehouse_name string, start_time timestamp, end_time timestamp"))
    assert {tuple(r) for r in found.collect()} == {("W", False, "x", 6.0, 2), ("W", False, None, 4.0, 1), ("W", True, None, 1.5, 0)}
