"""Type-2 customer history over successive runs."""

from __future__ import annotations

import datetime as dt

import pytest

from orderwell.plans import reference_sql, snapshots
from orderwell.sources.tables import read_table
from tests.compare import assert_same, duck

COLS = ("customer_key long, customer_name string, customer_address string, nation_key int, "
        "phone_number string, account_balance decimal(12,2), market_segment string")


def t(day):
    return dt.datetime(2026, 1, day, 1, 0)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_history_in_one_pass_matches_the_reference(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(snapshots.history_of_deliveries(read_table(spark, root, "customer_feed")), duck(root), reference_sql("customer_versions"))
