"""The twenty data tests of the staging models and marts.

Each test is declared once, with the model and column it guards.  Most look at single
rows, so all those of a model are counted in one pass, while it is written.  The others are
functions from the built models to the offending rows (or offending distinct values, for
``unique`` and ``accepted_values``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.operators import checks

# Decoded order statuses the staged orders may hold.
ACCEPTED_ORDER_STATUSES = ["fulfilled", "open", "partially_fulfilled"]
DISCOUNT_RANGE = ("0", "0.10")
ORDER_TOTAL_TOLERANCE = "1.00"


@dataclass(frozen=True)
class DataTest:
    """A test of one column; it tells either which rows are wrong by themselves or how to find what offends."""
    model: str
    column: str
    test: str
    broken: Callable[[], Column] | None = None
    offending: Callable[[dict[str, DataFrame]], DataFrame] | None = None
    parent: str | None = None      # the other model a relationships test reads

    @property
    def needs(self) -> list[str]:
        return [self.model] + ([self.parent] if self.parent else [])

    @property
    def name(self) -> str:
        return f"{self.test}_{self.model}_{self.column}"


def _unique(model, column):
    return DataTest(model, column, "unique", offending=lambda m: checks.check_unique(m[model], column))


def _not_null(model, column):
    return DataTest(model, column, "not_null", lambda: F.col(column).isNull())


def _relationships(model, column, parent, field):
    return DataTest(model, column, "relationships",
                    offending=lambda m: checks.check_relationships(m[model], column, m[parent], field), parent=parent)


DATA_TESTS: list[DataTest] = [
    _unique("stg_orders", "order_key"),
    _not_null("stg_orders", "order_key"),
    DataTest("stg_orders", "order_status", "accepted_values", offending=lambda m: checks.check_accepted_values(
                 m["stg_orders"], "order_status", ACCEPTED_ORDER_STATUSES)),
    _not_null("stg_orders", "customer_key"),
    _relationships("stg_orders", "customer_key", "stg_customers", "customer_key"),
    _unique("stg_line_items", "order_item_key"),
    _not_null("stg_line_items", "order_item_key"),
    DataTest("stg_line_items", "discount_rate", "accepted_range",
             lambda: checks.out_of_range("discount_rate", *DISCOUNT_RANGE)),
    _unique("stg_customers", "customer_key"),
    _not_null("stg_customers", "customer_key"),
    _unique("fct_order_items", "order_item_key"),
    _not_null("fct_order_items", "order_item_key"),
    DataTest("fct_order_items", "net_amount", "expression_is_true",
             lambda: ~(F.col("net_amount") >= 0)),
    _unique("fct_orders", "order_key"),
    _not_null("fct_orders", "order_key"),
    _relationships("fct_orders", "customer_key", "dim_customers", "customer_key"),
    DataTest("fct_orders", "total_price", "order_totals",
             lambda: checks.off_line_total(ORDER_TOTAL_TOLERANCE)),
    _unique("dim_customers", "customer_key"),
    _not_null("dim_customers", "customer_key"),
    _not_null("dim_customers", "region_name"),
]


def row_counts(tests: Iterable[DataTest]) -> dict[str, Column]:
    """The failures of all tests that look at single rows, as aggregates of one pass over their model."""
    return {t.name: F.count_if(F.coalesce(t.broken(), F.lit(False))) for t in tests if t.broken}


def count_failures(models: dict[str, DataFrame], tests: list[DataTest], counted: Mapping[str, int] | None = None) -> dict[str, int]:
    """Failures by test name.  ``counted`` holds those already counted while a model was written.

    The others take one pass over each model for all its row tests, and one action for all the rest.
    """
    found = {t.name: counted[t.name] for t in tests if t.name in (counted or {})}
    left = [t for t in tests if t.name not in found]
    for model in dict.fromkeys(t.model for t in left if t.broken):
        counts = row_counts(t for t in left if t.model == model)
        found |= models[model].agg(*(c.alias(name) for name, c in counts.items())).first().asDict()
    parts = [t.offending(models).agg(F.count(F.lit(1)).alias("failures")).select(F.lit(t.name).alias("name"), "failures")
             for t in left if t.offending]
    if parts:
        found |= {r["name"]: r["failures"] for r in reduce(DataFrame.unionByName, parts).collect()}
    return found
