"""Row-level changes expressed as whole-table rewrites.

Parquet tables have no in-place update, so each operator returns the next
state of the table as a DataFrame; the caller writes it out.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(table: DataFrame, predicate: Column, assignments: Mapping[str, Column | object]) -> DataFrame:
    """Rows matching ``predicate`` take the assigned values; all other rows are unchanged.

    A NULL predicate counts as no match.  Applying the same update twice
    equals applying it once.
    """
    matched = F.coalesce(predicate, F.lit(False))
    changed = {}
    for name, value in assignments.items():
        new = value if isinstance(value, Column) else F.lit(value)
        changed[name] = F.when(matched, new.cast(table.schema[name].dataType)).otherwise(F.col(name))
    return table.withColumns(changed)
