"""Type-2 history ("snapshot") of a keyed table, by comparing watched columns.

Each run compares the open version of every key with the key's current row.
A key seen for the first time opens a version; a change in a watched column
(NULL equals NULL, text compared exactly) closes the open version at the run
time and opens a new one; any other change is ignored and the open version
keeps its old values.  Keys that disappear stay open.  Versions are
``[valid_from, valid_to)`` with NULL ``valid_to`` while open.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


VALIDITY = ["version_id", "valid_from", "valid_to"]


def version_id(key: str, valid_from) -> F.Column:
    """Deterministic id of a version: MD5 of the key and the version's start."""
    return F.md5(F.concat_ws("|", F.col(key).cast("string"),
                             F.date_format(valid_from, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")))


def snapshot_check(history: DataFrame | None, current: DataFrame, key: str,
                   check_cols: Sequence[str], as_of: dt.datetime) -> DataFrame:
    """Next state of the history after one snapshot run at ``as_of``.

    ``history`` holds the ``current`` columns plus ``version_id, valid_from,
    valid_to`` (None on the first run); ``current`` has one row per key and
    may hold only the keys delivered since the last run, since absent keys
    keep their open version.  Closed versions and open versions of absent
    keys pass through untouched; only the open versions of current keys are
    joined with the current rows.  A rerun at the same time changes nothing.
    """
    at = F.lit(as_of).cast("timestamp")
    cols = current.columns
    opened = current.select(*cols, version_id(key, at).alias("version_id"),
                            at.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    if history is None:
        return opened

    closed = history.where(F.col("valid_to").isNotNull())
    open_rows = history.where(F.col("valid_to").isNull())
    # Only open versions of keys in ``current`` can change.
    cur_keys = current.select(key).distinct()
    untouched = open_rows.join(cur_keys, key, "left_anti")
    touched = open_rows.join(cur_keys, key, "left_semi")
    cur = current.select(F.col(key), F.lit(True).alias("_present"),
                         *[F.col(c).alias(f"_cur_{c}") for c in check_cols])
    compared = touched.join(cur, key, "full_outer")
    has_open = F.col("version_id").isNotNull()
    present = F.coalesce(F.col("_present"), F.lit(False))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_cur_{c}")) for c in check_cols])
    changed = has_open & present & ~same
    kept = compared.where(has_open).select(
        *cols, "version_id", "valid_from",
        F.when(changed, at).otherwise(F.col("valid_to")).alias("valid_to"))
    new_keys = compared.where(~has_open | changed).select(key)
    new_versions = opened.join(new_keys, key, "left_semi")
    return closed.unionByName(untouched).unionByName(kept).unionByName(new_versions)
