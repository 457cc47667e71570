"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part, so that NULL and '' hash differently.
NULL_PART = "_null_"


def surrogate_key(*columns: str | Column) -> Column:
    """Lower-case hex MD5 of the parts as text, joined by '-'.

    Integers print as plain decimal digits, so order 1, line 1 hashes the
    text '1-1'.
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit(NULL_PART)) for c in columns]
    return F.md5(F.concat_ws("-", *parts))
