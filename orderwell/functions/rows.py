"""Row selection: the current row of each key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sorts after every negated stamp, so a NULL stamp is never the smallest.
LAST = 2**63 - 1
# Column holding each row's digest while the current rows are picked.
DIGEST = "_row_digest"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def row_digest_sql(columns: Sequence[str]) -> str:
    """SQL for a 64-bit digest of whole rows: the values' hash and which of them are NULL.

    NULL positions enter as bitmasks (one bigint per 62 columns), so two rows
    that hold the same values in different columns never look alike.
    """
    masks = []
    for start in range(0, len(columns), 62):
        chunk = columns[start:start + 62]
        masks.append("(" + " + ".join(f"CASE WHEN {_q(c)} IS NULL THEN {1 << i}L ELSE 0L END"
                                      for i, c in enumerate(chunk)) + ")")
    return "xxhash64(" + ", ".join(masks + [_q(c) for c in columns]) + ")"


def _latest_parts(columns: Sequence[str], keys: Sequence[str], stamp: str, what: str,
                  carry: Sequence[str] | None) -> tuple[list[str], str, str, str]:
    wanted = list(columns) if carry is None else list(carry)
    if stamp not in wanted:
        wanted.append(stamp)
    value_cols = [c for c in columns if c in wanted and c not in keys]
    digest = DIGEST
    micros = f"unix_micros({_q(stamp)})"
    row = "named_struct(" + ", ".join(f"'{c}', {_q(c)}" for c in value_cols) + ")"
    hi = f"max(named_struct('t', {micros}, 'd', {digest}, 'r', {row}))"
    lo = f"min(named_struct('t', coalesce(-{micros}, {LAST}L), 'd', {digest}))"
    key_text = "concat_ws(', ', " + ", ".join(f"coalesce(cast({_q(k)} AS string), 'NULL')" for k in keys) + ")"
    check = (f"CASE WHEN _hi.d <> _lo.d THEN raise_error(concat("
             f"'two different {what}s share the latest {stamp} for key ', {key_text})) ELSE true END")
    return value_cols, hi, lo, check


def latest_rows(df: DataFrame, keys: Sequence[str], stamp: str = "_loaded_at",
                what: str = "row", carry: Sequence[str] | None = None,
                also: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``stamp``.

    Exact repeats at that stamp count once; two different rows at that stamp
    make the job fail with an error naming the key.

    ``carry`` names the columns to return (all by default); the others only
    take part in telling rows apart, so long text that the caller drops is
    never shuffled.  ``also`` names further aggregates over all rows of a key, computed
    in the same pass.

    This is one grouped aggregate, so Spark combines rows map-side before the
    shuffle.  Per key it keeps the whole row with the greatest (stamp, digest)
    and just the smallest digest at the greatest stamp; two different digests
    at that stamp mean two different rows.  Rows are told apart by a 64-bit
    digest of all their values and NULL positions.  A row with a NULL stamp
    is never current while the key has a stamped row.
    """
    value_cols, hi, lo, check = _latest_parts(df.columns, keys, stamp, what, carry)
    digested = df.selectExpr("*", f"{row_digest_sql([c for c in df.columns if c not in keys])} AS {DIGEST}")
    grouped = digested.groupBy(*keys).agg(F.expr(hi).alias("_hi"), F.expr(lo).alias("_lo"),
                                          *[c.alias(name) for name, c in (also or {}).items()])
    out = [_q(c) if c in keys else f"_hi.r.{_q(c)} AS {_q(c)}" for c in df.columns if c in keys or c in value_cols]
    return grouped.where(check).selectExpr(*out, *map(_q, also or {}))


def latest_rows_sql(source: str, columns: Sequence[str], keys: Sequence[str], stamp: str = "_loaded_at",
                    what: str = "row", carry: Sequence[str] | None = None) -> str:
    """The same selection as :func:`latest_rows`, as Spark SQL over ``source`` with ``columns``."""
    value_cols, hi, lo, check = _latest_parts(columns, keys, stamp, what, carry)
    key_list = ", ".join(_q(k) for k in keys)
    digested = (f"(SELECT *, {row_digest_sql([c for c in columns if c not in keys])} AS {DIGEST} "
                f"FROM {source})")
    return (f"SELECT {key_list}, " + ", ".join(f"_hi.r.{_q(c)} AS {_q(c)}" for c in value_cols)
            + f" FROM (SELECT {key_list}, {hi} AS _hi, {lo} AS _lo FROM {digested} GROUP BY {key_list})"
            + f" WHERE {check}")
