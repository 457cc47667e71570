"""Scalar column expressions used by the staging models, marts and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status codes and their decoded names; any other code decodes to NULL.
ORDER_STATUS_NAMES = {
    "F": "fulfilled",
    "O": "open",
    "P": "partially_fulfilled",
}


def line_amounts(price: Column, discount: Column, tax: Column) -> dict[str, Column]:
    """The five exact money amounts of an order line.

    gross = p, discount = p*d, net = p*(1-d), tax = net*t, total = net*(1+t).
    Decimal arithmetic keeps every digit: scale 4 for discount and net, 6 for
    tax and total.
    """
    net = price * (F.lit(1) - discount)
    return {
        "gross_amount": price,
        "discount_amount": price * discount,
        "net_amount": net,
        "tax_amount": net * tax,
        "total_amount": net * (F.lit(1) + tax),
    }


def late_delivery(receipt_date: Column, commit_date: Column) -> Column:
    """True when received after the commit date; NULL when either date is NULL."""
    return receipt_date > commit_date


def round_half_up(value: Column, places: int) -> Column:
    """Round to a number of decimal places, halves away from zero."""
    return F.round(value, places)


def since(ts: Column, as_of: dt.datetime, **window) -> Column:
    """Trailing window: ``ts`` on or after ``as_of`` minus the given timedelta parts."""
    return ts >= F.lit(as_of - dt.timedelta(**window))


def ratio_half_up(numerator: Column, denominator: int, places: int) -> Column:
    """``numerator / denominator`` rounded to ``places`` decimals, halves away from zero, as a double.

    The rounding is done on exact integers (decimal(38,0)), so a value that
    lies exactly on a half always rounds away from zero, which rounding a
    binary double cannot promise.
    """
    scale = 10 ** places
    n = numerator.cast("decimal(38,0)")
    twice = F.abs(n) * F.lit(2 * scale) + F.lit(denominator)
    step = F.lit(2 * denominator).cast("decimal(38,0)")
    magnitude = (twice - F.pmod(twice, step)) / step
    return (F.signum(n) * magnitude / F.lit(scale)).cast("double")
