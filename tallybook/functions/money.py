"""Exact money expressions.

Money stays decimal end to end: a line amount is ``num_units * unit_price`` as
``decimal(21,2)``, its sums are ``decimal(31,2)``, and means are the exact sum divided
by the count, rounded once to the cent with halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybook.schema import MONEY

# A list price is a plain number: up to eight integer digits and at most two decimals.
PRICE_PATTERN = r"^[0-9]{1,8}(\.[0-9]{1,2})?$"


def amount(units: str = "num_units", price: str = "unit_price") -> Column:
    """Exact line amount, ``decimal(21,2)``."""
    return F.col(units) * F.col(price)


def money_text(c: Column | str) -> Column:
    """``$`` followed by the exact two-place decimal, no separators (``$-4.50``)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit("$"), c.cast("string"))


def mean_to_cent(total: Column, count: Column) -> Column:
    """Exact ``total / count`` rounded once to the cent, halves away from zero.

    The quotient is taken in whole cents with integer division,
    ``sign(c) * ((2|c| + n) div 2n)``, so no intermediate rounding can tip a half cent
    however many rows a group holds.  An empty group (``count = 0``) gives null.
    """
    cents = (total * F.lit(100)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    q = F.call_function("div", F.lit(2) * F.abs(cents) + n, F.lit(2) * n)
    q = F.when(cents < F.lit(0), -q).otherwise(q)
    mean = q.cast("decimal(36,0)") * F.lit(0.01).cast("decimal(2,2)")
    return F.when(n > F.lit(0), mean.cast("decimal(38,2)"))


def plain_price(text: Column | str) -> Column:
    """Parse list-price text: trim, drop one leading ``$``; null unless a plain number."""
    text = F.col(text) if isinstance(text, str) else text
    bare = F.regexp_replace(F.trim(text), r"^\$", "")
    return F.when(bare.rlike(PRICE_PATTERN), bare.cast(MONEY))
