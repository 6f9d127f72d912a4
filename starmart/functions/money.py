"""Money expressions.

Amounts arrive as doubles. Each is read as its value at 6 decimal places
(``decimal(18,6)``), then rounded half away from zero to cents and stored as
``decimal(18,2)``. Rounding the double directly would depend on its binary
representation (1.005 is stored just below 1.005).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions._col import as_col

_EXACT = "decimal(18,6)"
MONEY_TYPE = "decimal(18,2)"


def money(c: "str | Column") -> Column:
    """A double amount rounded to cents as ``decimal(18,2)``."""
    return money_round(c)


def money_round(*amounts: "str | Column") -> Column:
    """Add the 6-place values of the amounts first, then round to cents.

    ``money_round(price, freight)`` of 1.004 and 1.004 is 2.01, while the
    rounded parts are 1.00 and 1.00. Any NULL amount gives NULL.
    """
    total = reduce(lambda a, b: a + b, [as_col(a).cast(_EXACT) for a in amounts])
    return F.round(total, 2).cast(MONEY_TYPE)
