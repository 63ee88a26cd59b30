"""Small column helpers.

They keep exact decimal sums exact and make every ratio NULL, rather than an
error, when its divisor is zero or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c) -> Column:
    return col(c).cast("double")


def safe_ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double; NULL when the divisor is 0 or NULL."""
    d = as_double(denominator)
    return F.when(d != 0, as_double(numerator) / d)


def first_chars(c, n: int) -> Column:
    """The first ``n`` characters of a string (SQL ``substr(c, 1, n)``)."""
    return F.substring(col(c), 1, n)
