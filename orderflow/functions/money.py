"""Exact money arithmetic.

Amounts arrive as doubles.  Sums and averages are taken over each value's
shortest decimal form (what Spark's double-to-decimal cast produces), in a
wide decimal, and rounded half up to cents only at the end.  The result does
not depend on the order rows are added in, so every partitioning of the data
gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# 20 integer digits and 18 fraction digits.
EXACT = T.DecimalType(38, 18)


def exact(c: Column) -> Column:
    """A double as an exact decimal of its shortest form; NaN and infinities give NULL."""
    return c.try_cast(EXACT)


def exact_sum(c: Column) -> Column:
    return F.sum(exact(c))


def cents(dec: Column) -> Column:
    """Round a decimal half up to 2 places and return it as a double."""
    return F.round(dec, 2).cast("double")


def exact_mean(total: Column, n: Column) -> Column:
    """``total / n`` with 18 fraction digits; NULL when n is 0."""
    return F.try_divide(total, n.cast(T.DecimalType(20, 0)))


def round2(c: Column) -> Column:
    """Round a double half up to 2 places on its shortest decimal form."""
    return F.round(c, 2)
