"""Exact money arithmetic.

Amounts are stored as doubles, but adding doubles drifts (0.1 + 0.2 - 0.3 > 0), which would
flip a strict balance comparison. Sums and comparisons therefore run on decimals wide enough
for every amount the feeds carry, and only the final figure is turned back into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# 30 integer digits and 8 fractional ones, down to the smallest units that payments use.
MONEY = T.DecimalType(38, 8)


def money(col: Column | str) -> Column:
    """An amount as an exact decimal, to eight places; NaN, infinities and nulls become null.

    A finite amount that doesn't fit stops the job, as leaving it out would falsify every balance it belongs to."""
    c = F.col(col) if isinstance(col, str) else col
    exact = c.try_cast(MONEY)
    too_large = F.abs(c.cast("double")).between(1e29, 1.7976931348623157e308) & exact.isNull()
    return F.when(too_large, F.raise_error(F.concat(F.lit("amount out of range: "), c.cast("string"))).cast(MONEY)).otherwise(exact)


def to_double(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(T.DoubleType())
