"""Exact money arithmetic.

Amounts are doubles with two decimals. Summing doubles gives results that
depend on the order rows arrive in, which can change rank ties between runs.
Sums are therefore taken over DECIMAL(38, 2) and turned back into doubles
only at the end, so every plan shape yields the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 2)
# Precision used for an average: 16 fractional digits keep half-up rounding
# to cents exact for any realistic row count.
_AVERAGE_INPUT = DecimalType(24, 2)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a number that is neither NaN nor infinite; null stays null."""
    c = _col(c)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def money(c: str | Column) -> Column:
    """The amount as DECIMAL(38, 2); NaN and infinities become null."""
    c = _col(c)
    return F.when(is_finite(c), c).cast(MONEY)


def exact_sum_decimal(c: str | Column) -> Column:
    """Aggregate: exact sum as DECIMAL(38, 2)."""
    return F.sum(money(c))


def exact_sum(c: str | Column) -> Column:
    """Aggregate: exact sum of a two-decimal amount, returned as a double."""
    return exact_sum_decimal(c).cast("double")


def round_half_up(c: Column, places: int = 2) -> Column:
    """Round a decimal half up and return a double."""
    return F.round(c, places).cast("double")


def exact_average(total: Column, rows: Column, places: int = 2) -> Column:
    """Exact decimal sum divided by a row count, rounded half up, as a double."""
    quotient = total.cast(_AVERAGE_INPUT) / rows
    return F.round(quotient, places).cast("double")
