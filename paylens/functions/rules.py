"""Validation rules for transaction rows, shared by the batch and stream paths.

A rule is a name and a boolean column that is true when the row breaks it.
The predicates are written so that they are never null: every row is either
valid or rejected, and the two sets split the input exactly.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reason codes written to error_reason, in the order they are reported.
CUSTOMER_MISSING = "MISSING_CUSTOMER_ID"
AMOUNT_INVALID = "INVALID_AMOUNT"
REASON_SEPARATOR = ";"


class Rule(NamedTuple):
    name: str
    broken: Column


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c: str | Column) -> Column:
    """Null, or empty once spaces (U+0020 only) are trimmed. A tab is not blank."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def missing_customer(c: str | Column = "customer_id") -> Column:
    return blank(c)


def invalid_amount(c: str | Column = "amount") -> Column:
    """Null, NaN, infinite, zero or negative."""
    c = _col(c)
    return (
        c.isNull()
        | F.isnan(c)
        | (c == F.lit(float("inf")))
        | (c <= F.lit(0.0))
    )


def transaction_rules(customer: str = "customer_id", amount: str = "amount") -> list[Rule]:
    """The two rules every transaction must pass, in reporting order."""
    return [
        Rule(CUSTOMER_MISSING, missing_customer(customer)),
        Rule(AMOUNT_INVALID, invalid_amount(amount)),
    ]


def error_reason(rules: list[Rule]) -> Column:
    """Names of the broken rules joined by ';' in rule order, or null if none is broken."""
    parts = [F.when(rule.broken, F.lit(rule.name)) for rule in rules]
    return F.nullif(F.concat_ws(REASON_SEPARATOR, *parts), F.lit(""))
