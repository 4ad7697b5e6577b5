"""Validation: tag each row with the rules it breaks, split valid from rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.rules import Rule, blank, error_reason, transaction_rules


def blank_to_null(df: DataFrame, columns: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Turn values that are empty after trimming spaces into null; keep all others as stored."""
    for name in columns:
        df = df.withColumn(name, F.when(~blank(name), F.col(name)))
    return df


def tag_errors(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Add is_valid (never null) and error_reason (broken rule names, or null)."""
    rules = rules if rules is not None else transaction_rules()
    return (df.withColumn("error_reason", error_reason(rules))
            .select(*df.columns, F.col("error_reason").isNull().alias("is_valid"), "error_reason"))


def _broken_any(rules: list[Rule]):
    broken = rules[0].broken
    for rule in rules[1:]:
        broken = broken | rule.broken
    return broken


def valid_rows(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Rows that break no rule, with their columns unchanged."""
    rules = rules if rules is not None else transaction_rules()
    return df.filter(~_broken_any(rules))


def rejected_rows(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Rows that break at least one rule, with error_reason appended."""
    rules = rules if rules is not None else transaction_rules()
    return df.filter(_broken_any(rules)).withColumn("error_reason", error_reason(rules))
