"""Column expressions shared by batch and streaming operators."""

from paylens.functions.money import exact_average, exact_sum, exact_sum_decimal, is_finite, money, round_half_up
from paylens.functions.rules import (
    CUSTOMER_MISSING,
    AMOUNT_INVALID,
    Rule,
    blank,
    error_reason,
    invalid_amount,
    missing_customer,
    transaction_rules,
)
from paylens.functions.hashing import bucket_of, row_salt

__all__ = [
    "AMOUNT_INVALID", "CUSTOMER_MISSING", "Rule", "blank", "bucket_of", "error_reason", "exact_average",
    "exact_sum", "exact_sum_decimal", "invalid_amount", "is_finite", "missing_customer",
    "money", "round_half_up", "row_salt", "transaction_rules",
]
