"""Column expressions used across the operators."""

from lapsekit.functions.dates import (
    MICROS_PER_DAY,
    days_between,
    is_weekend,
    minus_days,
    parse_wall_time,
    strftime_to_spark,
)
from lapsekit.functions.values import (
    MISSING_TOKENS,
    NUMBER_PATTERN,
    INTEGER_PATTERN,
    cell_or_null,
    exact_money,
    finite_or_zero,
    is_finite,
    parse_number,
    safe_ratio,
)

__all__ = [
    "MICROS_PER_DAY",
    "days_between",
    "is_weekend",
    "minus_days",
    "parse_wall_time",
    "strftime_to_spark",
    "MISSING_TOKENS",
    "NUMBER_PATTERN",
    "INTEGER_PATTERN",
    "cell_or_null",
    "exact_money",
    "finite_or_zero",
    "is_finite",
    "parse_number",
    "safe_ratio",
]
