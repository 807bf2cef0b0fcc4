"""Value cleaning and guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that count as a missing value in uploaded files.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "#N/A")

# An optional sign, digits, an optional fraction and an optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# An optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Money is summed exactly in this decimal type, so that totals do not depend
# on the order in which partial sums are combined.
EXACT_MONEY = "decimal(38,6)"


def cell_or_null(cell: Column) -> Column:
    """The cell text, or null when it is missing or one of the missing tokens."""
    return F.when(cell.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(cell)


def parse_number(text: Column) -> Column:
    """Text trimmed of blanks and read as a double when it is a plain number.

    Currency signs, thousands separators, trailing letters and words such as
    ``NaN`` give null.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def is_finite(x: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def finite_or_zero(x: Column) -> Column:
    """Null, NaN and infinite values become 0; the column keeps its type."""
    return F.when(is_finite(x.cast("double")), x).otherwise(F.lit(0))


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """``num / den`` in doubles, or ``default`` when ``den`` is 0 or null."""
    value = F.try_divide(num.cast("double"), den.cast("double"))
    return value if default is None else F.coalesce(value, F.lit(default))


def exact_money(amount: Column) -> Column:
    """The amount as an exact decimal for order-independent sums."""
    return amount.cast(EXACT_MONEY)
