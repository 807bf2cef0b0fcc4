"""Date and time expressions.

Timestamps carry no zone (``timestamp_ntz``), so every calculation here works
on the stored wall-clock value and never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down.

    Unlike ``datediff`` this does not count midnights: 23:00 to 01:00 on the
    next day is 0 days. The floor is taken on exact integer microseconds.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    whole = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return (whole / F.lit(MICROS_PER_DAY)).cast("long")


def minus_days(ts: Column, days: int) -> Column:
    """``ts`` moved back by exactly ``days`` times 24 hours."""
    return ts - F.make_dt_interval(F.lit(days))


def parse_wall_time(text: Column, pattern: Column) -> Column:
    """Parses ``text`` with a Spark datetime ``pattern`` into ``timestamp_ntz``.

    The whole text must match; impossible dates give null. The value is
    parsed as UTC and shifted back onto the zone-free axis, so daylight
    saving gaps of the session zone cannot move it.
    """
    instant = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.concat(pattern, F.lit(" Z")))
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def is_weekend(ts: Column) -> Column:
    """True when the calendar day of ``ts`` is a Saturday or Sunday."""
    return F.weekday(F.to_date(ts)) >= 5


# strftime directives and the Spark datetime pattern letters they map to.
_STRFTIME_DIRECTIVES = {
    "Y": "yyyy",
    "y": "yy",
    "m": "MM",
    "d": "dd",
    "H": "HH",
    "I": "hh",
    "M": "mm",
    "S": "ss",
    "f": "SSSSSS",
    "p": "a",
    "b": "MMM",
    "B": "MMMM",
    "a": "EEE",
    "A": "EEEE",
    "j": "DDD",
    "%": "%",
}


def strftime_to_spark(fmt: str) -> str:
    """Translate a strftime pattern such as ``%d.%m.%Y`` to Spark's syntax.

    Literal text is quoted so that letters like the ``T`` of ISO dates are
    matched as-is. Unknown directives raise ``ValueError``.
    """
    out: list[str] = []
    literal: list[str] = []

    def flush() -> None:
        if literal:
            text = "".join(literal).replace("'", "''")
            out.append(f"'{text}'" if any(c.isalpha() for c in text) else text)
            literal.clear()

    i = 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "%" and i + 1 < len(fmt):
            code = fmt[i + 1]
            if code not in _STRFTIME_DIRECTIVES:
                raise ValueError(f"unsupported strftime directive %{code}")
            if code == "%":
                literal.append("%")
            else:
                flush()
                out.append(_STRFTIME_DIRECTIVES[code])
            i += 2
        else:
            literal.append(ch)
            i += 1
    flush()
    return "".join(out)
