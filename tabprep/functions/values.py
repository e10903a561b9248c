"""Missing values and lenient number reads.

The exports use the lower-case string ``false`` as their missing-value token, next to
real NULLs and empty strings.  Integers arrive as text that may carry a fraction
(``1500.75``), junk (``USD``, ``n/a``) or overflow; the old non-ANSI cast truncated
fractions and turned junk into NULL, and that is the behaviour the jobs depend on.
Under ANSI mode a bare ``try_cast('12.7' as int)`` returns NULL, which would silently
drop every fractional goal, so the integer part is extracted first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export's missing-value token (case-sensitive: ``False`` is a value).
MISSING_TOKEN = "false"

# An optional sign, ASCII digits, then optionally a dot and more digits; group 1 is the
# integer part that is kept (truncation toward zero).
LENIENT_INT_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"

# A whole decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str, token: str = MISSING_TOKEN) -> Column:
    """The value, or NULL when it is NULL, empty or exactly the missing-value token."""
    c = _col(c)
    return F.when(~c.isin("", token), c)


def lenient_int(c: Column | str) -> Column:
    """Read text as a 32-bit integer: fractions truncate, junk and overflow give NULL.

    ``'12'`` -> 12, ``'12.7'`` -> 12, ``'-12.7'`` -> -12, ``'5.'`` -> 5;
    ``'USD'``, ``''``, ``'1e3'``, ``' 250'``, ``'1,500'``, ``'3000000000'`` -> NULL.
    """
    return F.regexp_extract(_col(c), LENIENT_INT_PATTERN, 1).try_cast("int")


def lenient_ints(df, cols: list[str]):
    """Replace each named string column of ``df`` by its lenient integer read."""
    return df.withColumns({c: lenient_int(c) for c in cols})


def is_decimal_number(c: Column | str) -> Column:
    """True when the whole text reads as a decimal number (NULL stays NULL)."""
    return _col(c).rlike(DECIMAL_NUMBER_PATTERN)
