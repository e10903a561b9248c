"""Epoch-second arithmetic that gives the same answer whatever the session time zone.

Durations are counted in UTC calendar days and formatted as UTC text by integer
arithmetic on the epoch, so a job does not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def utc_day_number(epoch: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC calendar date holding the epoch second."""
    return F.floor(_col(epoch).cast("long") / F.lit(SECONDS_PER_DAY)).cast("int")


def utc_date(epoch: Column | str) -> Column:
    """UTC calendar date of an epoch second, as a DATE."""
    return F.date_from_unix_date(utc_day_number(epoch))


def epoch_to_text(epoch: Column | str) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC; NULL stays NULL."""
    e = _col(epoch).cast("long")
    second_of_day = F.pmod(e, F.lit(SECONDS_PER_DAY))
    clock = F.format_string(
        "%02d:%02d:%02d",
        (second_of_day / 3600).cast("int"),
        (F.pmod(second_of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(second_of_day, F.lit(60)),
    )
    day = F.date_format(utc_date(e), "yyyy-MM-dd")
    return F.when(e.isNotNull(), F.concat(day, F.lit(" "), clock))


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """UTC calendar date of ``end`` minus that of ``start``: the midnights crossed."""
    return utc_day_number(end) - utc_day_number(start)


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """(end - start) / 3600 rounded half away from zero to 3 decimals, exactly.

    Thousandths of an hour are 5 * seconds / 18, rounded in integer arithmetic, so
    1809 s gives 0.503 where a binary-float round can give 0.502.
    """
    d = _col(end).cast("long") - _col(start).cast("long")
    thousandths = F.floor((F.abs(d) * 5 + 9) / F.lit(18))
    signed = F.when(d < 0, -thousandths).otherwise(thousandths)
    return signed / F.lit(1000.0)


def whole_units_between(start: Column | str, end: Column | str, unit_seconds: int) -> Column:
    """(end - start) / unit truncated toward zero, or -1 when either side is NULL."""
    d = _col(end).cast("long") - _col(start).cast("long")
    whole = F.when(d < 0, -F.floor(-d / F.lit(unit_seconds))).otherwise(F.floor(d / F.lit(unit_seconds)))
    return F.coalesce(whole.cast("int"), F.lit(-1))
