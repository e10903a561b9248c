"""Repairs of the country and currency codes of campaign records.

Some exports put the country code in the currency field and leave the country
missing; other rows carry currencies that are not three characters long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabprep.functions.values import MISSING_TOKEN, present


def repair_country(country: Column | str, currency: Column | str, token: str = MISSING_TOKEN) -> Column:
    """The country when present, otherwise the currency field as stored (not validated)."""
    return F.coalesce(present(country, token), present(currency, token))


def validate_currency(currency: Column | str, token: str = MISSING_TOKEN) -> Column:
    """The currency when present and exactly three code points long, otherwise NULL."""
    c = present(currency, token)
    return F.when(F.length(c) == 3, c)


def bare_code(value: Column | str, letters: int) -> Column:
    """A code of exactly ``letters`` ASCII letters, in upper case and without spaces around it, otherwise NULL."""
    return F.upper(F.nullif(F.regexp_extract(value, rf"^ *([A-Za-z]{{{letters}}}) *\z", 1), F.lit("")))
