"""Text expressions: word splitting, quote repair and text concatenation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def split_words(line: Column | str) -> Column:
    """Split a line on U+0020 only, with the JVM's ``String.split(" ")`` rules.

    Empty words before and between spaces are kept, empty words at the end of the line
    are discarded, an empty line gives one empty word and a line of only spaces gives
    none.  Tabs, punctuation, case and Unicode stay inside the words.
    """
    line = _col(line)
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def blank_quote_runs(c: Column | str) -> Column:
    """Each run of two or more double quotes becomes one space."""
    return F.regexp_replace(_col(c), '"{2,}', " ")


def remove_quote_runs_with_previous_char(c: Column | str) -> Column:
    """Each character (other than a line break) followed by a run of two or more
    double quotes becomes one space; a run at the start of the text or of a line stays.
    """
    return F.regexp_replace(_col(c), '."{2,}', " ")


def concat_text(*cols: Column | str) -> Column:
    """Join with one space, skipping NULLs; all NULL gives the empty string."""
    return F.concat_ws(" ", *[_col(c) for c in cols])


def concat_text_literal_null(*cols: Column | str) -> Column:
    """Join with one space, writing a NULL as the word ``null``."""
    return F.concat_ws(" ", *[F.coalesce(_col(c), F.lit("null")) for c in cols])
