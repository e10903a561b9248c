"""Column expressions: pure, JVM-side building blocks shared by every job."""

from tabprep.functions.values import (
    MISSING_TOKEN,
    DECIMAL_NUMBER_PATTERN,
    LENIENT_INT_PATTERN,
    present,
    lenient_int,
    lenient_ints,
    is_decimal_number,
)
from tabprep.functions.time import epoch_to_text, calendar_days, elapsed_hours, utc_date
from tabprep.functions.codes import repair_country, validate_currency
from tabprep.functions.text import (
    split_words,
    blank_quote_runs,
    remove_quote_runs_with_previous_char,
    concat_text,
    concat_text_literal_null,
)

__all__ = [
    "MISSING_TOKEN",
    "DECIMAL_NUMBER_PATTERN",
    "LENIENT_INT_PATTERN",
    "present",
    "lenient_int",
    "lenient_ints",
    "is_decimal_number",
    "epoch_to_text",
    "calendar_days",
    "elapsed_hours",
    "utc_date",
    "repair_country",
    "validate_currency",
    "split_words",
    "blank_quote_runs",
    "remove_quote_runs_with_previous_char",
    "concat_text",
    "concat_text_literal_null",
]
