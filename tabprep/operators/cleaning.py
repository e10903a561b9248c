"""Cleaning of raw campaign export records.

All of it is row-local: one projection and one filter, no shuffle, so it streams
through a cluster at scan speed and runs unchanged on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.codes import repair_country, validate_currency
from tabprep.functions.text import (
    concat_text,
    concat_text_literal_null,
    remove_quote_runs_with_previous_char,
)
from tabprep.functions.time import calendar_days, elapsed_hours, epoch_to_text, whole_units_between
from tabprep.functions.values import MISSING_TOKEN, lenient_int, present

# The seven campaign columns that hold integers written as text.
CAMPAIGN_INT_COLUMNS = [
    "goal",
    "deadline",
    "state_changed_at",
    "created_at",
    "launched_at",
    "backers_count",
    "final_status",
]

# The stored columns of a raw campaign record, in table order.
CAMPAIGN_COLUMNS = [
    "project_id",
    "name",
    "desc",
    "goal",
    "keywords",
    "disable_communication",
    "country",
    "currency",
    "deadline",
    "state_changed_at",
    "created_at",
    "launched_at",
    "backers_count",
    "final_status",
    "exported_at",
]

# Columns of the prepared table the success model trains on.
PREPARED_COLUMNS = [
    "project_id",
    "name",
    "desc",
    "goal",
    "keywords",
    "final_status",
    "country2",
    "currency2",
    "deadline2",
    "created_at2",
    "launched_at2",
    "days_campaign",
    "hours_prepa",
    "text",
]

PREPARED_SCHEMA = (
    "project_id string, name string, desc string, goal int, keywords string, final_status int, "
    "country2 string, currency2 string, deadline2 string, created_at2 string, launched_at2 string, "
    "days_campaign int, hours_prepa double, text string"
)


def cast_campaign_ints(raw: DataFrame) -> DataFrame:
    """Key columns plus the seven integer columns read leniently."""
    return raw.select("project_id", "exported_at", *[lenient_int(c).alias(c) for c in CAMPAIGN_INT_COLUMNS])


def time_features(raw: DataFrame) -> DataFrame:
    """UTC text for the three epochs, calendar-day durations and preparation hours."""
    deadline, created, launched = (lenient_int(c) for c in ("deadline", "created_at", "launched_at"))
    return raw.select(
        "project_id",
        "exported_at",
        epoch_to_text(deadline).alias("deadline2"),
        epoch_to_text(created).alias("created_at2"),
        epoch_to_text(launched).alias("launched_at2"),
        calendar_days(launched, deadline).alias("days_campaign"),
        elapsed_hours(created, launched).alias("hours_prepa"),
    )


def repair_codes(raw: DataFrame, token: str = MISSING_TOKEN) -> DataFrame:
    """``country2`` from the currency field when the country is missing; ``currency2``
    blanked unless it is three characters long."""
    return raw.select(
        "project_id",
        "exported_at",
        repair_country("country", "currency", token).alias("country2"),
        validate_currency("currency", token).alias("currency2"),
    )


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace NULLs column by column with the given defaults."""
    return df.na.fill(defaults)


def campaign_fill_defaults(raw: DataFrame) -> DataFrame:
    """Goal and durations of every record with missing values replaced by -1."""
    deadline, created, launched = (lenient_int(c) for c in ("deadline", "created_at", "launched_at"))
    df = raw.select(
        "project_id",
        "exported_at",
        lenient_int("goal").alias("goal"),
        calendar_days(launched, deadline).alias("days_campaign"),
        elapsed_hours(created, launched).alias("hours_prepa"),
    )
    return fill_defaults(df, {"goal": -1, "days_campaign": -1, "hours_prepa": -1.0})


def _prepared_projection(raw: DataFrame, token: str, keys: tuple[str, ...] = ()) -> DataFrame:
    goal = lenient_int("goal")
    final_status = lenient_int("final_status")
    deadline, created, launched = (lenient_int(c) for c in ("deadline", "created_at", "launched_at"))
    name, desc, keywords = (F.lower(present(c, token)) for c in ("name", "desc", "keywords"))
    return raw.select(
        *keys,
        present("project_id", token).alias("project_id"),
        name.alias("name"),
        desc.alias("desc"),
        goal.alias("goal"),
        keywords.alias("keywords"),
        final_status.alias("final_status"),
        repair_country("country", "currency", token).alias("country2"),
        validate_currency("currency", token).alias("currency2"),
        epoch_to_text(deadline).alias("deadline2"),
        epoch_to_text(created).alias("created_at2"),
        epoch_to_text(launched).alias("launched_at2"),
        calendar_days(launched, deadline).alias("days_campaign"),
        elapsed_hours(created, launched).alias("hours_prepa"),
        concat_text(name, desc, keywords).alias("text"),
    )


def prepared_keep_condition(decided: bool = True):
    """Rows the cleaning keeps: non-negative durations, positive goal and, if ``decided``, label 0 or 1."""
    usable = (F.col("days_campaign") >= 0) & (F.col("hours_prepa") >= 0) & (F.col("goal") > 0)
    return usable & F.col("final_status").isin(0, 1) if decided else usable


def prepare_campaigns(raw: DataFrame, token: str = MISSING_TOKEN, keys: tuple[str, ...] = (),
                      decided: bool = True) -> DataFrame:
    """Clean raw campaign records into the table the success model trains on.

    Integers are read leniently, the country is repaired from the currency field,
    invalid currencies are blanked, text is lower-cased and joined, epochs become UTC
    text, and the two durations are derived.  Rows with a negative duration, a goal
    that is not positive or a label other than 0 and 1 are dropped (NULL fails).  The
    columns named in ``keys`` come first, as they are.  Without ``decided``, campaigns that
    have no outcome yet stay, whatever their label holds.
    """
    return _prepared_projection(raw, token, keys).filter(prepared_keep_condition(decided))


def prepare_campaigns_draft(raw: DataFrame, token: str = MISSING_TOKEN) -> DataFrame:
    """The earlier cleaning variant: truncated whole-day and whole-hour durations
    (-1 when unknown, hours measured from launch back to creation), literal ``null``
    words in the text, the goal kept as text, and no duration filter."""
    goal_int = lenient_int("goal")
    final_status = lenient_int("final_status")
    deadline, created, launched = (lenient_int(c) for c in ("deadline", "created_at", "launched_at"))
    name, desc, keywords = (present(c, token) for c in ("name", "desc", "keywords"))
    return raw.filter((goal_int > 0) & final_status.isin(0, 1)).select(
        present("project_id", token).alias("project_id"),
        name.alias("name"),
        desc.alias("desc"),
        present("goal", token).alias("goal"),
        keywords.alias("keywords"),
        present("country", token).alias("country"),
        present("currency", token).alias("currency"),
        final_status.alias("final_status"),
        repair_country("country", "currency", token).alias("country2"),
        validate_currency("currency", token).alias("currency2"),
        whole_units_between(launched, deadline, 86400).alias("days_campaign"),
        whole_units_between(launched, created, 3600).alias("hours_prepa"),
        concat_text_literal_null(name, desc, keywords).alias("text"),
    )


# Quarantine reason codes, in the order they are reported.
REJECTION_REASONS = ["goal_invalid", "time_missing", "prep_negative", "duration_negative", "status_invalid"]


def rejection_reasons(token: str = MISSING_TOKEN):
    """Array of the cleaning rules a raw record breaks, in the order of REJECTION_REASONS."""
    goal = lenient_int("goal")
    final_status = lenient_int("final_status")
    deadline, created, launched = (lenient_int(c) for c in ("deadline", "created_at", "launched_at"))
    checks = [
        ("goal_invalid", ~F.coalesce(goal > 0, F.lit(False))),
        ("time_missing", created.isNull() | launched.isNull() | deadline.isNull()),
        ("prep_negative", F.coalesce(elapsed_hours(created, launched) < 0, F.lit(False))),
        ("duration_negative", F.coalesce(calendar_days(launched, deadline) < 0, F.lit(False))),
        ("status_invalid", ~F.coalesce(final_status.isin(0, 1), F.lit(False))),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]))


def quarantine_campaigns(raw: DataFrame, token: str = MISSING_TOKEN) -> DataFrame:
    """Raw records that break at least one cleaning rule, as stored, with their reasons."""
    return raw.select(*CAMPAIGN_COLUMNS, rejection_reasons(token).alias("reasons")).filter(F.size("reasons") > 0)


def reason_counts(quarantined: DataFrame) -> DataFrame:
    """Number of quarantined rows per reason."""
    return quarantined.select(F.explode("reasons").alias("reason")).groupBy("reason").count()


def filter_sql(df: DataFrame, predicate: str) -> DataFrame:
    """Keep rows satisfying a SQL predicate given as text."""
    return df.filter(predicate)


def repair_desc_quotes(raw: DataFrame) -> DataFrame:
    """Description with each character-plus-quote-run replaced by one space."""
    return raw.select("project_id", "exported_at", remove_quote_runs_with_previous_char("desc").alias("desc_repaired"))
