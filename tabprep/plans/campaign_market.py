"""The market a campaign met at its launch, told by what was known then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.values import lenient_int
from tabprep.operators import cleaning, snapshot
from tabprep.operators.running import running_totals
from tabprep.sources.tables import read_campaigns

# What the latest record, the cleaning rules and the features depend on.
NEEDED_COLUMNS = [
    "project_id", "goal", "country", "currency", "deadline", "state_changed_at", "created_at", "launched_at",
    "final_status", "exported_at",
]


def launch_features(projects: DataFrame) -> DataFrame:
    """Rivals, decided campaigns and their success rate at the launch of each project, in its country.

    ``projects`` has one row per project: ``project_id, country2, final_status`` and the
    seconds ``launched`` and ``ended``.  A rival has been launched and has not ended; a decided
    campaign has ended, so its outcome is known.  A project never counts for itself.
    """
    status = F.col("final_status")
    events = F.array(
        F.struct(F.col("launched").alias("second"), F.lit(1).alias("running"), F.lit(0).alias("ended_before"), F.lit(0).alias("won_before")),
        F.struct(F.col("ended").alias("second"), F.lit(0).alias("running"), F.lit(1).alias("ended_before"), status.alias("won_before")),
        # A campaign runs until its deadline, or not at all if that comes before its launch.
        F.struct(F.greatest("launched", "ended").alias("second"), F.lit(-1).alias("running"), F.lit(0).alias("ended_before"), F.lit(0).alias("won_before")),
    )
    changes = projects.select("country2", F.inline(events))
    totals = running_totals(changes, "country2", "second", ["running", "ended_before", "won_before"]).withColumnRenamed("country2", "_country")
    own_ended = (F.col("ended") <= F.col("launched")).cast("long")
    met = projects.join(totals, F.col("country2").eqNullSafe(F.col("_country")) & (F.col("launched") == F.col("second")))
    decided = F.col("ended_before") - own_ended
    return met.select(
        "project_id", "country2",
        (F.col("running") - (1 - own_ended)).alias("rivals"),
        decided.alias("decided"),
        F.try_divide(F.col("won_before") - own_ended * status, decided).alias("past_success_rate"),
    )


def campaign_launch_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market features of every prepared campaign, each project counted by its latest record."""
    latest = snapshot.latest_records(read_campaigns(spark, tables_dir).select(NEEDED_COLUMNS))
    # The cleaning also joins the texts, which no feature needs and which would be most of the shuffle.
    without_texts = latest.withColumns(dict.fromkeys(("name", "desc", "keywords"), F.lit(None).cast("string")))
    rows = cleaning.prepare_campaigns(without_texts, keys=("launched_at", "deadline"))
    times = lenient_int("launched_at").alias("launched"), lenient_int("deadline").alias("ended")
    return launch_features(rows.select("project_id", "country2", "final_status", *times))
