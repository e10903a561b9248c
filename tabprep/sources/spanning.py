"""CSV files whose quoted fields may hold line breaks, read by many tasks.

Whether a line break ends a record depends on all quotes before it.  Spark's own
``multiLine`` reader therefore gives a whole file to one task.  In standard CSV, where quotes
inside fields are doubled, a line break ends a record exactly if the number of quotes before
it is even.  So the quotes of each file block are counted, the counts are added up over the
blocks of a file, and then every block finds its own records.  Only the piece of a record
that runs over the end of a block travels to the block where the record began.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK = ["file", "block"]


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their file, the block that the file was cut into, and their order within it."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        "value",
        (F.char_length("value") - F.char_length(F.replace("value", F.lit('"')))).alias("quotes"),
    )


def spanning_records(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """``(file, record)`` of every record of the CSV files under ``path``, line breaks included.

    With ``header`` the first line of each file is left out.  A quote that is never closed
    takes the rest of its file into one record, as it does for any CSV reader.
    """
    lines = file_lines(spark, path)
    blocks_before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = lines.groupBy(*BLOCK).agg(F.sum("quotes").alias("n"))
    opened = totals.select(*BLOCK, F.coalesce(F.sum("n").over(blocks_before), F.lit(0)).alias("before"))

    in_block = Window.partitionBy(*BLOCK).orderBy("at")
    so_far = F.coalesce(F.sum("quotes").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = (F.col("block") == 0) & (F.row_number().over(in_block) == 1)
    placed = (
        lines.join(opened, BLOCK)
        .withColumn("start", F.when((F.col("before") + so_far) % 2 == 0, F.col("at")))
        .withColumn("record", F.max("start").over(in_block))
        .withColumn("is_header", first & F.lit(header))
        .where(~F.col("is_header"))
    )
    # Null where a block begins within a record.
    ordered = F.sort_array(F.collect_list(F.struct("at", "value")))
    parts = placed.groupBy(*BLOCK, "record").agg(F.array_join(F.transform(ordered, lambda x: x["value"]), "\n").alias("text"))

    owner = F.last(F.when(F.col("last").isNotNull(), F.struct("block", "last")), ignorenulls=True).over(blocks_before)
    over_the_end = (
        parts.groupBy(*BLOCK)
        .agg(F.max("record").alias("last"), F.max(F.when(F.col("record").isNull(), F.col("text"))).alias("piece"))
        .withColumn("owner", owner)
        .where("piece is not null")
        .groupBy("file", F.col("owner.block").alias("block"), F.col("owner.last").alias("last"))
        .agg(F.sort_array(F.collect_list(F.struct("block", "piece"))).alias("pieces"))
        .select(*BLOCK, "last", F.array_join(F.transform("pieces", lambda x: x["piece"]), "\n").alias("rest"))
    )
    rest = F.when(F.col("record") == F.col("last"), F.col("rest"))
    return parts.where("record is not null").join(over_the_end, BLOCK, "left").select("file", F.concat_ws("\n", "text", rest).alias("record"))


def csv_scan_spanning(spark: SparkSession, path: str, schema: StructType, null_token: str, header: bool = True) -> DataFrame:
    """The fields of every record; records without any text are left out."""
    records = spanning_records(spark, path, header).select(F.regexp_replace("record", r"\r\z", "").alias("record"))
    options = {"escape": '"', "nullValue": null_token, "multiLine": "true"}
    ddl = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema.fields)
    fields = F.from_csv("record", ddl, options)
    return records.where("record != ''").select(fields.alias("fields")).select("fields.*")

