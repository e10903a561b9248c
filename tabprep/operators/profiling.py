"""Table profiles computed in one pass each.

Per-column statistics are computed as one aggregation over all profiled columns and
then turned into one row per column, so profiling many columns costs one scan and
(for frequency tables) one shuffle with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.values import DECIMAL_NUMBER_PATTERN, MISSING_TOKEN, present


@dataclass
class Report:
    """A single-row aggregate report: named aggregate expressions, and a reshape of the
    one-row result holding them into the report's rows."""

    aggs: list[Column]
    reshape: Callable[[DataFrame], DataFrame]

    def run(self, df: DataFrame) -> DataFrame:
        return self.reshape(df.agg(*self.aggs))


def one_pass_reports(df: DataFrame, reports: dict[str, Report]) -> dict[str, DataFrame]:
    """Several single-row reports over one scan: their aggregates are combined into one
    ``agg`` (partial aggregation in every task) whose tiny result row is kept and
    reshaped by each report."""
    row = df.agg(*[a for r in reports.values() for a in r.aggs]).persist(StorageLevel.MEMORY_AND_DISK)
    return {name: r.reshape(row) for name, r in reports.items()}


def _long_form(df: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn one aggregated row holding one struct per column into one row per column."""
    return df.select(F.inline(F.array(*structs)))


def table_shape_report(df: DataFrame, prefix: str = "shape") -> Report:
    n_cols = len(df.columns)
    return Report(
        aggs=[F.count(F.lit(1)).alias(f"{prefix}_rows")],
        reshape=lambda row: row.select(
            F.col(f"{prefix}_rows").alias("row_count"), F.lit(n_cols).cast("int").alias("column_count")
        ),
    )


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows and of columns."""
    return table_shape_report(df).run(df)


def present_counts_report(present_exprs: dict[str, Column], types: dict[str, str], prefix: str = "present") -> Report:
    names = list(present_exprs)
    return Report(
        aggs=[F.count(present_exprs[n]).alias(f"{prefix}{i}") for i, n in enumerate(names)],
        reshape=lambda row: _long_form(
            row,
            [
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(n).alias("column_name"),
                    F.lit(types[n]).alias("data_type"),
                    F.col(f"{prefix}{i}").alias("non_null"),
                )
                for i, n in enumerate(names)
            ],
        ),
    )


def present_counts(df: DataFrame, present_exprs: dict[str, Column], types: dict[str, str]) -> DataFrame:
    """Schema profile: position, column_name, data_type and the count of present values."""
    return present_counts_report(present_exprs, types).run(df)


def numeric_summary_report(cols: dict[str, Column], prefix: str = "num") -> Report:
    names = list(cols)
    return Report(
        aggs=[
            F.struct(
                F.lit(n).alias("column_name"),
                F.count(cols[n]).alias("count"),
                F.avg(cols[n]).alias("mean"),
                F.stddev_samp(cols[n]).alias("stddev"),
                F.min(cols[n]).alias("min"),
                F.max(cols[n]).alias("max"),
            ).alias(f"{prefix}{i}")
            for i, n in enumerate(names)
        ],
        reshape=lambda row: _long_form(row, [F.col(f"{prefix}{i}") for i in range(len(names))]),
    )


def numeric_summary(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """count, mean, sample stddev, min and max of numeric expressions, one row each."""
    return numeric_summary_report(cols).run(df)


def string_summary_report(cols: list[str], token: str = MISSING_TOKEN, prefix: str = "str") -> Report:
    aggs = []
    for i, c in enumerate(cols):
        v = present(c, token)
        d = F.when(v.rlike(DECIMAL_NUMBER_PATTERN), v.try_cast("double"))
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(v).alias("count"),
                F.avg(d).alias("mean"),
                F.stddev_samp(d).alias("stddev"),
                F.min(v).alias("min"),
                F.max(v).alias("max"),
            ).alias(f"{prefix}{i}")
        )
    return Report(aggs=aggs, reshape=lambda row: _long_form(row, [F.col(f"{prefix}{i}") for i in range(len(cols))]))


def string_summary(df: DataFrame, cols: list[str], token: str = MISSING_TOKEN) -> DataFrame:
    """Summary of text columns as a profile shows them: count of present values; mean
    and sample stddev of the values that read as numbers; lexical min and max."""
    return string_summary_report(cols, token).run(df)


def value_counts(df: DataFrame, col: Column | str, name: str | None = None) -> DataFrame:
    """Frequency table of one expression; NULL is a group of its own."""
    c = F.col(col) if isinstance(col, str) else col
    name = name or (col if isinstance(col, str) else "value")
    return df.groupBy(c.alias(name)).count()


def long_value_counts(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Frequency tables of many columns in one long result: column_name, value, count.

    The columns are unpivoted to (column_name, value) pairs and counted in a single
    aggregation, so the table is scanned once whatever the number of columns.
    """
    names = list(cols)
    wide = df.select(*[cols[n].cast("string").alias(n) for n in names])
    long = wide.unpivot([], names, "column_name", "value")
    return long.groupBy("column_name", "value").count()


def pair_counts(df: DataFrame, a: Column | str, b: Column | str) -> DataFrame:
    """Frequency of value pairs; NULL is a value like any other."""
    return df.groupBy(a, b).count()


def distinct_values(df: DataFrame, cols: list[Column | str]) -> DataFrame:
    """The de-duplicated projection on the given columns."""
    return df.select(*cols).dropDuplicates()


def preview(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first n rows in a total order (NULL first), for inspection."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in order_by]).limit(n)


# Type names reported by infer_types, from the narrowest to the widest.
INFERRED_TYPES = ["int", "bigint", "double", "boolean", "string"]


def infer_types(df: DataFrame, cols: list[str], token: str = MISSING_TOKEN) -> DataFrame:
    """Infer a type for each text column from its present values, in one pass.

    ``int`` if every value is a signed integer within 32 bits, else ``bigint`` within 64
    bits, else ``double`` if every value is a decimal number, else ``boolean`` if every
    value is true or false in any case, else ``string`` (also for no present values).
    """
    aggs = []
    for i, c in enumerate(cols):
        v = present(c, token)
        is_integer = v.rlike(r"^[+-]?[0-9]+\z")
        aggs += [
            F.count(v).alias(f"p{i}"),
            F.count_if(is_integer & v.try_cast("int").isNotNull()).alias(f"i{i}"),
            F.count_if(is_integer & v.try_cast("long").isNotNull()).alias(f"l{i}"),
            F.count_if(v.rlike(DECIMAL_NUMBER_PATTERN)).alias(f"d{i}"),
            F.count_if(F.lower(v).isin("true", "false")).alias(f"b{i}"),
        ]
    agg = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        p = F.col(f"p{i}")
        kind = (
            F.when(p == 0, "string")
            .when(F.col(f"i{i}") == p, "int")
            .when(F.col(f"l{i}") == p, "bigint")
            .when(F.col(f"d{i}") == p, "double")
            .when(F.col(f"b{i}") == p, "boolean")
            .otherwise("string")
        )
        structs.append(F.struct(F.lit(c).alias("column_name"), kind.alias("inferred_type"), p.alias("present")))
    return _long_form(agg, structs)
