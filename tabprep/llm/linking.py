"""Groups of linked rows: comparing members of large groups in parts, and components.

Near-duplicate operators find groups of rows that may be alike, compare the members and
want the connected components of the links.  A group may hold a third of all rows, so a
group is compared in units of bounded size, a unit returns at most one link per member,
and the components are computed by joins, never by collecting links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.llm.texts import materialise


def link_groups(
    members: DataFrame, group_col: str, member_col: str, link: Callable[[pa.Table], pa.Table], unit_rows: int
) -> DataFrame:
    """Links ``(a, b)`` between members of each group, as ``link`` finds them.

    ``group_col`` is a 64-bit hash: if two groups share one, they are compared together,
    which costs time but changes nothing, since ``link`` decides.  Groups of one are left
    out.
    """
    return link_units(comparison_units(members, group_col, member_col, unit_rows), link)


def likely_among(rows: DataFrame, key_col: str, wanted: DataFrame, wanted_col: str, buckets: int = 2**20) -> DataFrame:
    """``rows`` without most of those whose key is not wanted, so that a join after it shuffles less.

    Only the hash buckets of the wanted keys are broadcast, which are ``buckets`` numbers at
    most, however many keys there are.
    """

    def bucket(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(buckets))

    held = wanted.select(bucket(wanted_col).alias("_bucket")).distinct()
    return rows.join(F.broadcast(held), bucket(key_col) == F.col("_bucket"), "left_semi")


def comparison_units(
    members: DataFrame, group_col: str, member_col: str, unit_rows: int, weight: Column | None = None
) -> DataFrame:
    """``members`` of groups of two or more with the number ``_unit`` of each comparison they take part in.

    A group of over ``unit_rows`` members is split into tiles by a hash of the member, and
    each pair of tiles makes a unit, so any two members meet in one and no task needs more
    than two tiles at once.  Where members differ in size, ``weight`` says how many rows
    each counts as.
    """
    size = F.count("*") if weight is None else F.sum(weight)
    sizes = members.groupBy(F.col(group_col).alias("_group")).agg(size.alias("_size"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    tile = F.pmod(F.xxhash64(member_col), F.col("_tiles")).cast("int")
    others = F.when(F.col("_tiles") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("_tiles") - 1), F.col("_tile"))
    )
    return (
        members.join(sizes, F.col(group_col) == F.col("_group"))
        .withColumn("_tiles", F.ceil(F.col("_size") / unit_rows).cast("int"))
        .withColumn("_tile", tile)
        .withColumn("_other", F.explode(others))
        .withColumn("_unit", F.xxhash64("_group", F.least("_tile", "_other"), F.greatest("_tile", "_other")))
        .drop("_group", "_size", "_tiles", "_tile", "_other")
    )


def link_units(units: DataFrame, link: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Links ``(a, b)`` that ``link`` finds among the rows of each ``_unit``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]).combine_chunks() if rest else table
            unit = table["_unit"].to_numpy()
            cuts = [0, *(np.flatnonzero(unit[1:] != unit[:-1]) + 1).tolist()]
            rest = table.slice(cuts[-1])
            yield from linked(table, cuts)
        if rest:
            yield from linked(rest, [0, len(rest)])

    def linked(table: pa.Table, cuts: list[int]) -> Iterator[pa.RecordBatch]:
        found = [link(table.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])]
        if found:
            yield from pa.concat_tables(found).combine_chunks().to_batches()

    return units.repartition("_unit").sortWithinPartitions("_unit").mapInArrow(run, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every linked node, the component being its smallest node.

    ``links`` has two columns of ids, in any direction and with repeats.  Each round
    points the larger neighbours of a node, then the node itself, at the smallest
    neighbour, until every component is a star around its smallest node; the number of
    rounds grows with the logarithm of a component's diameter.  No links give no rows.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = materialise(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    seen = None
    while True:
        both = stars.union(stars.select(F.col("v"), F.col("u")))
        least = both.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("m"))
        large = (
            both.join(least, F.col("u") == F.col("w"))
            .where("v > u")
            .select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
            .distinct()
        )
        least = large.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("m"))
        small = large.join(least, F.col("u") == F.col("w")).where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = materialise(small.union(least).distinct())
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            break
        seen = state
    heads = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(heads)
