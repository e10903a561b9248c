"""Current-state table of campaign records: the latest record of each project.

The merge rule is a maximum over (state_changed_at read as an integer with NULL
lowest, exported_at), so merging is associative, commutative and idempotent: the
result does not depend on row order or batching, and re-merging records that were
already applied changes nothing.

The stored table is log-structured, so a merge costs the size of its batch, not of
the table:

- every merge writes the batch reduced to one record per project as a delta
  ``deltas/batch=<n>`` (a replay of merge n rewrites the same rows);
- every ``compact_every`` merges, the newest base and the deltas after it are folded
  into a new base ``bases/v=<n>``;
- the current table is the newest base plus the deltas after it, reduced per project.

A folder counts only once its ``_SUCCESS`` marker exists.  Compaction deletes nothing, as
earlier readers may still be at work; ``replaced_parts`` names what can go.

The same storage keeps the history of all states: only the rule that reduces records to
one per key differs, and it is given as ``reduce``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.functions.values import lenient_int
from tabprep.sources.files import parquet_sink


def recency(df: DataFrame):
    return F.struct(lenient_int("state_changed_at").alias("s"), F.col("exported_at").alias("e"))


def latest_records(df: DataFrame, key: str = "project_id") -> DataFrame:
    """One row per key: the record with the greatest (state_changed_at, exported_at).

    ``max_by`` is a partial aggregate, so a key holding a large share of the rows is
    reduced to one candidate per task before the shuffle.
    """
    cols = df.columns
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), recency(df)).alias("r")
    return df.groupBy(key).agg(best).select("r.*")


def latest_states(df: DataFrame, key: str = "project_id") -> DataFrame:
    """One row per key and state change: the record exported last."""
    best = F.max_by(F.struct(*[F.col(c) for c in df.columns]), F.col("exported_at")).alias("r")
    return df.groupBy(key, lenient_int("state_changed_at").alias("_changed")).agg(best).select("r.*")


def with_periods(states: DataFrame, key: str = "project_id") -> DataFrame:
    """``valid_from`` and ``valid_to`` of every state; a state without a time comes first,
    and the last one has no end."""
    in_order = Window.partitionBy(key).orderBy(F.asc_nulls_first("valid_from"))
    return states.withColumn("valid_from", lenient_int("state_changed_at")).withColumn(
        "valid_to", F.lead("valid_from").over(in_order)
    )


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _complete(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers n of the complete ``<prefix>=n`` sub-folders, ascending."""
    fs, jvm = _fs(spark, folder)
    base = jvm.org.apache.hadoop.fs.Path(folder)
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith(prefix + "=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[len(prefix) + 1:]))
    return sorted(out)


def _delta_path(root: str, n: int) -> str:
    return f"{root.rstrip('/')}/deltas/batch={n:020d}"


def _base_path(root: str, n: int) -> str:
    return f"{root.rstrip('/')}/bases/v={n:020d}"


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Merge numbers applied to the stored table, ascending, but for those whose parts are gone."""
    return sorted({*_deltas(spark, root), *_bases(spark, root)})


def _deltas(spark: SparkSession, root: str) -> list[int]:
    return _complete(spark, f"{root.rstrip('/')}/deltas", "batch")


def _bases(spark: SparkSession, root: str) -> list[int]:
    return _complete(spark, f"{root.rstrip('/')}/bases", "v")


def replaced_parts(spark: SparkSession, root: str) -> list[str]:
    """Folders that neither a reader nor a replay of the last merge needs any more: all that
    the base before the newest one holds."""
    bases = _bases(spark, root)
    if len(bases) < 2:
        return []
    kept = bases[-2]
    return [_base_path(root, b) for b in bases if b < kept] + [_delta_path(root, d) for d in _deltas(spark, root) if d <= kept]


def current(spark: SparkSession, root: str, upto: int | None = None,
            bases_before: int | None = None,
            reduce: Callable[[DataFrame], DataFrame] = latest_records) -> DataFrame | None:
    """The current table (as of merge ``upto``): newest base plus later deltas, reduced.
    ``bases_before`` ignores bases from that merge on (a compaction never reads the base
    it is writing)."""
    deltas = [d for d in _deltas(spark, root) if upto is None or d <= upto]
    bases = [b for b in _bases(spark, root)
             if (upto is None or b <= upto) and (bases_before is None or b < bases_before)]
    if not deltas and not bases:
        return None
    base = bases[-1] if bases else 0
    paths = ([_base_path(root, base)] if bases else []) + [_delta_path(root, d) for d in deltas if d > base]
    if len(paths) == 1 and bases:
        return spark.read.parquet(paths[0])
    return reduce(spark.read.parquet(*paths))


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    return current(spark, root)


def merge_latest(spark: SparkSession, root: str, updates: DataFrame, version: int | None = None,
                 compact_every: int = 8, reduce: Callable[[DataFrame], DataFrame] = latest_records) -> DataFrame:
    """Upsert records into the stored current-state table as merge number ``version``
    (default: the next one).  A newer record replaces an older one, an older one never
    replaces a newer one.  Returns the current table after the merge."""
    applied = complete_versions(spark, root)
    if version is None:
        version = (applied[-1] + 1) if applied else 1
    parquet_sink(reduce(updates), _delta_path(root, version))
    bases = [b for b in _bases(spark, root) if b < version]
    pending = [d for d in _deltas(spark, root) if (bases[-1] if bases else 0) < d <= version]
    if len(pending) >= compact_every:
        parquet_sink(current(spark, root, upto=version, bases_before=version, reduce=reduce), _base_path(root, version))
    return current(spark, root, upto=version, reduce=reduce)


def merge_history(spark: SparkSession, root: str, updates: DataFrame, version: int | None = None,
                  compact_every: int = 8) -> DataFrame:
    """Merge records into the stored history and return it with the period of every state.
    Late records take their place between the states already stored."""
    return with_periods(merge_latest(spark, root, updates, version, compact_every, reduce=latest_states))
