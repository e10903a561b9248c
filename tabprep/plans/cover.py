"""Land-cover survey jobs: integer reads, profiles and data checks of survey cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.functions.values import lenient_int, present
from tabprep.operators import evaluation, features, profiling, sketches, tuning
from tabprep.sources.tables import read_cover_test, read_cover_train

# The ten numeric survey columns, in table order.
NUMERIC_COLUMNS = [
    "Elevation",
    "Aspect",
    "Slope",
    "Horizontal_Distance_To_Hydrology",
    "Vertical_Distance_To_Hydrology",
    "Horizontal_Distance_To_Roadways",
    "Hillshade_9am",
    "Hillshade_Noon",
    "Hillshade_3pm",
    "Horizontal_Distance_To_Fire_Points",
]
WILDERNESS_COLUMNS = [f"Wilderness_Area{i}" for i in range(1, 5)]
SOIL_COLUMNS = [f"Soil_Type{i}" for i in range(1, 41)]
FLAG_COLUMNS = WILDERNESS_COLUMNS + SOIL_COLUMNS
# Soil types left out of the cover model's vector: never or almost never set.
UNUSED_SOIL_TYPES = (7, 8, 15, 25)
MODEL_FLAG_COLUMNS = WILDERNESS_COLUMNS + [f"Soil_Type{i}" for i in range(1, 41) if i not in UNUSED_SOIL_TYPES]
# Flags of the hand-picked twenty-feature variant, in vector order.
SELECTED_FLAG_COLUMNS = [
    "Wilderness_Area1",
    "Wilderness_Area3",
    "Wilderness_Area4",
    "Soil_Type3",
    "Soil_Type4",
    "Soil_Type10",
    "Soil_Type30",
    "Soil_Type38",
    "Soil_Type39",
    "Soil_Type40",
]
# Valid cover type labels.
COVER_LABELS = ["1", "2", "3", "4", "5", "6", "7"]
FOLD_SEED = 7
ELEVATION_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def labelled(train: DataFrame) -> DataFrame:
    """Training cells whose Cover_Type is exactly one of the seven labels."""
    return train.filter(F.col("Cover_Type").isin(*COVER_LABELS))


def cell_folds(train: DataFrame, k: int = 3, seed: int = FOLD_SEED) -> DataFrame:
    """Labelled cells with a fold 1..k that depends only on the seed and the row."""
    return tuning.with_folds(labelled(train), k, seed, cols=train.columns)


def _cast_cells(df: DataFrame, source: str) -> DataFrame:
    return df.select(F.lit(source).alias("source"), "Id", *[lenient_int(c).alias(c) for c in NUMERIC_COLUMNS])


def cast_cover_ints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cast_cells(read_cover_train(spark, tables_dir), "train").unionByName(
        _cast_cells(read_cover_test(spark, tables_dir), "test")
    )


def cover_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = read_cover_train(spark, tables_dir)
    return profiling.value_counts(train, present("Cover_Type"), "Cover_Type").orderBy(
        F.desc("count"), F.asc_nulls_first("Cover_Type")
    )


def cover_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = read_cover_train(spark, tables_dir)
    return profiling.long_value_counts(train, {c: present(c) for c in FLAG_COLUMNS})


def elevation_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = read_cover_train(spark, tables_dir)
    return profiling.value_counts(train, lenient_int("Elevation"), "Elevation").orderBy(F.asc_nulls_first("Elevation"))


def cover_numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = read_cover_train(spark, tables_dir)
    return profiling.numeric_summary(train, {c: lenient_int(c) for c in NUMERIC_COLUMNS})


def cover_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered more than once in training or present in both tables.

    ``identical`` compares the smallest and largest whole row per Id, which is exact
    and needs no shuffle of the rows beyond the per-Id aggregate.
    """
    train = read_cover_train(spark, tables_dir)
    test = read_cover_test(spark, tables_dir)
    row = F.struct(*[F.col(c) for c in train.columns])
    t = train.groupBy("Id").agg(
        F.count(F.lit(1)).alias("train_rows"), F.min(row).eqNullSafe(F.max(row)).alias("identical")
    )
    s = test.groupBy("Id").agg(F.count(F.lit(1)).alias("test_rows"))
    both = t.join(s, "Id", "left")
    return both.select(
        "Id", "train_rows", F.coalesce("test_rows", F.lit(0)).alias("test_rows"), "identical"
    ).filter((F.col("train_rows") > 1) | (F.col("test_rows") > 0))


def _flag_checks(df: DataFrame, source: str) -> DataFrame:
    def ones(cols):
        return sum(F.coalesce((F.col(c) == "1").cast("int"), F.lit(0)) for c in cols)

    missing = sum(present(c).isNull().cast("int") for c in FLAG_COLUMNS)
    return df.select(
        F.lit(source).alias("source"),
        "Id",
        ones(WILDERNESS_COLUMNS).alias("wilderness_ones"),
        ones(SOIL_COLUMNS).alias("soil_ones"),
        missing.alias("missing"),
    )


def cover_flag_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _flag_checks(read_cover_train(spark, tables_dir), "train").unionByName(
        _flag_checks(read_cover_test(spark, tables_dir), "test")
    )
    return rows.filter((F.col("wilderness_ones") != 1) | (F.col("soil_ones") != 1) | (F.col("missing") > 0))


def _column_values(cells: DataFrame, side: str) -> DataFrame:
    pairs = [F.struct(F.lit(c).alias("column_name"), lenient_int(c).alias("value")) for c in NUMERIC_COLUMNS + FLAG_COLUMNS]
    return cells.select(F.lit(side).alias("side"), F.inline(F.array(*pairs)))


def cover_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far training and test cells differ in each survey column.

    ``max_gap`` is the largest distance between the two cumulative distributions
    (Kolmogorov-Smirnov).  Values are counted first, so the running sums go over distinct
    values, not cells; copies of a training cell count once.
    """
    train = _column_values(read_cover_train(spark, tables_dir).dropDuplicates(["Id"]), "train")
    counts = train.union(_column_values(read_cover_test(spark, tables_dir), "test")).groupBy("column_name", "value").agg(
        F.count_if(F.col("side") == "train").alias("train"), F.count_if(F.col("side") == "test").alias("test")
    )
    missing = F.col("value").isNull()
    whole = Window.partitionBy("column_name", missing)

    def share_up_to(side: str) -> Column:
        return F.try_divide(F.sum(side).over(whole.orderBy("value")), F.sum(side).over(whole))

    def missing_share(side: str) -> Column:
        return F.try_divide(F.sum(F.when(missing, F.col(side)).otherwise(0)), F.sum(side)).alias(f"{side}_missing")

    gaps = counts.withColumn("gap", F.when(~missing, F.abs(share_up_to("train") - share_up_to("test"))))
    return gaps.groupBy("column_name").agg(missing_share("train"), missing_share("test"), F.max("gap").alias("max_gap"))


def label_dictionary(train: DataFrame) -> DataFrame:
    """Cover label to class index by frequency (ties by label), with row counts."""
    idx = features.frequency_index(labelled(train), {"Cover_Type": F.col("Cover_Type")})
    return idx.filter(F.col("value").isNotNull()).select(
        F.col("value").alias("label"), F.col("index").alias("class_index"), "count"
    )


def cover_label_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_dictionary(read_cover_train(spark, tables_dir))


def cover_flag_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = labelled(read_cover_train(spark, tables_dir))
    return features.frequency_index(train, {c: present(c) for c in MODEL_FLAG_COLUMNS})


def cover_fold_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_folds(read_cover_train(spark, tables_dir)).select("Id", "fold")


def approx_elevation_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = read_cover_train(spark, tables_dir)
    qs = train.agg(sketches.approx_quantiles(lenient_int("Elevation"), ELEVATION_QUANTILES).alias("v"))
    levels = F.array(*[F.lit(q) for q in ELEVATION_QUANTILES])
    return qs.select(F.posexplode("v").alias("i", "elevation")).select(
        F.element_at(levels, F.col("i") + 1).cast("double").alias("q"), F.col("elevation").cast("int")
    )


def elevation_rule(elevation) -> "F.Column":
    """Stand-in cover prediction from elevation alone, used to check metrics exactly."""
    return (
        F.when(elevation.isNull(), "2")
        .when(elevation >= 3050, "1")
        .when(elevation >= 2600, "2")
        .otherwise("3")
    )


def rule_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = labelled(read_cover_train(spark, tables_dir))
    scored = train.select("Cover_Type", elevation_rule(lenient_int("Elevation")).alias("prediction"))
    return evaluation.accuracy(scored, "Cover_Type", "prediction")
