"""DuckDB SQL stating what the cover survey reports return, used to test them."""

from tabprep.plans.campaign_sql import lenient_int_sql, present_sql

_NUMERIC = (
    "Elevation", "Aspect", "Slope", "Horizontal_Distance_To_Hydrology", "Vertical_Distance_To_Hydrology",
    "Horizontal_Distance_To_Roadways", "Hillshade_9am", "Hillshade_Noon", "Hillshade_3pm",
    "Horizontal_Distance_To_Fire_Points",
)
_FLAGS = tuple(f"Wilderness_Area{i}" for i in range(1, 5)) + tuple(f"Soil_Type{i}" for i in range(1, 41))
_MODEL_FLAGS = tuple(f"Wilderness_Area{i}" for i in range(1, 5)) + tuple(
    f"Soil_Type{i}" for i in range(1, 41) if i not in (7, 8, 15, 25)
)
_LABELS = "('1', '2', '3', '4', '5', '6', '7')"

CAST_COVER_INTS_SQL = " UNION ALL ".join(
    f"SELECT '{src}' AS source, Id, " + ", ".join(f"{lenient_int_sql(c)} AS {c}" for c in _NUMERIC) + f" FROM {tbl}"
    for src, tbl in (("train", "cover_train"), ("test", "cover_test"))
)

COVER_CLASS_BALANCE_SQL = f"""
SELECT {present_sql('Cover_Type')} AS Cover_Type, count(*) AS count FROM cover_train
GROUP BY 1 ORDER BY count DESC, Cover_Type NULLS FIRST
"""

COVER_FLAG_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {present_sql(c)} AS value, count(*) AS count FROM cover_train GROUP BY 2"
    for c in _FLAGS
)

ELEVATION_HISTOGRAM_SQL = f"""
SELECT {lenient_int_sql('Elevation')} AS Elevation, count(*) AS count FROM cover_train GROUP BY 1
ORDER BY Elevation NULLS FIRST
"""

COVER_NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
        max(v) AS max FROM (SELECT {lenient_int_sql(c)} AS v FROM cover_train) t"""
    for c in _NUMERIC
)

COVER_DUPLICATE_IDS_SQL = """
WITH t AS (SELECT Id, count(*) AS train_rows, count(DISTINCT cover_train::VARCHAR) = 1 AS identical
           FROM cover_train GROUP BY Id),
     s AS (SELECT Id, count(*) AS test_rows FROM cover_test GROUP BY Id)
SELECT t.Id, train_rows, coalesce(test_rows, 0) AS test_rows, identical
FROM t LEFT JOIN s ON t.Id = s.Id
WHERE train_rows > 1 OR coalesce(test_rows, 0) > 0
"""


def _flag_check(src: str, tbl: str) -> str:
    w = " + ".join(f"coalesce(CAST({c} = '1' AS INTEGER), 0)" for c in _FLAGS[:4])
    s = " + ".join(f"coalesce(CAST({c} = '1' AS INTEGER), 0)" for c in _FLAGS[4:])
    m = " + ".join(f"CAST({present_sql(c)} IS NULL AS INTEGER)" for c in _FLAGS)
    return f"SELECT '{src}' AS source, Id, {w} AS wilderness_ones, {s} AS soil_ones, {m} AS missing FROM {tbl}"


COVER_FLAG_CONSISTENCY_SQL = f"""
SELECT * FROM ({_flag_check('train', 'cover_train')} UNION ALL {_flag_check('test', 'cover_test')}) t
WHERE wilderness_ones <> 1 OR soil_ones <> 1 OR missing > 0
"""

COVER_LABEL_DICTIONARY_SQL = f"""
SELECT Cover_Type AS label, CAST(row_number() OVER (ORDER BY count(*) DESC, Cover_Type) - 1 AS INTEGER)
       AS class_index, count(*) AS count
FROM cover_train WHERE Cover_Type IN {_LABELS} GROUP BY Cover_Type
"""


def _flag_index(c: str) -> str:
    return f"""
SELECT '{c}' AS column_name, value, CAST(row_number() OVER (ORDER BY count(*) DESC, value) - 1 AS INTEGER) AS index,
       count(*) AS count
FROM (SELECT {present_sql(c)} AS value FROM cover_train WHERE Cover_Type IN {_LABELS}) t
WHERE value IS NOT NULL GROUP BY value
UNION ALL
SELECT '{c}', NULL, CAST(count(DISTINCT value) AS INTEGER), count(*) FILTER (WHERE value IS NULL)
FROM (SELECT {present_sql(c)} AS value FROM cover_train WHERE Cover_Type IN {_LABELS}) t
"""


COVER_FLAG_INDEX_SQL = " UNION ALL ".join(f"({_flag_index(c)})" for c in _MODEL_FLAGS)

RULE_ACCURACY_SQL = f"""
SELECT count(*) AS rows, sum(CAST(pred = Cover_Type AS INTEGER)) AS correct,
       sum(CAST(pred = Cover_Type AS INTEGER)) / count(*) AS accuracy
FROM (SELECT Cover_Type, CASE WHEN e IS NULL THEN '2' WHEN e >= 3050 THEN '1' WHEN e >= 2600 THEN '2' ELSE '3' END
             AS pred
      FROM (SELECT Cover_Type, {lenient_int_sql('Elevation')} AS e FROM cover_train WHERE Cover_Type IN {_LABELS}) t)
"""

_SURVEY_COLUMNS = [*_NUMERIC, *_FLAGS]
_SURVEY_VALUES = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, side, {lenient_int_sql(c)} AS x FROM cells" for c in _SURVEY_COLUMNS
)
COVER_DRIFT_REPORT_SQL = f"""
WITH cells AS (
  SELECT 'train' AS side, {', '.join(_SURVEY_COLUMNS)} FROM (SELECT DISTINCT ON (Id) * FROM cover_train) t
  UNION ALL SELECT 'test', {', '.join(_SURVEY_COLUMNS)} FROM cover_test),
readings AS ({_SURVEY_VALUES}),
shares AS (
  SELECT v.column_name, v.x,
         avg(CAST(r.x <= v.x AS INTEGER)) FILTER (WHERE side = 'train') AS train_share,
         avg(CAST(r.x <= v.x AS INTEGER)) FILTER (WHERE side = 'test') AS test_share
  FROM (SELECT DISTINCT column_name, x FROM readings WHERE x IS NOT NULL) v
  JOIN readings r ON r.column_name = v.column_name AND r.x IS NOT NULL
  GROUP BY v.column_name, v.x)
SELECT column_name,
       avg(CAST(x IS NULL AS INTEGER)) FILTER (WHERE side = 'train') AS train_missing,
       avg(CAST(x IS NULL AS INTEGER)) FILTER (WHERE side = 'test') AS test_missing,
       (SELECT max(abs(train_share - test_share)) FROM shares s WHERE s.column_name = readings.column_name) AS max_gap
FROM readings GROUP BY column_name
"""
