"""DuckDB SQL stating what the campaign jobs return, used to test them.

The raw tables are visible as views under their own names.  Shared fragments restate
the cleaning rules: the missing-value token, the lenient integer read and the UTC
epoch arithmetic.
"""


def present_sql(col: str) -> str:
    """NULL for NULL, empty or the missing-value token ``false``."""
    return f"nullif(nullif({col}, ''), 'false')"


def lenient_int_sql(col: str) -> str:
    """Integer part of a whole-string ``[+-]digits[.digits]`` value, NULL otherwise."""
    return f"try_cast(nullif(regexp_extract({col}, '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1), '') AS INTEGER)"


def epoch_text_sql(expr: str) -> str:
    return f"strftime(epoch_ms(CAST({expr} AS BIGINT) * 1000), '%Y-%m-%d %H:%M:%S')"


def day_number_sql(expr: str) -> str:
    return f"CAST(floor(CAST({expr} AS BIGINT) / 86400.0) AS BIGINT)"


def hours_sql(start: str, end: str) -> str:
    d = f"(CAST({end} AS BIGINT) - CAST({start} AS BIGINT))"
    return f"(sign({d}) * ((abs({d}) * 5 + 9) // 18) / 1000.0)"


# Every raw record with the derived columns of the cleaning, before filtering.
CAMPAIGN_FEATURES_SQL = f"""
SELECT
  {present_sql('project_id')} AS project_id,
  lower({present_sql('name')}) AS name,
  lower({present_sql('"desc"')}) AS "desc",
  {lenient_int_sql('goal')} AS goal,
  lower({present_sql('keywords')}) AS keywords,
  {lenient_int_sql('final_status')} AS final_status,
  coalesce({present_sql('country')}, {present_sql('currency')}) AS country2,
  CASE WHEN length({present_sql('currency')}) = 3 THEN {present_sql('currency')} END AS currency2,
  {epoch_text_sql(lenient_int_sql('deadline'))} AS deadline2,
  {epoch_text_sql(lenient_int_sql('created_at'))} AS created_at2,
  {epoch_text_sql(lenient_int_sql('launched_at'))} AS launched_at2,
  CAST({day_number_sql(lenient_int_sql('deadline'))} - {day_number_sql(lenient_int_sql('launched_at'))} AS INTEGER)
    AS days_campaign,
  {hours_sql(lenient_int_sql('created_at'), lenient_int_sql('launched_at'))} AS hours_prepa,
  concat_ws(' ', lower({present_sql('name')}), lower({present_sql('"desc"')}), lower({present_sql('keywords')}))
    AS text
FROM campaigns
"""

PREPARED_CAMPAIGNS_SQL = f"""
SELECT * FROM ({CAMPAIGN_FEATURES_SQL}) f
WHERE days_campaign >= 0 AND hours_prepa >= 0 AND goal > 0 AND final_status IN (0, 1)
"""

SUCCESS_RATE_BY_COUNTRY_SQL = f"""
SELECT country2, count(*) AS campaigns, CAST(sum(final_status) AS BIGINT) AS successes,
       sum(final_status) / count(*) AS success_rate, avg(goal) AS avg_goal
FROM ({PREPARED_CAMPAIGNS_SQL}) p GROUP BY country2 ORDER BY campaigns DESC, country2 NULLS FIRST
"""

CAMPAIGN_DURATION_HISTOGRAM_SQL = f"""
SELECT days_campaign, count(*) AS campaigns, avg(CAST(final_status = 1 AS INTEGER)) AS success_rate
FROM ({PREPARED_CAMPAIGNS_SQL}) p GROUP BY days_campaign ORDER BY days_campaign
"""

GOAL_BY_STATUS_SQL = f"""
SELECT final_status, count(*) AS campaigns, avg(goal) AS avg_goal, min(goal) AS min_goal, max(goal) AS max_goal,
       avg(days_campaign) AS avg_days, avg(hours_prepa) AS avg_hours_prepa
FROM ({PREPARED_CAMPAIGNS_SQL}) p GROUP BY final_status ORDER BY final_status
"""

CAMPAIGN_PREVIEW_SQL = f"""
SELECT * FROM ({PREPARED_CAMPAIGNS_SQL}) p
ORDER BY project_id NULLS FIRST, name NULLS FIRST, "desc" NULLS FIRST, goal NULLS FIRST, keywords NULLS FIRST,
  final_status NULLS FIRST, country2 NULLS FIRST, currency2 NULLS FIRST, deadline2 NULLS FIRST,
  created_at2 NULLS FIRST, launched_at2 NULLS FIRST, days_campaign NULLS FIRST, hours_prepa NULLS FIRST,
  text NULLS FIRST
LIMIT 20
"""

CAMPAIGN_SHAPE_SQL = "SELECT count(*) AS row_count, 15 AS column_count FROM campaigns"

CAST_CAMPAIGN_INTS_SQL = f"""
SELECT project_id, exported_at,
  {lenient_int_sql('goal')} AS goal, {lenient_int_sql('deadline')} AS deadline,
  {lenient_int_sql('state_changed_at')} AS state_changed_at, {lenient_int_sql('created_at')} AS created_at,
  {lenient_int_sql('launched_at')} AS launched_at, {lenient_int_sql('backers_count')} AS backers_count,
  {lenient_int_sql('final_status')} AS final_status
FROM campaigns
"""

CAMPAIGN_TIME_FEATURES_SQL = f"""
SELECT project_id, exported_at,
  {epoch_text_sql(lenient_int_sql('deadline'))} AS deadline2,
  {epoch_text_sql(lenient_int_sql('created_at'))} AS created_at2,
  {epoch_text_sql(lenient_int_sql('launched_at'))} AS launched_at2,
  CAST({day_number_sql(lenient_int_sql('deadline'))} - {day_number_sql(lenient_int_sql('launched_at'))} AS INTEGER)
    AS days_campaign,
  {hours_sql(lenient_int_sql('created_at'), lenient_int_sql('launched_at'))} AS hours_prepa
FROM campaigns
"""

REPAIR_COUNTRY_CURRENCY_SQL = f"""
SELECT project_id, exported_at,
  coalesce({present_sql('country')}, {present_sql('currency')}) AS country2,
  CASE WHEN length({present_sql('currency')}) = 3 THEN {present_sql('currency')} END AS currency2
FROM campaigns
"""

CAMPAIGN_FILL_DEFAULTS_SQL = f"""
SELECT project_id, exported_at, coalesce(goal, -1) AS goal, coalesce(days_campaign, -1) AS days_campaign,
       coalesce(hours_prepa, -1.0) AS hours_prepa
FROM (
  SELECT project_id, exported_at, {lenient_int_sql('goal')} AS goal,
    CAST({day_number_sql(lenient_int_sql('deadline'))} - {day_number_sql(lenient_int_sql('launched_at'))} AS INTEGER)
      AS days_campaign,
    {hours_sql(lenient_int_sql('created_at'), lenient_int_sql('launched_at'))} AS hours_prepa
  FROM campaigns) t
"""

STATUS_FILTER_SQL = f"""
SELECT project_id, exported_at, {lenient_int_sql('final_status')} AS final_status FROM campaigns
WHERE {lenient_int_sql('final_status')} = 0 OR {lenient_int_sql('final_status')} = 1
"""

FINAL_STATUS_COUNTS_SQL = f"""
SELECT {lenient_int_sql('final_status')} AS final_status, count(*) AS count FROM campaigns
GROUP BY 1 ORDER BY count DESC, final_status NULLS FIRST
"""

COUNTRY_CURRENCY_PAIRS_SQL = f"""
SELECT {present_sql('country')} AS country, {present_sql('currency')} AS currency, count(*) AS count
FROM campaigns GROUP BY 1, 2 ORDER BY count DESC, country NULLS FIRST, currency NULLS FIRST
"""

REPAIRED_COUNTRY_CURRENCY_PAIRS_SQL = f"""
SELECT country2, currency2, count(*) AS count FROM ({REPAIR_COUNTRY_CURRENCY_SQL}) r
GROUP BY 1, 2 ORDER BY count DESC, country2 NULLS FIRST, currency2 NULLS FIRST
"""

CURRENCY_WHERE_COUNTRY_MISSING_SQL = f"""
SELECT {present_sql('currency')} AS currency, count(*) AS count FROM campaigns
WHERE {present_sql('country')} IS NULL GROUP BY 1 ORDER BY count DESC, currency NULLS FIRST
"""

DISTINCT_DEADLINES_SQL = f"SELECT DISTINCT {lenient_int_sql('deadline')} AS deadline FROM campaigns"

CAMPAIGN_NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev,
        min(v) AS min, max(v) AS max FROM (SELECT {lenient_int_sql(c)} AS v FROM campaigns) t"""
    for c in ("goal", "backers_count", "final_status")
)

CAMPAIGN_STRING_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count,
        avg(CASE WHEN regexp_matches(v, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                 THEN CAST(v AS DOUBLE) END) AS mean,
        stddev_samp(CASE WHEN regexp_matches(v, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                 THEN CAST(v AS DOUBLE) END) AS stddev,
        min(v COLLATE "binary") AS min, max(v COLLATE "binary") AS max
        FROM (SELECT {present_sql(c)} AS v FROM campaigns) t"""
    for c in ("disable_communication", "country", "currency")
)

_INT_COLUMNS = ("goal", "deadline", "state_changed_at", "created_at", "launched_at", "backers_count", "final_status")
_STRING_COLUMNS = ("project_id", "name", "desc", "keywords", "disable_communication", "country", "currency")
_ORDER = ("project_id", "name", "desc", "goal", "keywords", "disable_communication", "country", "currency",
          "deadline", "state_changed_at", "created_at", "launched_at", "backers_count", "final_status", "exported_at")


def _schema_profile_row(i: int, c: str) -> str:
    q = f'"{c}"'
    if c in _INT_COLUMNS:
        kind, expr = "int", lenient_int_sql(q)
    elif c == "exported_at":
        kind, expr = "timestamp", q
    else:
        kind, expr = "string", present_sql(q)
    return (f"SELECT {i + 1} AS position, '{c}' AS column_name, '{kind}' AS data_type, "
            f"count({expr}) AS non_null FROM campaigns")


CAMPAIGN_SCHEMA_PROFILE_SQL = " UNION ALL ".join(_schema_profile_row(i, c) for i, c in enumerate(_ORDER))

CAMPAIGN_VALUE_COUNTS_SQL = " UNION ALL ".join(
    [
        f"SELECT '{c}' AS column_name, {present_sql(c)} AS value, count(*) AS count FROM campaigns GROUP BY 2"
        for c in ("disable_communication", "country", "currency")
    ]
    + [
        f"SELECT '{c}' AS column_name, CAST({lenient_int_sql(c)} AS VARCHAR) AS value, count(*) AS count "
        f"FROM campaigns GROUP BY 2"
        for c in ("state_changed_at", "backers_count")
    ]
)

KEYWORD_TERM_COUNTS_SQL = f"""
SELECT term, count(*) AS count, count(DISTINCT project_id) AS campaigns FROM (
  SELECT project_id, unnest(string_split(lower({present_sql('keywords')}), '-')) AS term
  FROM campaigns WHERE {present_sql('keywords')} IS NOT NULL) t
WHERE term <> '' GROUP BY term
"""

DESC_QUOTE_REPAIR_SQL = """
SELECT project_id, exported_at, regexp_replace("desc", '[^\\n]"{2,}', ' ', 'g') AS desc_repaired FROM campaigns
"""

PREPARE_CAMPAIGNS_DRAFT_SQL = f"""
SELECT {present_sql('project_id')} AS project_id, {present_sql('name')} AS name, {present_sql('"desc"')} AS "desc",
  {present_sql('goal')} AS goal, {present_sql('keywords')} AS keywords, {present_sql('country')} AS country,
  {present_sql('currency')} AS currency, {lenient_int_sql('final_status')} AS final_status,
  coalesce({present_sql('country')}, {present_sql('currency')}) AS country2,
  CASE WHEN length({present_sql('currency')}) = 3 THEN {present_sql('currency')} END AS currency2,
  coalesce(CAST(trunc((CAST({lenient_int_sql('deadline')} AS BIGINT) - {lenient_int_sql('launched_at')}) / 86400.0)
           AS INTEGER), -1) AS days_campaign,
  coalesce(CAST(trunc((CAST({lenient_int_sql('created_at')} AS BIGINT) - {lenient_int_sql('launched_at')}) / 3600.0)
           AS INTEGER), -1) AS hours_prepa,
  concat_ws(' ', coalesce({present_sql('name')}, 'null'), coalesce({present_sql('"desc"')}, 'null'),
            coalesce({present_sql('keywords')}, 'null')) AS text
FROM campaigns
WHERE {lenient_int_sql('goal')} > 0 AND {lenient_int_sql('final_status')} IN (0, 1)
"""

CAMPAIGN_ROW_VALIDATION_SQL = f"""
SELECT * FROM (
  SELECT c.*, list_filter([
      CASE WHEN NOT coalesce({lenient_int_sql('c.goal')} > 0, false) THEN 'goal_invalid' END,
      CASE WHEN {lenient_int_sql('c.created_at')} IS NULL OR {lenient_int_sql('c.launched_at')} IS NULL
                OR {lenient_int_sql('c.deadline')} IS NULL THEN 'time_missing' END,
      CASE WHEN coalesce({hours_sql(lenient_int_sql('c.created_at'), lenient_int_sql('c.launched_at'))} < 0, false)
           THEN 'prep_negative' END,
      CASE WHEN coalesce({day_number_sql(lenient_int_sql('c.deadline'))}
                         < {day_number_sql(lenient_int_sql('c.launched_at'))}, false) THEN 'duration_negative' END,
      CASE WHEN NOT coalesce({lenient_int_sql('c.final_status')} IN (0, 1), false) THEN 'status_invalid' END],
      lambda x: x IS NOT NULL) AS reasons
  FROM campaigns c) t
WHERE len(reasons) > 0
"""

SUCCESS_RATE_BY_GOAL_BAND_SQL = f"""
SELECT CAST(length(CAST(goal AS VARCHAR)) - 1 AS INTEGER) AS goal_band, count(*) AS campaigns,
       CAST(sum(final_status) AS BIGINT) AS successes, sum(final_status) / count(*) AS success_rate,
       avg(goal) AS avg_goal
FROM ({PREPARED_CAMPAIGNS_SQL}) p GROUP BY 1 ORDER BY 1
"""

CAMPAIGN_COPY_COUNTS_SQL = """
SELECT project_id, exported_at, count(*) AS rows FROM campaigns GROUP BY 1, 2 HAVING count(*) > 1
"""

CAMPAIGN_CODE_REPAIR_SQL = r"""
WITH found AS (
    SELECT project_id, exported_at,
           coalesce(nullif(upper(regexp_extract(country, '^ *([A-Za-z]{2}) *\z', 1)), ''),
                    nullif(upper(regexp_extract(currency, '^ *([A-Za-z]{2}) *\z', 1)), '')) AS country,
           nullif(upper(regexp_extract(currency, '^ *([A-Za-z]{3}) *\z', 1)), '') AS currency
    FROM campaigns),
learnt AS (SELECT DISTINCT * FROM found WHERE country IS NOT NULL AND currency IS NOT NULL),
pairs AS (
    SELECT country, currency, count(*) AS n, sum(count(*)) OVER (PARTITION BY country) AS n_country,
           sum(count(*)) OVER (PARTITION BY currency) AS n_currency
    FROM learnt GROUP BY country, currency),
by_country AS (SELECT country AS code, currency AS implied FROM pairs WHERE n * 100 >= 95 * n_country),
by_currency AS (SELECT currency AS code, country AS implied FROM pairs WHERE n * 100 >= 95 * n_currency)
SELECT project_id, exported_at, coalesce(country, k.implied) AS country, coalesce(currency, c.implied) AS currency,
       country IS NULL AND k.implied IS NOT NULL AS country_learnt,
       currency IS NULL AND c.implied IS NOT NULL AS currency_learnt
FROM found LEFT JOIN by_country c ON country = c.code LEFT JOIN by_currency k ON currency = k.code
"""
