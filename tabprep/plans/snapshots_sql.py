"""DuckDB SQL stating what the current-state and export-timing jobs return."""

from tabprep.plans.campaign_sql import PREPARED_CAMPAIGNS_SQL, day_number_sql, hours_sql, lenient_int_sql, present_sql

LATEST_RECORDS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id
            ORDER BY {lenient_int_sql('state_changed_at')} DESC NULLS LAST, exported_at DESC) AS rn
  FROM campaigns) t
WHERE rn = 1
"""

CAMPAIGN_HISTORY_SQL = f"""
SELECT *, lead(valid_from) OVER (PARTITION BY project_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM (
  SELECT DISTINCT ON (project_id, valid_from) *, {lenient_int_sql('state_changed_at')} AS valid_from
  FROM campaigns ORDER BY project_id, valid_from, exported_at DESC) s
"""

LAUNCHES_PER_MONTH_SQL = f"""
SELECT strftime(epoch_ms(CAST({lenient_int_sql('launched_at')} AS BIGINT) * 1000), '%Y-%m') AS launch_month,
       count(*) AS projects,
       count(*) FILTER (WHERE {lenient_int_sql('final_status')} = 1) AS succeeded,
       CAST(coalesce(sum({lenient_int_sql('goal')}), 0) AS BIGINT) AS total_goal
FROM ({LATEST_RECORDS_SQL}) l GROUP BY 1 ORDER BY launch_month NULLS FIRST
"""

LATE_EXPORT_COUNTS_SQL = f"""
SELECT bucket, count(*) AS rows, count(DISTINCT project_id) AS projects FROM (
  SELECT project_id,
    CASE WHEN lag IS NULL THEN 'unreadable' WHEN lag < 0 THEN 'negative'
         WHEN floor(lag / 86400) = 0 THEN '0' WHEN floor(lag / 86400) = 1 THEN '1'
         WHEN floor(lag / 86400) <= 6 THEN '2-6' WHEN floor(lag / 86400) <= 29 THEN '7-29' ELSE '30+' END AS bucket
  FROM (SELECT project_id,
          CAST(floor(epoch_us(exported_at) / 1000000) AS BIGINT) - {lenient_int_sql('state_changed_at')} AS lag
        FROM campaigns) a) b
GROUP BY bucket
"""

EXACT_DISTINCT_PROJECTS_SQL = """
SELECT CAST(to_timestamp(floor(epoch_us(exported_at) / 1000000)) AT TIME ZONE 'UTC' AS DATE) AS export_date,
       count(DISTINCT project_id) AS projects
FROM campaigns GROUP BY 1
"""

CAMPAIGN_CATEGORY_INDEX_SQL = " UNION ALL ".join(
    f"""(SELECT '{c}' AS column_name, {c} AS value,
         CAST(row_number() OVER (ORDER BY count(*) DESC, {c} COLLATE "binary") - 1 AS INTEGER) AS index,
         count(*) AS count
       FROM ({PREPARED_CAMPAIGNS_SQL}) p WHERE {c} IS NOT NULL GROUP BY {c}
       UNION ALL
       SELECT '{c}', NULL, CAST(count(DISTINCT {c}) AS INTEGER), count(*) FILTER (WHERE {c} IS NULL)
       FROM ({PREPARED_CAMPAIGNS_SQL}) p)"""
    for c in ("country2", "currency2")
)

CAMPAIGN_LAUNCH_FEATURES_SQL = f"""
WITH projects AS (
  SELECT project_id, coalesce({present_sql('country')}, {present_sql('currency')}) AS country2,
         {lenient_int_sql('final_status')} AS won, {lenient_int_sql('launched_at')} AS launched,
         {lenient_int_sql('deadline')} AS ended
  FROM ({LATEST_RECORDS_SQL}) l
  WHERE {lenient_int_sql('goal')} > 0 AND {lenient_int_sql('final_status')} IN (0, 1)
    AND {day_number_sql(lenient_int_sql('deadline'))} >= {day_number_sql(lenient_int_sql('launched_at'))}
    AND {hours_sql(lenient_int_sql('created_at'), lenient_int_sql('launched_at'))} >= 0)
SELECT p.project_id, p.country2,
       count(*) FILTER (WHERE o.launched <= p.launched AND o.ended > p.launched) AS rivals,
       count(*) FILTER (WHERE o.ended <= p.launched) AS decided,
       avg(o.won) FILTER (WHERE o.ended <= p.launched) AS past_success_rate
FROM projects p LEFT JOIN projects o ON p.country2 IS NOT DISTINCT FROM o.country2 AND p.project_id != o.project_id
GROUP BY 1, 2
"""
