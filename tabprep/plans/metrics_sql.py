"""DuckDB SQL stating what the metric checks return."""

from tabprep.plans.campaign_sql import PREPARED_CAMPAIGNS_SQL

_RULE = f"""SELECT final_status, CASE WHEN days_campaign <= 30 THEN 1.0 ELSE 0.0 END AS prediction
            FROM ({PREPARED_CAMPAIGNS_SQL}) p"""

RULE_CONFUSION_COUNTS_SQL = f"""
SELECT final_status, prediction, count(*) AS count FROM ({_RULE}) r GROUP BY 1, 2
"""

RULE_WEIGHTED_F1_SQL = f"""
WITH cells AS (SELECT CAST(final_status AS DOUBLE) AS l, prediction AS p, count(*) AS n FROM ({_RULE}) r GROUP BY 1, 2),
     lab AS (SELECT l, sum(n) AS n_label, sum(CASE WHEN l = p THEN n ELSE 0 END) AS tp FROM cells GROUP BY l),
     pred AS (SELECT p, sum(n) AS n_pred FROM cells GROUP BY p),
     f AS (SELECT n_label, tp / n_label AS rec, CASE WHEN n_pred > 0 THEN tp / n_pred ELSE 0 END AS prec
           FROM lab LEFT JOIN pred ON lab.l = pred.p)
SELECT CAST(sum(n_label) AS BIGINT) AS rows,
       sum(n_label * CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END) / sum(n_label)
         AS weighted_f1
FROM f
"""

MAJORITY_BASELINE_METRICS_SQL = f"""
WITH c AS (SELECT 'campaign' AS model, CAST(final_status AS VARCHAR) AS label FROM ({PREPARED_CAMPAIGNS_SQL}) p
           UNION ALL
           SELECT 'cover', Cover_Type FROM cover_train WHERE Cover_Type IN ('1', '2', '3', '4', '5', '6', '7')),
     k AS (SELECT model, label, count(*) AS n FROM c GROUP BY 1, 2),
     t AS (SELECT model, sum(n) AS rows FROM k GROUP BY model),
     m AS (SELECT model, arg_min(label, (-n, label)) AS majority_label, max(n) AS n FROM k GROUP BY model)
SELECT m.model, majority_label, CAST(rows AS BIGINT) AS rows, n / rows AS accuracy,
       (n / rows) * 2 * (n / rows) / (n / rows + 1) AS weighted_f1
FROM m JOIN t ON m.model = t.model
"""
