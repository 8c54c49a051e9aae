"""Reference SQL (DuckDB dialect) for statistics and rule-based evaluation.

The seeded splits, folds and the random baseline have no SQL here: their
row choice follows a hash of the seed, so they are checked by properties.
"""

from pregao.plans.training_sql import TRAINING_CTES

# Training columns in long form, the label included as a column.
_COLUMNS_CTE = """,
columns_long AS (
  SELECT ticker, period_end, feature AS col, value FROM training
  UNION ALL
  SELECT DISTINCT ticker, period_end, 'decision', CAST(decision AS DOUBLE) FROM training
)
"""

CORRELATION_MATRIX_SQL = "WITH " + TRAINING_CTES + _COLUMNS_CTE + """
SELECT a.col AS col_a, b.col AS col_b,
       CASE WHEN stddev_pop(a.value) = 0 OR stddev_pop(b.value) = 0 THEN NULL
            WHEN a.col = b.col THEN 1.0
            ELSE covar_pop(a.value, b.value) / (stddev_pop(a.value) * stddev_pop(b.value)) END AS corr
FROM columns_long a JOIN columns_long b USING (ticker, period_end)
GROUP BY a.col, b.col
"""

CORRELATED_PAIRS_SQL = "SELECT col_a, col_b, abs(corr) AS abs_corr FROM (" + CORRELATION_MATRIX_SQL + """)
WHERE col_a < col_b AND abs(corr) > 0.8
"""

STANDARDIZE_FEATURES_SQL = "WITH " + TRAINING_CTES + """
SELECT t.ticker, t.period_end, t.feature,
       CASE WHEN s.sd > 0 THEN (t.value - s.mean) / s.sd ELSE 0.0 END AS value, t.decision
FROM training t
JOIN (SELECT feature, avg(value) AS mean, stddev_pop(value) AS sd FROM training GROUP BY feature) s USING (feature)
"""

DATE_BASED_SPLIT_SQL = "WITH " + TRAINING_CTES + """
SELECT DISTINCT ticker, period_end,
       CASE WHEN period_end < DATE '2019-07-01' THEN 'train' ELSE 'test' END AS part
FROM training
"""

_PREDICTIONS_CTE = """,
training_rows AS (SELECT DISTINCT ticker, period_end, decision FROM training),
revenue AS (
  SELECT ticker, period_end, value FROM training WHERE feature = 'Receita Líquida de Vendas e Serviços'
),
predictions AS (
  SELECT r.ticker, r.period_end, r.decision AS actual,
         CASE WHEN v.value > 0 THEN 2 ELSE 0 END AS predicted
  FROM training_rows r LEFT JOIN revenue v USING (ticker, period_end)
),
counts AS (
  SELECT count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS n00,
         count(*) FILTER (WHERE actual = 0 AND predicted = 2) AS n02,
         count(*) FILTER (WHERE actual = 2 AND predicted = 0) AS n20,
         count(*) FILTER (WHERE actual = 2 AND predicted = 2) AS n22
  FROM predictions
),
per_class AS (
  SELECT '0' AS label, n00 AS tp, n00 + n20 AS predicted_n, n00 + n02 AS support FROM counts
  UNION ALL
  SELECT '2', n22, n02 + n22, n20 + n22 FROM counts
),
ratios AS (
  SELECT label, support,
         CASE WHEN predicted_n > 0 THEN tp / predicted_n ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall
  FROM per_class
),
scores AS (
  SELECT label, precision, recall,
         CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
         support
  FROM ratios
)
"""

CONFUSION_MATRIX_SQL = "WITH " + TRAINING_CTES + _PREDICTIONS_CTE + """
SELECT g.actual, g.predicted, coalesce(c.rows, 0) AS rows
FROM (SELECT * FROM (VALUES (0, 0), (0, 2), (2, 0), (2, 2)) AS v(actual, predicted)) g
LEFT JOIN (SELECT actual, predicted, count(*) AS rows FROM predictions GROUP BY actual, predicted) c
  USING (actual, predicted)
"""

CLASSIFICATION_REPORT_SQL = "WITH " + TRAINING_CTES + _PREDICTIONS_CTE + """
SELECT label, precision, recall, f1, support FROM scores
UNION ALL
SELECT 'accuracy', NULL, NULL, (n00 + n22) / (n00 + n02 + n20 + n22), n00 + n02 + n20 + n22 FROM counts
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM scores
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support) FROM scores
"""

BUY_PRECISION_SQL = "WITH " + TRAINING_CTES + _PREDICTIONS_CTE + """
SELECT n02 + n22 AS predicted_buys, n22 AS true_buys,
       CASE WHEN n02 + n22 > 0 THEN n22 / (n02 + n22) ELSE 0.0 END AS precision
FROM counts
"""
