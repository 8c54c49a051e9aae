"""Reference SQL (DuckDB dialect) for the reports on the screen."""

from pregao.plans.training_sql import TRAINING_CTES

SCREEN_COVERAGE_SQL = "WITH " + TRAINING_CTES + """,
listed AS (SELECT DISTINCT ticker FROM universe),
priced_periods AS (
  SELECT DISTINCT s.ticker, s.period_end FROM statements s
  JOIN quotes_typed q ON q.ticker = s.ticker AND q.quote_date = s.period_end
),
usable_periods AS (
  SELECT * FROM priced_periods
  WHERE period_end IN (SELECT index_date FROM market_index)
     OR period_end IN (SELECT period_end FROM priced_periods WHERE ticker = 'HAQJ3')
),
early AS (
  SELECT ticker,
         CASE WHEN ticker NOT IN (SELECT ticker FROM statements) THEN 'no_statements'
              WHEN ticker NOT IN (SELECT ticker FROM quotes_typed) THEN 'no_quotes'
              WHEN ticker NOT IN (SELECT ticker FROM complete) THEN 'incomplete_quotes' END AS lost,
         (SELECT count(DISTINCT period_end) FROM statements s WHERE s.ticker = l.ticker) AS statement_periods,
         (SELECT count(*) FROM priced_periods p WHERE p.ticker = l.ticker) AS priced_periods,
         (SELECT count(*) FROM usable_periods p WHERE p.ticker = l.ticker) AS usable
  FROM listed l
),
judged AS (
  SELECT *,
         CASE WHEN lost IS NOT NULL THEN lost
              WHEN NOT EXISTS (SELECT 1 FROM early WHERE ticker = 'HAQJ3' AND lost IS NULL) THEN 'no_anchor'
              WHEN ticker NOT IN (SELECT ticker FROM conformance WHERE missing = 0 AND extra = 0) THEN 'accounts_differ'
              WHEN priced_periods = 0 THEN 'no_priced_period'
              WHEN usable < 3 THEN 'too_few_periods' ELSE 'in_training' END AS status
  FROM early
)
SELECT ticker, status, statement_periods, priced_periods,
       CASE WHEN status = 'in_training' THEN usable - 2 ELSE 0 END AS training_periods
FROM judged
"""

FEATURE_DRIFT_SQL = "WITH " + TRAINING_CTES + """,
grown AS (
  SELECT period_end, feature, value FROM filled
  JOIN (SELECT ticker, min(period_end) AS first_end FROM filled GROUP BY ticker) USING (ticker)
  WHERE period_end > first_end
),
sides AS (
  SELECT p.period_end, g.feature, g.value, g.period_end = p.period_end AS fresh
  FROM (SELECT DISTINCT period_end FROM grown) p JOIN grown g ON g.period_end <= p.period_end
),
shares AS (
  SELECT period_end, feature,
         count(*) FILTER (WHERE fresh) OVER w AS new_up_to, count(*) FILTER (WHERE fresh) OVER a AS period_rows,
         count(*) FILTER (WHERE NOT fresh) OVER w AS old_up_to, count(*) FILTER (WHERE NOT fresh) OVER a AS earlier_rows
  FROM sides
  WINDOW a AS (PARTITION BY period_end, feature), w AS (PARTITION BY period_end, feature ORDER BY value)
)
SELECT period_end, feature, period_rows, earlier_rows,
       max(abs(new_up_to / period_rows - old_up_to / earlier_rows)) AS drift
FROM shares WHERE earlier_rows > 0
GROUP BY period_end, feature, period_rows, earlier_rows
"""
