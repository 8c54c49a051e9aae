"""Reference SQL (DuckDB dialect) for the training-set jobs.

``TRAINING_CTES`` continues :data:`pregao.plans.panel_sql.PANEL_CTES` from the
clean panel to the labelled, trimmed training rows.
"""

from pregao.plans.panel_sql import PANEL_CTES

TRAINING_CTES = PANEL_CTES + r""",
market_index AS (
  SELECT index_date, adj_close AS index_close FROM index_levels
  WHERE index_date BETWEEN DATE '2012-12-20' AND DATE '2021-04-20'
),
anchor_dates AS (SELECT DISTINCT period_end FROM clean WHERE ticker = 'HAQJ3'),
padded AS (
  SELECT index_date, index_close, false AS padded FROM market_index
  UNION ALL
  SELECT period_end, CAST(NULL AS DOUBLE), true FROM anchor_dates
  WHERE period_end NOT IN (SELECT index_date FROM market_index)
),
aligned AS (
  SELECT index_date,
         last_value(index_close IGNORE NULLS) OVER (ORDER BY index_date
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS index_close
  FROM padded
),
clean_pairs AS (SELECT DISTINCT ticker, period_end, adj_close FROM clean),
indexed AS (
  SELECT p.ticker, p.period_end, p.adj_close, a.index_close
  FROM clean_pairs p JOIN aligned a ON a.index_date = p.period_end
),
kept_panel AS (SELECT c.* FROM clean c JOIN indexed i USING (ticker, period_end)),
growth AS (
  SELECT ticker, period_end, account,
         CASE WHEN p IS NULL OR c IS NULL THEN NULL
              WHEN p < 0 AND c < 0 THEN (abs(p) - abs(c)) / abs(p)
              WHEN p < 0 THEN 1.0
              WHEN p = 0 AND c < 0 THEN -1.0
              WHEN p = 0 AND c = 0 THEN NULL
              WHEN p = 0 THEN 1.0
              WHEN c <= 0 THEN -1.0
              ELSE c / p - 1 END AS growth
  FROM (SELECT ticker, period_end, account, value AS c,
               lag(value) OVER (PARTITION BY ticker, account ORDER BY period_end) AS p
        FROM kept_panel)
),
returns AS (
  SELECT ticker, period_end,
         CASE WHEN adj_close <> 0 THEN lead(adj_close) OVER w / adj_close - 1 END AS stock_return,
         CASE WHEN index_close <> 0 THEN lead(index_close) OVER w / index_close - 1 END AS index_return
  FROM indexed WINDOW w AS (PARTITION BY ticker ORDER BY period_end)
),
labels AS (
  SELECT ticker, period_end, stock_return - index_return AS excess_return,
         CASE WHEN stock_return - index_return > 0 THEN 2
              WHEN stock_return - index_return >= -0.02 AND stock_return - index_return < 0 THEN 1
              ELSE 0 END AS decision
  FROM returns
),
growth_profile AS (
  SELECT account AS column_name, count(*) FILTER (WHERE growth IS NULL) AS nulls, count(*) AS total_rows
  FROM growth GROUP BY account
  UNION ALL SELECT 'stock_return', count(*) FILTER (WHERE stock_return IS NULL), count(*) FROM returns
  UNION ALL SELECT 'index_return', count(*) FILTER (WHERE index_return IS NULL), count(*) FROM returns
  UNION ALL SELECT 'excess_return', count(*) FILTER (WHERE excess_return IS NULL), count(*) FROM labels
  UNION ALL SELECT 'decision', count(*) FILTER (WHERE decision IS NULL), count(*) FROM labels
),
features AS (
  SELECT column_name AS feature FROM growth_profile
  WHERE NOT (3 * nulls > total_rows) AND column_name IN (SELECT account FROM clean)
),
filled AS (
  SELECT ticker, period_end, account AS feature, coalesce(growth, 0.0) AS value
  FROM growth WHERE account IN (SELECT feature FROM features)
),
trimmed AS (
  SELECT ticker, period_end FROM (
    SELECT ticker, period_end, lag(period_end) OVER w AS prev_end, lead(period_end) OVER w AS next_end
    FROM indexed WINDOW w AS (PARTITION BY ticker ORDER BY period_end))
  WHERE prev_end IS NOT NULL AND next_end IS NOT NULL
),
raw_training AS (
  SELECT f.ticker, f.period_end, f.feature, f.value, l.decision
  FROM filled f JOIN trimmed t USING (ticker, period_end) JOIN labels l USING (ticker, period_end)
),
training AS (
  SELECT ticker, period_end, feature, value, CASE WHEN decision = 1 THEN 0 ELSE decision END AS decision
  FROM raw_training
)
"""

PAD_INDEX_CALENDAR_SQL = "WITH " + TRAINING_CTES + "SELECT * FROM padded"

INDEX_ASOF_LEVELS_SQL = "WITH " + TRAINING_CTES + "SELECT * FROM aligned"

ATTACH_INDEX_SQL = "WITH " + TRAINING_CTES + "SELECT ticker, period_end, index_close FROM indexed"

SIGNED_GROWTH_SQL = "WITH " + TRAINING_CTES + "SELECT * FROM growth"

FORWARD_RETURNS_SQL = "WITH " + TRAINING_CTES + "SELECT * FROM returns"

EXCESS_RETURN_LABELS_SQL = "WITH " + TRAINING_CTES + "SELECT * FROM labels"

DROP_SPARSE_GROWTH_SQL = "WITH " + TRAINING_CTES + """
SELECT column_name, nulls, total_rows, NOT (3 * nulls > total_rows) AS kept FROM growth_profile
"""

TRIM_EDGES_SQL = "WITH " + TRAINING_CTES + "SELECT * FROM trimmed"

BEAT_MARKET_QUARTERS_SQL = "WITH " + TRAINING_CTES + """
SELECT t.ticker, t.period_end, g.growth AS revenue_growth, l.excess_return, l.decision
FROM trimmed t JOIN labels l USING (ticker, period_end)
LEFT JOIN (SELECT * FROM growth
           WHERE account = 'Receita Líquida de Vendas e Serviços'
             AND account IN (SELECT feature FROM features)) g USING (ticker, period_end)
"""

BUILD_TRAINING_SET_SQL = "WITH " + TRAINING_CTES + "SELECT * FROM training"

CLASS_DISTRIBUTION_SQL = "WITH " + TRAINING_CTES + """,
rows_ AS (SELECT DISTINCT ticker, period_end, decision FROM raw_training),
staged AS (
  SELECT 'raw' AS stage, decision FROM rows_
  UNION ALL SELECT 'collapsed', CASE WHEN decision = 1 THEN 0 ELSE decision END FROM rows_
)
SELECT stage, decision, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY stage) AS share,
       printf('%.1f%%', 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY stage)) AS share_text
FROM staged GROUP BY stage, decision
"""

LATEST_SNAPSHOT_SQL = "WITH " + TRAINING_CTES + """
SELECT f.* FROM filled f
JOIN (SELECT ticker, max(period_end) AS period_end FROM filled GROUP BY ticker) m USING (ticker, period_end)
"""
