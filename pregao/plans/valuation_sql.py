"""Reference SQL (DuckDB dialect) for valuing the rule-based picks."""

from pregao.plans.training_sql import TRAINING_CTES

_PORTFOLIO_CTES = TRAINING_CTES + """,
snapshot AS (
  SELECT f.* FROM filled f
  JOIN (SELECT ticker, max(period_end) AS period_end FROM filled GROUP BY ticker) m USING (ticker, period_end)
),
picks AS (
  SELECT ticker, period_end FROM snapshot
  WHERE feature = 'Receita Líquida de Vendas e Serviços' AND value > 0
),
prices AS (
  SELECT ticker,
         max(CASE WHEN quote_date = DATE '2021-03-31' THEN adj_close END) AS start_price,
         max(CASE WHEN quote_date = DATE '2021-04-20' THEN adj_close END) AS end_price
  FROM quotes_typed WHERE quote_date IN (DATE '2021-03-31', DATE '2021-04-20') GROUP BY ticker
),
positions AS (
  SELECT p.ticker, CAST(1000.0 AS DOUBLE) AS stake, pr.start_price, pr.end_price,
         CASE WHEN pr.start_price <> 0 THEN CAST(1000.0 AS DOUBLE) * pr.end_price / pr.start_price END AS end_value
  FROM picks p LEFT JOIN prices pr USING (ticker)
),
summary AS (
  SELECT count(*) AS positions,
         coalesce(sum(stake) FILTER (WHERE end_value IS NOT NULL), CAST(0 AS DOUBLE)) AS invested,
         coalesce(sum(end_value), CAST(0 AS DOUBLE)) AS final
  FROM positions
),
index_levels_ratio AS (
  SELECT max(CASE WHEN index_date = DATE '2021-03-31' THEN index_close END) AS start_level,
         max(CASE WHEN index_date = DATE '2021-04-20' THEN index_close END) AS end_level
  FROM aligned
)
"""

INDEX_RETURN_SQL = "WITH " + _PORTFOLIO_CTES + """
SELECT start_level, end_level, CASE WHEN start_level <> 0 THEN end_level / start_level END AS ratio
FROM index_levels_ratio
"""

BUY_SIGNALS_SQL = "WITH " + _PORTFOLIO_CTES + "SELECT * FROM picks"

VALUE_POSITIONS_SQL = "WITH " + _PORTFOLIO_CTES + "SELECT * FROM positions"

PORTFOLIO_SUMMARY_SQL = "WITH " + _PORTFOLIO_CTES + """
SELECT positions, invested, final, CASE WHEN invested <> 0 THEN final / invested END AS ratio FROM summary
"""

VALUE_PORTFOLIO_AGAINST_INDEX_SQL = "WITH " + _PORTFOLIO_CTES + """
SELECT positions AS picks, invested, final,
       CASE WHEN invested <> 0 THEN final / invested END AS portfolio_ratio,
       CASE WHEN start_level <> 0 THEN end_level / start_level END AS index_ratio
FROM summary, index_levels_ratio
"""
