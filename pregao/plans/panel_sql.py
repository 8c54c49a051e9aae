"""Reference SQL (DuckDB dialect) for the clean-panel jobs.

Tests run these over the raw tables, registered as views under their names,
and compare them with the Spark jobs.  ``PANEL_CTES`` states the whole chain
from landed files to the clean panel; each constant selects one step.
"""

PANEL_CTES = r"""
file_tickers AS (
  SELECT file_path, modified_at,
         CASE WHEN contains(right(stem, 5), '11') THEN right(stem, 6) ELSE right(stem, 5) END AS ticker
  FROM (SELECT file_path, modified_at, regexp_replace(file_name, '\.[^.]*$', '') AS stem FROM statement_files)
),
chosen AS (
  SELECT ticker, file_path FROM (
    SELECT t.ticker, t.file_path,
           row_number() OVER (PARTITION BY t.ticker ORDER BY t.modified_at DESC, t.file_path DESC) AS rn
    FROM file_tickers t JOIN (SELECT DISTINCT ticker FROM universe) u ON u.ticker = t.ticker)
  WHERE rn = 1
),
parsed AS (
  SELECT c.ticker, l.sheet, l.line_no, l.account, l.value, l.period_text,
         CASE WHEN regexp_full_match(l.period_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(l.period_text, '%d/%m/%Y') AS DATE) END AS period_end
  FROM statement_lines l JOIN chosen c USING (file_path)
),
statements AS (
  SELECT ticker, period_end, sheet, line_no, account, value FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, period_end, sheet, line_no ORDER BY period_text) AS rn
    FROM parsed WHERE period_end IS NOT NULL)
  WHERE rn = 1
),
quotes_typed AS (
  SELECT DISTINCT ticker, quote_date, close, adj_close, volume FROM quotes
  WHERE ticker IS NOT NULL AND quote_date IS NOT NULL
),
complete AS (
  SELECT ticker FROM (SELECT DISTINCT ticker FROM universe) u
  WHERE ticker IN (SELECT ticker FROM quotes_typed)
    AND ticker NOT IN (SELECT ticker FROM quotes_typed
                       WHERE close IS NULL OR adj_close IS NULL OR volume IS NULL)
),
screened AS (SELECT * FROM statements WHERE ticker IN (SELECT ticker FROM complete)),
account_sets AS (SELECT DISTINCT ticker, account FROM screened),
anchor_accounts AS (SELECT account FROM account_sets WHERE ticker = 'HAQJ3'),
conformance AS (
  SELECT ticker,
         CAST((SELECT count(*) FROM anchor_accounts)
              - count(*) FILTER (WHERE account IN (SELECT account FROM anchor_accounts)) AS INTEGER) AS missing,
         CAST(count(*) FILTER (WHERE account NOT IN (SELECT account FROM anchor_accounts)) AS INTEGER) AS extra
  FROM account_sets GROUP BY ticker
),
conforming AS (
  SELECT * FROM screened
  WHERE ticker IN (SELECT ticker FROM conformance WHERE missing = 0 AND extra = 0)
),
statement_line_names AS (
  SELECT ticker, sheet, line_no, min(account) AS account FROM statements GROUP BY ticker, sheet, line_no
),
names AS (
  SELECT ticker, sheet, line_no, account,
         CASE WHEN row_number() OVER w < count(*) OVER (PARTITION BY ticker, account)
              THEN account || '_' || CAST(row_number() OVER w AS VARCHAR) ELSE account END AS panel_name
  FROM statement_line_names
  WINDOW w AS (PARTITION BY ticker, account ORDER BY sheet, line_no)
),
anchor_columns AS (SELECT panel_name FROM names WHERE ticker = 'HAQJ3'),
named AS (
  SELECT c.ticker, c.period_end, n.panel_name, c.value
  FROM conforming c JOIN names n USING (ticker, sheet, line_no)
),
periods AS (SELECT DISTINCT ticker, period_end FROM named),
cells AS (
  SELECT p.ticker, p.period_end, a.panel_name, n.value
  FROM periods p CROSS JOIN anchor_columns a
  LEFT JOIN named n ON n.ticker = p.ticker AND n.period_end = p.period_end AND n.panel_name = a.panel_name
),
priced AS (
  SELECT p.ticker, p.period_end, q.adj_close
  FROM periods p JOIN quotes_typed q ON q.ticker = p.ticker AND q.quote_date = p.period_end
),
priced_cells AS (SELECT c.*, p.adj_close FROM cells c JOIN priced p USING (ticker, period_end)),
profile AS (
  SELECT panel_name AS column_name, count(*) FILTER (WHERE value IS NULL) AS nulls, count(*) AS total_rows
  FROM priced_cells GROUP BY panel_name
  UNION ALL
  SELECT 'adj_close', count(*) FILTER (WHERE adj_close IS NULL), count(*) FROM priced
),
kept_accounts AS (SELECT column_name FROM profile WHERE nulls <= 50),
clean AS (
  SELECT ticker, period_end, panel_name AS account,
         last_value(value IGNORE NULLS) OVER (PARTITION BY ticker, panel_name ORDER BY period_end
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value,
         adj_close
  FROM priced_cells WHERE panel_name IN (SELECT column_name FROM kept_accounts)
)
"""

INGEST_STATEMENTS_SQL = "WITH " + PANEL_CTES + "SELECT * FROM statements"

INGEST_QUOTES_SQL = "WITH " + PANEL_CTES + "SELECT * FROM quotes_typed"

INGEST_INDEX_LEVELS_SQL = """
SELECT index_date, adj_close AS index_close FROM index_levels
WHERE index_date BETWEEN DATE '2012-12-20' AND DATE '2021-04-20'
"""

TICKER_FROM_FILE_NAME_SQL = "WITH " + PANEL_CTES + """
SELECT t.file_path, t.ticker, t.ticker IN (SELECT ticker FROM universe) AS listed FROM file_tickers t
"""

PARSE_PERIOD_TEXT_SQL = r"""
SELECT period_text,
       CASE WHEN regexp_full_match(period_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(period_text, '%d/%m/%Y') AS DATE) END AS period_end
FROM (SELECT DISTINCT period_text FROM statement_lines)
"""

DISTINCT_QUOTED_TICKERS_SQL = """
SELECT ticker, count(DISTINCT quote_date) AS n_days FROM quotes GROUP BY ticker
"""

DROP_INCOMPLETE_TICKERS_SQL = "WITH " + PANEL_CTES + "SELECT ticker FROM complete"

CONFORM_TO_ANCHOR_SQL = "WITH " + PANEL_CTES + """
SELECT ticker, missing, extra, missing = 0 AND extra = 0 AS conforms FROM conformance
"""

DISAMBIGUATE_ACCOUNTS_SQL = "WITH " + PANEL_CTES + "SELECT * FROM names"

STATEMENT_PANEL_CELLS_SQL = "WITH " + PANEL_CTES + "SELECT * FROM cells"

ATTACH_PRICES_SQL = "WITH " + PANEL_CTES + "SELECT * FROM priced"

PANEL_WITH_ASOF_PRICES_SQL = "WITH " + PANEL_CTES + """
SELECT p.ticker, p.period_end, q.quote_date, q.adj_close
FROM periods p
LEFT JOIN (
  SELECT p.ticker, p.period_end, max(q.quote_date) AS quote_date
  FROM periods p JOIN quotes_typed q ON q.ticker = p.ticker AND q.quote_date <= p.period_end
  GROUP BY p.ticker, p.period_end
) m ON m.ticker = p.ticker AND m.period_end = p.period_end
LEFT JOIN quotes_typed q ON q.ticker = m.ticker AND q.quote_date = m.quote_date
"""

NULL_PROFILE_SQL = "WITH " + PANEL_CTES + "SELECT * FROM profile"

DROP_SPARSE_ACCOUNTS_SQL = "WITH " + PANEL_CTES + """
SELECT column_name, nulls, nulls <= 50 AS kept FROM profile
"""

BUILD_CLEAN_PANEL_SQL = "WITH " + PANEL_CTES + "SELECT * FROM clean"
