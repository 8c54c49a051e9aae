"""Reference SQL (DuckDB dialect) for the batch chat bot jobs.

Best reply has no SQL here: DuckDB's edit distance counts bytes, where the
job counts code points, so it is checked against a direct computation.
"""

ROUTE_MESSAGES_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY update_id ORDER BY received_at NULLS FIRST,
    message_id NULLS FIRST, chat_id NULLS FIRST, user_id NULLS FIRST, kind NULLS FIRST, text NULLS FIRST,
    language_code NULLS FIRST, sent_at NULLS FIRST) AS rn
  FROM bot_updates
  WHERE kind IN ('text', 'edited_text') AND text IS NOT NULL AND text <> ''
), texts AS (
  SELECT update_id, chat_id, sent_at, text FROM ranked WHERE rn = 1
), commands AS (
  SELECT *, CASE WHEN starts_with(text, '/') THEN
    lower(regexp_replace(regexp_extract(text, '^(/\S*)', 1), '@avisos_carteira_bot$', '')) END AS cmd
  FROM texts
)
SELECT c.update_id, c.chat_id, c.sent_at, CASE WHEN c.cmd IS NULL THEN c.text ELSE r.reply END AS reply
FROM commands c LEFT JOIN bot_routes r ON lower(r.command) = c.cmd
WHERE c.cmd IS NULL OR r.reply IS NOT NULL
"""

REPLY_PAIRS_SQL = r"""
WITH utterances AS (
  SELECT DISTINCT dialogue_id, turn_no, text FROM dialogue_lines WHERE text IS NOT NULL
), paired AS (
  SELECT dialogue_id, turn_no,
         lag(text) OVER (PARTITION BY dialogue_id ORDER BY turn_no, text) AS prompt, text AS reply
  FROM utterances
)
SELECT * FROM paired WHERE prompt IS NOT NULL
"""

BOT_UPDATE_LOG_SQL = r"""
SELECT update_id, message_id, chat_id, user_id, kind, text, sent_at, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY update_id ORDER BY received_at NULLS FIRST,
    message_id NULLS FIRST, chat_id NULLS FIRST, user_id NULLS FIRST, kind NULLS FIRST, text NULLS FIRST,
    sent_at NULLS FIRST) AS rn
  FROM bot_updates
) WHERE rn = 1
"""
