"""Fixed schemas of the raw inputs.

Readers always pass these schemas, so no job depends on schema inference and
column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


UNIVERSE = _schema(
    ("ticker", StringType()),
    ("company_name", StringType()),
    ("sector", StringType()),
    ("listed_since", DateType()),
)

STATEMENT_FILES = _schema(
    ("file_path", StringType()),
    ("file_name", StringType()),
    ("size_bytes", LongType()),
    ("modified_at", TimestampNTZType()),
)

STATEMENT_LINES = _schema(
    ("file_path", StringType()),
    ("sheet", IntegerType()),
    ("line_no", IntegerType()),
    ("account", StringType()),
    ("period_text", StringType()),
    ("value", DoubleType()),
)

QUOTES = _schema(
    ("ticker", StringType()),
    ("quote_date", DateType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
)

INDEX_LEVELS = _schema(
    ("index_date", DateType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
)

BOT_UPDATES = _schema(
    ("update_id", LongType()),
    ("message_id", LongType()),
    ("chat_id", LongType()),
    ("user_id", LongType()),
    ("kind", StringType()),
    ("text", StringType()),
    ("language_code", StringType()),
    ("sent_at", TimestampNTZType()),
    ("received_at", TimestampNTZType()),
)

BOT_ROUTES = _schema(
    ("command", StringType()),
    ("reply", StringType()),
)

DIALOGUE_LINES = _schema(
    ("dialogue_id", LongType()),
    ("turn_no", IntegerType()),
    ("speaker", StringType()),
    ("text", StringType()),
    ("created_at", TimestampNTZType()),
)

RAW_TABLES: dict[str, StructType] = {
    "universe": UNIVERSE,
    "statement_files": STATEMENT_FILES,
    "statement_lines": STATEMENT_LINES,
    "quotes": QUOTES,
    "index_levels": INDEX_LEVELS,
    "bot_updates": BOT_UPDATES,
    "bot_routes": BOT_ROUTES,
    "dialogue_lines": DIALOGUE_LINES,
}
