"""Reading the raw tables of a data folder.

A data folder holds one Parquet file (or directory) per table, named
``<table>.parquet``.  Every read passes the fixed schema from
:mod:`pregao.sources.schemas`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pregao.sources.schemas import RAW_TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``base_dir`` with its fixed schema."""
    if name not in RAW_TABLES:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
