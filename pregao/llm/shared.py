"""Tables that a job writes to the shared folder and reads again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pregao.storage import new_job_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table under the session's shared checkpoint folder.

    Reading it again neither recomputes the steps before it nor depends on the
    executors that ran them.
    """
    path = new_job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
