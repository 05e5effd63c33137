"""Tables written once in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardsmith.config import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written as Parquet under the session's shared
    checkpoint folder and read back from there: what made them runs once, and a
    lost executor loses nothing."""
    path = f"{run_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
