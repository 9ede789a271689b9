"""Tables written between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write rows to a new table in the shared folder and read them back.

    Later steps then neither repeat the work nor lose it with an executor, and joins
    know the size of the table.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def beside(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """A staged table of a few short columns to join with whole texts.

    With at most `max_rows` rows it is sent to the texts, which then stay where they are.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
