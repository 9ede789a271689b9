"""Named Parquet tables kept one folder or file per table under a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Where table `name` lives under `base` (`<base>/<name>.parquet`)."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read table `name` from `base`; columns are pruned and filters pushed to the scan.

    `partitions` deals the rows out over that many tasks, for a table kept in one small file
    whose rows are costly to parse.
    """
    df = spark.read.parquet(table_path(base, name))
    return df.repartition(partitions) if partitions else df


def parquet_scan(spark: SparkSession, path: str, options: dict[str, str] | None = None) -> DataFrame:
    """Read a Parquet file or folder with caller-supplied reader options.

    Options such as `mergeSchema` change how the files are read, never what they hold.
    """
    return spark.read.options(**(options or {})).parquet(path)


def read_text(spark: SparkSession, path: str, line_sep: str | None = "\n") -> DataFrame:
    """One row per line of the text files under `path` (column `value`).

    With the default separator only '\\n' ends a line, so a trailing carriage return
    stays part of the line exactly as stored.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)
