"""A stored table with one row per key that a stream keeps current.

The table lies in buckets by a hash of the key. A batch writes a new version of those buckets only that
its keys fall into, into a folder of its own; a bucket's rows are those of its latest version. A batch that
is handed over again starts from the versions before it and replaces its own, so it changes nothing.
Versions that no reader needs any more may be deleted from outside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET, VERSION = "bucket", "version"


def current_rows(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None,
                 buckets: list[int] | None = None) -> DataFrame:
    """The rows of the table at `path`, or of some of its buckets as they were before a version."""
    stored = T.StructType([*schema, T.StructField(VERSION, T.LongType()), T.StructField(BUCKET, T.IntegerType())])
    versions = spark.read.schema(stored).parquet(path)
    if before is not None:
        versions = versions.filter(F.col(VERSION) < before)
    if buckets is not None:
        versions = versions.filter(F.col(BUCKET).isin(buckets))
    # One row per bucket, from the folders' names.
    last = versions.groupBy(BUCKET).agg(F.max(VERSION).alias(VERSION)).collect()
    if not last:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/{VERSION}={r[VERSION]}/{BUCKET}={r[BUCKET]}" for r in last]
    return spark.read.schema(schema).parquet(*folders)


def merge_batch(rows: DataFrame, path: str, batch_id: int, key: str, order: list[str], n_buckets: int) -> None:
    """Merge a batch into the table at `path`: of the rows with one `key` the greatest by `order` stays, whole."""
    spark, schema = rows.sparkSession, rows.schema
    rest = [c for c in rows.columns if c not in (key, *order)]

    def latest(of: DataFrame) -> DataFrame:
        return of.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("row")).select(key, "row.*").select(*rows.columns)

    new = latest(rows).withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")).persist()
    touched = [r[BUCKET] for r in new.select(BUCKET).distinct().collect()]
    target = f"{path}/{VERSION}={batch_id}"
    if batch_id and touched:
        old = current_rows(spark, path, schema, batch_id, touched)
        merged = latest(old.unionByName(new.drop(BUCKET))).withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int"))
    else:
        merged = new
    merged.repartition(max(1, len(touched)), BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(target)
    new.unpersist()
