"""Parsers for the delimited text lines the jobs consume.

Each parser takes a DataFrame of lines (`line_id`, `value`) and returns typed columns
plus a validity flag and a reason for unusable lines, so a job can keep the good
lines and quarantine the rest in one pass instead of failing on the first bad one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.text import (drop_trailing_cr, evaluate_once, finite_double, jvm_trim,
                                  parse_utc_timestamp, split_keep_empty, strict_int, strict_long)

# Names of the nine pipe-delimited task fields, in order.
TASK_FIELDS = ("task_id", "lat", "lng", "price", "status", "district", "area", "created_at", "note")


def task_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add `fields` (the pipe-split line, empty fields kept) and `n_fields`.

    One trailing carriage return is dropped before splitting; there is no quoting,
    so a '|' inside a note starts a new field.
    """
    fields = split_keep_empty(drop_trailing_cr(F.col(value)), "|")
    return evaluate_once(lines, fields=fields).withColumn("n_fields", F.size("fields"))


def task_points(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add `lat`, `lng`, `valid` and `reason` for clustering.

    A line is valid when it has 3 or more fields and fields 1 and 2, trimmed, are
    finite decimal numbers. Reasons: 'too_few_fields', 'bad_latitude', 'bad_longitude'.
    """
    df = task_fields(lines, value)
    lat = finite_double(jvm_trim(F.get(F.col("fields"), 1)))
    lng = finite_double(jvm_trim(F.get(F.col("fields"), 2)))
    reason = (F.when(F.col("n_fields") < 3, "too_few_fields")
              .when(F.col("lat").isNull(), "bad_latitude")
              .when(F.col("lng").isNull(), "bad_longitude"))
    return (evaluate_once(df, lat=lat, lng=lng)
              .withColumn("reason", reason)
              .withColumn("valid", F.col("reason").isNull())
              .withColumn("task_id", F.get(F.col("fields"), 0)))


def task_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse every task line into the nine named, typed fields plus `valid`.

    Numbers and times are trimmed first and are NULL when absent or unparsable; text
    fields are NULL only when absent. Created time is 'yyyy-MM-dd HH:mm:ss' in UTC.
    Fields after the ninth are ignored.
    """
    df = task_fields(lines, value)

    def field(i: int):
        return F.get(F.col("fields"), i)

    return df.select(
        *[c for c in lines.columns if c != value],
        field(0).alias("task_id"),
        finite_double(jvm_trim(field(1))).alias("lat"),
        finite_double(jvm_trim(field(2))).alias("lng"),
        finite_double(jvm_trim(field(3))).alias("price"),
        strict_int(jvm_trim(field(4))).alias("status"),
        field(5).alias("district"),
        field(6).alias("area"),
        parse_utc_timestamp(jvm_trim(field(7))).alias("created_at"),
        field(8).alias("note"),
    ).withColumn("valid", F.col("lat").isNotNull() & F.col("lng").isNotNull())


def labeled_points(lines: DataFrame, value: str = "value", n_features: int = 2) -> DataFrame:
    """Parse 'label,f1 f2' lines into `label`, `features` (array<double>), `valid`, `reason`.

    Split on ',' must give exactly two parts; the label, trimmed, is a finite number;
    the features, trimmed, split on single spaces into exactly `n_features` finite
    numbers (two adjacent spaces make an empty, invalid piece). Reasons: 'no_comma',
    'extra_comma', 'bad_label', 'bad_features'.
    """
    parts = split_keep_empty(F.col(value), ",")
    df = evaluate_once(lines, _parts=parts)
    pieces = split_keep_empty(jvm_trim(F.get(F.col("_parts"), 1)), " ")
    df = evaluate_once(df, label=finite_double(jvm_trim(F.get(F.col("_parts"), 0))), _pieces=pieces)
    df = evaluate_once(df, _numbers=F.transform("_pieces", lambda p: finite_double(p)))
    df = df.withColumnRenamed("_numbers", "features")
    good_features = ((F.size("_pieces") == n_features)
                     & F.forall("features", lambda x: x.isNotNull()))
    reason = (F.when(F.size("_parts") == 1, "no_comma")
              .when(F.size("_parts") > 2, "extra_comma")
              .when(F.col("label").isNull(), "bad_label")
              .when(~good_features, "bad_features"))
    return (df.withColumn("reason", reason)
              .withColumn("valid", F.col("reason").isNull())
              .withColumn("features", F.when(F.col("valid"), F.col("features")))
              .drop("_parts", "_pieces"))


def vectors(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse space-separated numeric vectors of any length into `features` and `valid`.

    The line is trimmed and split on single spaces; every piece must be a finite
    number. An empty line is one empty piece, so it is invalid. Invalid lines get
    NULL features.
    """
    pieces = split_keep_empty(jvm_trim(F.col(value)), " ")
    numbers = F.transform(pieces, lambda p: finite_double(p))
    valid = F.forall("_numbers", lambda x: x.isNotNull())
    return (evaluate_once(lines, _numbers=numbers)
                 .withColumn("valid", F.coalesce(valid, F.lit(False)))
                 .withColumn("features", F.when(F.col("valid"), F.col("_numbers")))
                 .drop("_numbers"))


def person_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse 'name, age' lines into `name`, `age_text`, `age`, `valid`, `reason`.

    The line splits on ','; fields after the second are ignored. The name is field 0
    exactly as written; the age is field 1 trimmed of U+0000-U+0020 and must be an
    optional sign and digits fitting 64 bits. Reasons: 'too_few_fields', 'bad_age'.
    """
    parts = split_keep_empty(F.col(value), ",")
    df = evaluate_once(lines, _parts=parts)
    df = evaluate_once(df, name=F.get(F.col("_parts"), 0), age_text=jvm_trim(F.get(F.col("_parts"), 1)))
    df = evaluate_once(df, age=strict_long(F.col("age_text")))
    reason = (F.when(F.size("_parts") < 2, "too_few_fields")
              .when(F.col("age").isNull(), "bad_age"))
    return (df.withColumn("reason", reason)
              .withColumn("valid", F.col("reason").isNull())
              .drop("_parts"))


def schema_from_names(names: str) -> T.StructType:
    """A schema of nullable string columns, one per space-separated name, in order."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names.split(" ") if n])


def records_under_schema(lines: DataFrame, schema: T.StructType, sep: str = ",",
                         value: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Load delimited lines under a run-time schema of string columns.

    Field 0 is kept exactly as written; later fields are trimmed of U+0000-U+0020.
    Lines with fewer fields than the schema has columns are left out; extra fields
    are ignored.
    """
    n = len(schema.fields)
    parts = split_keep_empty(F.col(value), sep)
    df = lines.withColumn("_parts", parts).filter(F.size("_parts") >= n)
    cols = [F.get(F.col("_parts"), 0) if i == 0 else jvm_trim(F.get(F.col("_parts"), i))
            for i in range(n)]
    projected = df.select(*keep, *[c.alias(f.name) for c, f in zip(cols, schema.fields)])
    return projected.to(T.StructType([*(projected.schema[k] for k in keep), *schema.fields]))
