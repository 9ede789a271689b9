"""JSON records: inferred-schema scans, typed scans and typed parsing of JSON text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.text import evaluate_once, is_one_object

# The person record type: a name and a 64-bit age.
PERSON_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.LongType())])


def json_scan(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Read JSON lines with a schema inferred from the data, choosing the reader by format name."""
    return spark.read.format(fmt).load(path)


def json_typed_scan(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read JSON lines bound to a fixed record type; no inference pass over the data."""
    return spark.read.schema(schema).json(path)


def parse_json_records(c: Column | str, schema: T.StructType = PERSON_SCHEMA) -> Column:
    """Parse a JSON text column into struct<record, valid>.

    A value is valid when it is one complete JSON object whose fields all convert to
    the record type: text '31' or 31.5 under a 64-bit integer field is invalid, an
    absent or null field is simply NULL. Key order and white space do not matter.
    """
    text = F.col(c) if isinstance(c, str) else c
    with_corrupt = T.StructType([*schema.fields, T.StructField("_corrupt", T.StringType())])
    parsed = F.from_json(F.when(text.rlike(r"\S"), text), with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"})
    valid = parsed.isNotNull() & parsed["_corrupt"].isNull() & is_one_object(text)
    record = F.struct(*[parsed[f.name].alias(f.name) for f in schema.fields])
    return F.struct(record.alias("record"), F.coalesce(valid, F.lit(False)).alias("valid"))


def person_json_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add `name`, `age` and `valid` to JSON person lines."""
    parsed = parse_json_records(value)
    return (evaluate_once(lines, _p=parsed)
                 .select("*", F.col("_p.record.name").alias("name"), F.col("_p.record.age").alias("age"),
                         F.col("_p.valid").alias("valid"))
                 .drop("_p"))
