"""Person-record jobs over 'name, age' text lines and JSON lines.

Text lines split on ','; the name is field 0 as written and the age is field 1
trimmed of U+0000-U+0020. JSON lines are objects bound to (name string, age bigint).
Unusable lines are reported with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.payload import encode_person_key
from cairn.operators.sinks import quarantine_sink
from cairn.session import run_dir
from cairn.sources.lines import person_records, records_under_schema, schema_from_names
from cairn.sources.messages import kafka_writer_options
from cairn.sources.records import person_json_records
from cairn.sources.tables import read_table

_DUCK_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_DUCK_PEOPLE = """
  SELECT line_id, value, len(parts) AS np, parts[1] AS name, age_text,
         CASE WHEN regexp_matches(age_text, '^[+-]?[0-9]+$') THEN TRY_CAST(age_text AS BIGINT) END AS age
  FROM (SELECT *, """ + _DUCK_TRIM.format(x="parts[2]") + """ AS age_text
        FROM (SELECT line_id, value, string_split(value, ',') AS parts FROM person_lines))
"""


def person_lines(spark: SparkSession, base: str) -> DataFrame:
    return person_records(read_table(spark, base, "person_lines"))


def people_text_job(spark: SparkSession, base: str, low: int = 3, high: int = 99,
                    view: str = "people", quarantine_out: str | None = None) -> DataFrame:
    """Typed person records registered as a view, then those aged `low` to `high` inclusive.

    Lines that are not 'name, integer' are kept in a quarantine folder.
    """
    parsed = person_lines(spark, base)
    quarantine_sink(parsed.filter(~F.col("valid")).select("line_id", "value", "reason"),
                    quarantine_out or f"{run_dir(spark, 'people-text')}/quarantine")
    valid = parsed.filter("valid").select("line_id", "name", "age")
    valid.createOrReplaceTempView(view)
    return spark.sql(f"SELECT line_id, name, age FROM {view} WHERE age BETWEEN {int(low)} AND {int(high)}")


PEOPLE_TEXT_JOB_SQL = ("SELECT line_id, name, age FROM (" + _DUCK_PEOPLE + ") "
                       "WHERE np >= 2 AND age BETWEEN 3 AND 99")


def people_line_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Person text lines that cannot be read as a name and an integer age, with the reason."""
    return person_lines(spark, base).filter(~F.col("valid")).select("line_id", "value", "reason")


PEOPLE_LINE_QUARANTINE_SQL = """
SELECT line_id, value, reason FROM (
  SELECT line_id, value, CASE WHEN np < 2 THEN 'too_few_fields' WHEN age IS NULL THEN 'bad_age' END AS reason
  FROM (""" + _DUCK_PEOPLE + """)
) WHERE reason IS NOT NULL
"""


def people_dynamic_schema_job(spark: SparkSession, base: str, names: str = "name age") -> DataFrame:
    """Load person lines under a schema of string columns built from a list of names."""
    schema = schema_from_names(names)
    return records_under_schema(read_table(spark, base, "person_lines"), schema)


PEOPLE_DYNAMIC_SCHEMA_JOB_SQL = "SELECT line_id, name, age_text AS age FROM (" + _DUCK_PEOPLE + ") WHERE np >= 2"


def people_row_map(spark: SparkSession, base: str, low: int = 3, high: int = 99) -> DataFrame:
    """Each valid person aged `low` to `high` as a map from column name to value text."""
    valid = person_lines(spark, base).filter(F.col("valid") & F.col("age").between(low, high))
    fields = F.create_map(F.lit("name"), F.col("name"), F.lit("age"), F.col("age").cast("string"))
    return valid.select("line_id", fields.alias("fields"))


PEOPLE_ROW_MAP_SQL = ("SELECT line_id, MAP {'name': name, 'age': CAST(age AS VARCHAR)} AS fields FROM ("
                      + _DUCK_PEOPLE + ") WHERE np >= 2 AND age BETWEEN 3 AND 99")


def person_json_lines(spark: SparkSession, base: str) -> DataFrame:
    return person_json_records(read_table(spark, base, "person_json"))


def people_json_read_job(spark: SparkSession, base: str, quarantine_out: str | None = None) -> DataFrame:
    """JSON person records bound to (name string, age bigint); invalid lines go to quarantine."""
    parsed = person_json_lines(spark, base)
    quarantine_sink(parsed.filter(~F.col("valid")).select("line_id", "value"),
                    quarantine_out or f"{run_dir(spark, 'people-json')}/quarantine")
    return parsed.filter("valid").select("line_id", "name", "age")


def people_json_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """JSON person lines that are not one object of the record type."""
    return person_json_lines(spark, base).filter(~F.col("valid")).select("line_id", "value")


PEOPLE_JSON_READ_JOB_SQL = """
SELECT line_id, name, age FROM (
  SELECT line_id, json_extract_string(value, '$.name') AS name,
         CASE WHEN json_type(value, '$.age') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(value, '$.age') AS BIGINT) END AS age,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
              AND coalesce(json_type(value, '$.age') IN ('UBIGINT', 'BIGINT', 'NULL'), true) END AS ok
  FROM person_json WHERE json_valid(value)
) WHERE ok
"""


PEOPLE_JSON_QUARANTINE_SQL = ("SELECT line_id, value FROM person_json WHERE line_id NOT IN (SELECT line_id FROM ("
                              + PEOPLE_JSON_READ_JOB_SQL + "))")


def encode_person_messages(records: DataFrame) -> DataFrame:
    """Person records as messages: key "{'name':'N','age':A}", value the line id as text."""
    return records.select(encode_person_key("name", "age").alias("key"),
                          F.col("line_id").cast("string").alias("value"))


def publish_messages(df: DataFrame, topic: str, brokers: str | None = None,
                     settings: dict[str, str] | None = None, folder: str | None = None) -> None:
    """Publish key/value messages to a Kafka topic, or land them as files in `folder`.

    Producer settings (acks, retries, batch size, linger, buffer) are `settings`;
    by default every message waits for acknowledgement from all replicas. A landed
    topic is replaced as a whole, so a rerun does not publish twice.
    """
    if brokers:
        df.write.format("kafka").options(**kafka_writer_options(brokers, topic, settings)).save()
    elif folder:
        df.withColumn("topic", F.lit(topic)).write.mode("overwrite").parquet(folder)
    else:
        raise ValueError("give brokers for Kafka or a folder for landed messages")


def person_message_publish_job(spark: SparkSession, base: str, topic: str = "person-profile",
                               brokers: str | None = None, settings: dict[str, str] | None = None,
                               folder: str | None = None) -> DataFrame:
    """Encode valid JSON person records as single-quoted JSON keys and publish them.

    Without brokers the topic is landed as files and read back.
    """
    messages = encode_person_messages(people_json_read_job(spark, base))
    if brokers:
        publish_messages(messages, topic, brokers, settings)
        return messages
    folder = folder or f"{run_dir(spark, 'person-publish')}/topic"
    publish_messages(messages, topic, folder=folder)
    return spark.read.parquet(folder).select("key", "value")
