"""Message-log jobs: decoding person payloads, skew and order reports, and streaming views.

Messages carry a person record as JSON in the key (single or double quotes) and a
number as text in the value. Streaming jobs read any source with the message
envelope; the tables passed here are read as a landed-file stream.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.payload import decode_person, digits_age, parse_person, person_line
from cairn.functions.text import code_points, evaluate_once, is_one_object
from cairn.operators.relational import prior_running_max, sessions, top_k
from cairn.session import setting, staged
from cairn.sources.messages import landed_message_stream, table_files
from cairn.sources.tables import parquet_scan, read_table, table_path
from cairn.streaming.keyed_table import current_rows, merge_batch
from cairn.streaming.runner import batch_folder, foreach_batch, parquet_sink, places, start, windowed_aggregate

# Lateness allowed on message time by the streaming aggregates: no message of the
# log is later than this, so none is dropped.
MESSAGE_LATENESS = "7 hours"

# DuckDB reading of a person key: single quotes turned into double quotes, then JSON.
_DUCK_DECODED = """
  SELECT *, coalesce(CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT'
                          AND regexp_matches(key, '^\\s*\\{.*\\}\\s*$', 's') END, false) AS ok
  FROM (SELECT *, replace(key, '''', '"') AS j FROM messages)
"""
_DUCK_FIELDS = """
  SELECT *, CASE WHEN ok THEN json_extract_string(j, '$.name') END AS name,
            CASE WHEN ok THEN json_extract_string(j, '$.age') END AS age,
            CASE WHEN ok THEN json_extract_string(j, '$.width') END AS width,
            CASE WHEN ok THEN json_extract_string(j, '$.sex') END AS sex
  FROM (""" + _DUCK_DECODED + ")"


def messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "messages")


def decoded(df: DataFrame, key: str = "key") -> DataFrame:
    """Add `decoded`, `name`, `age`, `width`, `sex` and `reason` from the key payload.

    The JSON is parsed once per message; every field and the filters read that result.
    """
    parsed = evaluate_once(df, _p=parse_person(key), _w=is_one_object(F.col(key), single_quotes=True))
    out = evaluate_once(parsed, _d=decode_person(key, F.col("_p"), F.col("_w")))
    return (out.select("*", *[F.col(f"_d.{f}").alias(f) for f in
                              ("decoded", "name", "age", "width", "sex", "reason")])
               .drop("_p", "_w", "_d"))


def decode_records(df: DataFrame) -> DataFrame:
    """One formatted record per message: position, decoded flag, fields and the printed line."""
    d = decoded(df)
    return d.select("partition", "offset", "decoded", "name", "age", "width", "sex",
                    person_line("name", "age", "width", "sex").alias("line"))


# ---------------------------------------------------------------- batch reports

def message_key_chars(spark: SparkSession, base: str) -> DataFrame:
    """One row per Unicode code point of each non-empty key, with its 0-based position."""
    df = messages(spark, base).filter(F.col("key").isNotNull() & (F.col("key") != ""))
    return (df.select("partition", "offset", F.posexplode(code_points("key")).alias("pos", "ch"))
              .withColumn("pos", F.col("pos").cast("int")))


MESSAGE_KEY_CHARS_SQL = """
SELECT "partition", "offset", CAST(unnest(range(0, len(c))) AS INTEGER) AS pos, unnest(c) AS ch
FROM (SELECT "partition", "offset", regexp_extract_all(key, '(?s).') AS c FROM messages
      WHERE key IS NOT NULL AND key <> '')
"""


def message_top_keys(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k keys carrying the most messages, with their share of all messages.

    Counts are partially aggregated per task, so the hot key costs one row per task.
    The share's denominator counts every message, NULL keys included.
    """
    df = messages(spark, base)
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.filter(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k(counts, [F.col("n").desc(), F.col("key").asc()], k)
    return ranked.select("rank", "key", "n", (F.col("n") / total).alias("share"))


MESSAGE_TOP_KEYS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, key, n, share FROM (
  SELECT row_number() OVER (ORDER BY n DESC, key ASC) AS rank, key, n,
         n / (SELECT count(*) FROM messages)::DOUBLE AS share
  FROM (SELECT key, count(*) AS n FROM messages WHERE key IS NOT NULL GROUP BY key)
) WHERE rank <= 10
"""


def message_partition_summary(spark: SparkSession, base: str, block_size: int = 1 << 20) -> DataFrame:
    """Per partition: count, offset range, and messages whose time is behind an earlier offset's.

    A message is late when its timestamp is earlier than the largest timestamp of
    any lower offset in the same partition; its lag is that shortfall in seconds.
    """
    df = messages(spark, base).select("partition", "offset", "timestamp")
    with_prior = prior_running_max(df, "partition", "offset", "timestamp", "prior_max", block_size)
    lag = (F.unix_micros("prior_max") - F.unix_micros("timestamp")) / F.lit(1e6)
    late = F.col("timestamp") < F.col("prior_max")
    return with_prior.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.coalesce(F.max(F.when(late, lag)), F.lit(0.0)).alias("max_lag_seconds"),
    )


MESSAGE_PARTITION_SUMMARY_SQL = """
SELECT "partition", count(*) AS n, min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) FILTER (WHERE ts < prior) AS n_late,
       coalesce(max((epoch_us(prior) - epoch_us(ts)) / 1e6) FILTER (WHERE ts < prior), 0.0) AS max_lag_seconds
FROM (SELECT "partition", "offset", "timestamp" AS ts,
             max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM messages)
GROUP BY "partition"
"""


def message_distinct_names_approx(spark: SparkSession, base: str, rsd: float = 0.02) -> DataFrame:
    """Per hour of message time: decoded messages and an approximate count of distinct names.

    HyperLogLog sketches merge across tasks, so each hour costs a fixed-size
    sketch per task whatever its traffic.
    """
    d = decoded(messages(spark, base)).filter("decoded")
    hourly = d.groupBy(F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.approx_count_distinct("name", rsd).alias("approx_names"))
    return hourly.select(F.col("w.start").alias("window_start"), "n_messages", "approx_names")


def message_age_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Per sex: number of digit ages and their approximate median and 90th percentile.

    Percentiles come from mergeable quantile sketches with rank error 1/accuracy,
    and are always ages that occur in the group.
    """
    d = decoded(messages(spark, base)).filter("decoded").withColumn("age_n", digits_age("age"))
    d = d.filter(F.col("age_n").isNotNull())
    q = F.percentile_approx("age_n", [0.5, 0.9], accuracy)
    return d.groupBy("sex").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "sex", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


def message_bad_records(spark: SparkSession, base: str) -> DataFrame:
    """Messages whose key does not decode into the four person fields, with the reason."""
    d = decoded(messages(spark, base))
    return d.filter(F.col("reason").isNotNull()).select("partition", "offset", "key", "reason")


MESSAGE_BAD_RECORDS_SQL = """
SELECT "partition", "offset", key, reason FROM (
  SELECT *, CASE WHEN key IS NULL THEN 'null_key' WHEN key = '' THEN 'empty_key'
                 WHEN NOT ok THEN 'malformed'
                 WHEN name IS NULL OR age IS NULL OR width IS NULL OR sex IS NULL THEN 'missing_field' END AS reason
  FROM (""" + _DUCK_FIELDS + """)
) WHERE reason IS NOT NULL
"""


def parquet_options_read(spark: SparkSession, base: str, path: str | None = None,
                         options: dict[str, str] | None = None) -> DataFrame:
    """Read a Parquet file or folder with reader options and return its rows unchanged."""
    return parquet_scan(spark, path or table_path(base, "messages"), options or {"mergeSchema": "true"})


PARQUET_OPTIONS_READ_SQL = 'SELECT key, value, topic, "partition", "offset", "timestamp" FROM messages'


# ---------------------------------------------------------------- streaming jobs

def _stream(spark: SparkSession, base: str) -> DataFrame:
    return landed_message_stream(spark, table_files(base, "messages"))


def decode_stream(stream: DataFrame, out: str, checkpoint: str, trigger: str | None = "1 second"):
    """Decode every message of a stream into formatted records written to Parquet.

    Undecodable keys are flagged (`decoded` false), never fatal; the checkpoint lets
    a restart resume without loss or duplicates.
    """
    return parquet_sink(decode_records(stream), out, checkpoint, trigger=trigger)


def message_decode_job(spark: SparkSession, base: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Consume the message log as a stream and emit one decoded, formatted record per message."""
    out, checkpoint = places(spark, "message-decode", out, checkpoint)
    decode_stream(_stream(spark, base), out, checkpoint, trigger=None)
    return spark.read.parquet(out)


MESSAGE_DECODE_JOB_SQL = """
SELECT "partition", "offset", ok AS decoded, name, age, width, sex,
       'name = ' || coalesce(name, 'null') || ', age = ' || coalesce(age, 'null') || ', width = '
       || coalesce(width, 'null') || ', sex =' || coalesce(sex, 'null') AS line
FROM (""" + _DUCK_FIELDS + ")"


def replay_stream(stream: DataFrame, out: str, checkpoint: str, topic: str | None = None,
                  trigger: str | None = None):
    """Copy a topic's messages to a folder, resuming from the checkpoint after a stop."""
    if topic is not None:
        stream = stream.filter(F.col("topic") == topic)
    cols = ["topic", "partition", "offset", "key", "value", "timestamp"]
    return parquet_sink(stream.select(*cols), out, checkpoint, trigger=trigger)


def message_replay_job(spark: SparkSession, base: str, topic: str | None = None,
                       out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Replay the log from its earliest records into a folder, resuming from saved progress.

    Landed files are split over all tasks; a topic is read by as many readers as
    `min_partitions` of `kafka_stream` says.
    """
    out, checkpoint = places(spark, "message-replay", out, checkpoint)
    replay_stream(_stream(spark, base), out, checkpoint, topic)
    return spark.read.parquet(out)


MESSAGE_REPLAY_JOB_SQL = 'SELECT topic, "partition", "offset", key, value, "timestamp" FROM messages'


def drop_retries(stream: DataFrame, allowance: str = MESSAGE_LATENESS) -> DataFrame:
    """Keep one message per distinct (key, value); NULL-bearing messages always pass.

    State holds each (key, value) for `allowance` of event time past its first
    copy, then is dropped, so it stays bounded however long the stream runs.
    """
    guard = F.when(F.col("key").isNull() | F.col("value").isNull(),
                   F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string")))
    return (stream.withWatermark("timestamp", allowance).withColumn("_guard", guard)
                  .dropDuplicatesWithinWatermark(["key", "value", "_guard"]).drop("_guard"))


def message_dedup_retries(spark: SparkSession, base: str, allowance: str = MESSAGE_LATENESS,
                          out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Drop producer retries from the stream: one message per distinct key and value."""
    out, checkpoint = places(spark, "message-dedup", out, checkpoint)
    deduped = drop_retries(_stream(spark, base), allowance).select("key", "value", "partition", "offset", "timestamp")
    parquet_sink(deduped, out, checkpoint)
    return spark.read.parquet(out)


def _minute_stats(rows: DataFrame) -> DataFrame:
    d = decoded(rows).filter("decoded").withColumn("age_n", digits_age("age"))
    agg = d.groupBy(F.window("timestamp", "1 minute").alias("w"), "sex").agg(
        F.count(F.lit(1)).alias("n"), F.avg("age_n").alias("avg_age"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "sex", "n", "avg_age")


def message_minute_stats(spark: SparkSession, base: str, lateness: str = MESSAGE_LATENESS,
                         out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Per minute of message time and sex: decoded messages and average digit age (streaming)."""
    out, checkpoint = places(spark, "message-minute", out, checkpoint)
    rows = windowed_aggregate(_stream(spark, base), messages(spark, base), _minute_stats, "timestamp",
                             lateness, "1 minute", out, checkpoint,
                             keys=["window_start", "sex"])
    return rows.select("window_start", "sex", "n", "avg_age")


MESSAGE_MINUTE_STATS_SQL = """
SELECT time_bucket(INTERVAL '1 minute', "timestamp") AS window_start, sex, count(*) AS n,
       avg(CASE WHEN regexp_matches(age, '^[0-9]+$') THEN CAST(age AS INTEGER) END) AS avg_age
FROM (""" + _DUCK_FIELDS + """) WHERE ok
GROUP BY ALL
"""


def _sliding_counts(size: str, slide: str):
    """Counts per key for all windows that start in one stretch of `size`; a message and its key are held twice, not once per window.

    `size` is a multiple of `slide`.
    """
    starts = range(pd.Timedelta(size) // pd.Timedelta(slide))

    def build(rows: DataFrame) -> DataFrame:
        stretch = F.window("timestamp", f"{2 * pd.Timedelta(size) // pd.Timedelta('1us')} microseconds", size).alias("stretch")
        first = [F.col("stretch.start") + F.expr(f"INTERVAL {slide}") * i for i in starts]
        inside = [(F.col("timestamp") >= start) & (F.col("timestamp") < start + F.expr(f"INTERVAL {size}")) for start in first]
        per_key = rows.select("timestamp", "key", stretch).groupBy("stretch", "key").agg(*[F.count_if(i).alias(f"c{n}") for n, i in enumerate(inside)])
        counts = [c for i in starts for c in (F.sum(f"c{i}").alias(f"n{i}"), F.count_if(F.col("key").isNotNull() & (F.col(f"c{i}") > 0)).alias(f"k{i}"))]
        windows = F.array(*[F.struct(start.alias("window_start"), (start + F.expr(f"INTERVAL {size}")).alias("window_end"),
                                     F.col(f"n{i}").alias("n"), F.col(f"k{i}").alias("n_keys")) for i, start in enumerate(first)])
        return per_key.groupBy("stretch").agg(*counts).select(F.explode(windows).alias("w")).select("w.*").filter("n > 0")
    return build


def message_sliding_window_counts(spark: SparkSession, base: str, size: str = "10 seconds",
                                  slide: str = "1 second", lateness: str = MESSAGE_LATENESS,
                                  out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Messages and exact distinct keys per sliding window of message time (streaming).

    Distinct keys are counted exactly with two chained aggregations: per key, then
    over all keys.
    """
    out, checkpoint = places(spark, "message-sliding-counts", out, checkpoint)
    return windowed_aggregate(_stream(spark, base), messages(spark, base), _sliding_counts(size, slide),
                              "timestamp", lateness, size, out, checkpoint)


MESSAGE_SLIDING_WINDOW_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch("timestamp")) - k) AS window_start,
       to_timestamp(floor(epoch("timestamp")) - k + 10) AS window_end,
       count(*) AS n, count(DISTINCT key) AS n_keys
FROM messages, range(0, 10) AS r(k)
GROUP BY ALL
"""


def sliding_windows(df: DataFrame, size: str = "10 seconds", slide: str = "1 second") -> DataFrame:
    """Every record once per window containing its time; nothing is aggregated or held."""
    return df.select(F.window("timestamp", size, slide).alias("w"), "*").select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "partition", "offset", "key", "value")


def message_sliding_window(spark: SparkSession, base: str, size: str = "10 seconds", slide: str = "1 second",
                           out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Emit every message within each sliding window of message time (no state, no drops)."""
    out, checkpoint = places(spark, "message-sliding", out, checkpoint)
    parquet_sink(sliding_windows(_stream(spark, base), size, slide), out, checkpoint)
    return spark.read.parquet(out)


MESSAGE_SLIDING_WINDOW_SQL = """
SELECT to_timestamp(floor(epoch("timestamp")) - k) AS window_start,
       to_timestamp(floor(epoch("timestamp")) - k + 10) AS window_end,
       "partition", "offset", key, value
FROM messages, range(0, 10) AS r(k)
"""


def message_text_lines(df: DataFrame) -> DataFrame:
    """'time (key,value)' lines with the hour of message time, both in session time; NULL is written 'null'."""
    time = F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    line = F.concat(time, F.lit(" ("), F.coalesce("key", F.lit("null")), F.lit(","), F.coalesce("value", F.lit("null")), F.lit(")"))
    return df.select(line.alias("value"), F.date_format("timestamp", "yyyy-MM-dd-HH").alias("hour"))


def message_hour_text_sink(spark: SparkSession, base: str, out: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Write the message stream as text, one folder per hour of message time, and read it back.

    The exact time stands in each line, so windows of any length can be cut from the folders
    that they touch. Returns hour and line.
    """
    out, checkpoint = places(spark, "message-hour-text", out, checkpoint)
    writer = message_text_lines(_stream(spark, base)).writeStream.format("text").partitionBy("hour")
    start(writer.option("lineSep", "\n"), checkpoint, path=out)
    return spark.read.schema("value string, hour string").option("lineSep", "\n").text(out).select("hour", F.col("value").alias("line"))


MESSAGE_HOUR_TEXT_SINK_SQL = """
SELECT strftime("timestamp", '%Y-%m-%d-%H') AS hour,
       strftime("timestamp", '%Y-%m-%dT%H:%M:%S.%f') || ' (' || coalesce(key, 'null') || ',' || coalesce(value, 'null') || ')' AS line
FROM messages
"""


def batch_sql_stream(stream: DataFrame, sql: str, out: str, checkpoint: str, view: str = "DF",
                     trigger: str | None = "1 second"):
    """Run `sql` over every micro-batch exposed as view `view` (columns key, value).

    Each batch's result replaces its own folder, so a retried batch is not doubled.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select("key", "value").createOrReplaceTempView(view)
        batch.sparkSession.sql(sql).write.mode("overwrite").parquet(batch_folder(out, batch_id))
    return foreach_batch(stream, handle, checkpoint, trigger=trigger)


def message_batch_sql(spark: SparkSession, base: str, sql: str = "select * from DF",
                      out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run a row-wise SQL statement over each micro-batch of the message stream."""
    out, checkpoint = places(spark, "message-batch-sql", out, checkpoint)
    batch_sql_stream(_stream(spark, base), sql, out, checkpoint, trigger=None)
    return spark.read.parquet(out).drop("batch_id")


MESSAGE_BATCH_SQL_SQL = "SELECT key, value FROM messages"


def console_preview_stream(stream: DataFrame, out: str, checkpoint: str, n: int = 20,
                           trigger: str | None = "1 second"):
    """Print the first n rows of every micro-batch and pass all rows through to `out`."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.show(n, truncate=False)
        batch.write.mode("overwrite").parquet(batch_folder(out, batch_id))
    return foreach_batch(stream, handle, checkpoint, trigger=trigger)


def message_console_preview(spark: SparkSession, base: str, n: int = 20, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Pass the message stream through, printing the first rows of every micro-batch."""
    out, checkpoint = places(spark, "message-preview", out, checkpoint)
    console_preview_stream(_stream(spark, base), out, checkpoint, n, trigger=None)
    return spark.read.parquet(out).drop("batch_id")



def message_name_sessions(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Per person name, sessions of decoded messages: more than `gap_minutes` of message
    time between consecutive messages of a name starts a new session.

    One row per session: name, session_start, session_end (its last message) and
    n_messages. Messages without a decoded name are left out.
    """
    d = decoded(messages(spark, base)).filter(F.col("decoded") & F.col("name").isNotNull())
    out = sessions(d, "name", "timestamp", gap_minutes * 60)
    return out.select("name", "session_start", "session_end", F.col("n").alias("n_messages"))


MESSAGE_NAME_SESSIONS_SQL = """
SELECT name, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_messages FROM (
  SELECT name, ts, sum(new) OVER (PARTITION BY name ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM (
    SELECT name, ts, CASE WHEN prev IS NULL OR (epoch_us(ts) - epoch_us(prev)) / 1e6 > 1800 THEN 1 ELSE 0 END AS new
    FROM (SELECT name, "timestamp" AS ts, lag("timestamp") OVER (PARTITION BY name ORDER BY "timestamp") AS prev
          FROM (""" + _DUCK_FIELDS + """) WHERE ok AND name IS NOT NULL)))
GROUP BY name, sid
"""


# ---------------------------------------------------------------- latest profiles

def _profiles(rows: DataFrame) -> DataFrame:
    return decoded(rows).filter(F.col("decoded") & F.col("name").isNotNull()).select(
        "name", "age", "width", "sex", "timestamp", "partition", "offset")


def profile_stream(stream: DataFrame, path: str, checkpoint: str, n_buckets: int = 16, trigger: str | None = "1 second"):
    """Keep the latest profile of every person named in a stream of messages in the table at `path`."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(_profiles(batch), path, batch_id, "name", ["timestamp", "partition", "offset"], n_buckets)
    return foreach_batch(stream, handle, checkpoint, trigger=trigger)


def person_profile_table_job(spark: SparkSession, base: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """The latest profile of every person named in the message stream, from a table that each batch updates.

    The latest message is the one with the greatest time, then partition, then offset; all fields come from
    it. The table is the same for any order of arrival, and after stops and repeated batches.
    """
    out, checkpoint = places(spark, "person-profiles", out, checkpoint)
    profile_stream(_stream(spark, base), out, checkpoint, trigger=None)
    return current_rows(spark, out, _profiles(messages(spark, base)).schema)


PERSON_PROFILE_TABLE_SQL = """
SELECT name, age, width, sex, "timestamp", "partition", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS place
  FROM (""" + _DUCK_FIELDS + """) WHERE ok AND name IS NOT NULL) WHERE place = 1
"""


# ---------------------------------------------------------------- fields of the payloads

def payload_values(rows: DataFrame) -> DataFrame:
    """The payload of each message key that is one JSON object, parsed once and kept whole as a VARIANT.

    As the first of two elements of an array, text with anything after the object gives no or
    other elements. An object may repeat a name.
    """
    pair = F.from_json(F.concat(F.lit("["), F.col("key"), F.lit(",'_end']")), "variant", {"allowSingleQuotes": "true"})
    with setting(rows.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        parsed = staged(rows.select(F.monotonically_increasing_id().alias("message"), pair.alias("pair")), "payload-values")
    value = F.variant_get("pair", "$[0]", "variant")
    whole = (F.try_variant_get("pair", "$[1]", "string") == "_end") & F.try_variant_get("pair", "$[2]", "variant").isNull()
    return parsed.filter(whole & F.schema_of_variant(value).startswith("OBJECT")).select("message", value.alias("value"))


def value_type(value: Column) -> Column:
    """What a JSON value is written as: object, array, string, boolean, null or number."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return (F.when(name.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"), F.lower(name)).when(name == "VOID", "null").otherwise("number"))


def message_field_profile_job(spark: SparkSession, base: str) -> DataFrame:
    """Every field that message payloads carry, by path and type, with the messages that have it and their share.

    Nested fields are named from the outside in, `a.b`; elements of an array are `a[]`. One level of nesting is
    opened at a time, until no object or array is left; new fields need no change here.
    """
    level = payload_values(messages(spark, base))
    total = level.count()
    level, counts = level.withColumn("path", F.lit("")), []
    while True:
        inside = level.lateralJoin(spark.tvf.variant_explode(F.col("value").outer()).toDF("pos", "name", "inner"))
        name = F.when(F.col("name").isNull(), "[]").when(F.col("path") == "", F.col("name")).otherwise(F.concat(F.lit("."), F.col("name")))
        found = inside.select("message", F.concat("path", name).alias("path"), value_type(F.col("inner")).alias("type"), F.col("inner").alias("value"))
        # Only elements of arrays can have one path twice in a message.
        listed = F.contains("path", F.lit("[]"))
        counts += [found.filter(~listed).groupBy("path", "type").agg(F.count(F.lit(1)).alias("n_messages")),
                   found.filter(listed).groupBy("path", "type").agg(F.count_distinct("message").alias("n_messages"))]
        level = staged(found.filter(F.col("type").isin("object", "array")).select("message", "value", "path"), "nested-values")
        if level.isEmpty():
            break
    return reduce(DataFrame.unionByName, counts).withColumn("share", F.col("n_messages") / F.lit(total))
