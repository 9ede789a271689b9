"""Word jobs over text lines: tokens, counts, top words and streaming window counts.

Words are the pieces of a line split on single spaces with empty pieces dropped;
case, punctuation and tabs inside a piece are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.text import words
from cairn.operators.relational import top_k
from cairn.sources.tables import read_table
from cairn.streaming.runner import batch_folder, foreach_batch, places, windowed_aggregate
from cairn.sources.messages import landed_stream, table_files

# Lateness the streaming word counts allow for lines arriving out of order.
WORD_LATENESS = "5 minutes"


def tokens(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per word with its 0-based position among the line's words."""
    return lines.select(*keep, F.posexplode(words(value)).alias("pos", "word")) \
                .withColumn("pos", F.col("pos").cast("int"))


def count_words(lines: DataFrame, value: str = "value", by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each word (optionally per extra grouping columns).

    Counting is partially aggregated in every task before the shuffle, so a very
    frequent word costs one row per task, not one per occurrence.
    """
    exploded = lines.select(*by, F.explode(words(value)).alias("word"))
    return exploded.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Count each distinct word over all text lines."""
    return count_words(read_table(spark, base, "word_lines"))


WORD_COUNT_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM word_lines WHERE value IS NOT NULL)
WHERE word <> ''
GROUP BY word
"""


def word_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Explode text lines into one row per word with its position."""
    return tokens(read_table(spark, base, "word_lines"))


WORD_TOKENS_SQL = """
SELECT line_id, CAST(unnest(range(0, len(w))) AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT line_id, list_filter(string_split(value, ' '), lambda x: x <> '') AS w
      FROM word_lines WHERE value IS NOT NULL)
"""


def word_top_k(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k most frequent words, ranked by count descending then word ascending."""
    counts = count_words(read_table(spark, base, "word_lines"))
    return top_k(counts, [F.col("n").desc(), F.col("word").asc()], k).select("rank", "word", "n")


WORD_TOP_K_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT row_number() OVER (ORDER BY n DESC, word ASC) AS rank, word, n
  FROM (""" + WORD_COUNT_SQL + """)
) WHERE rank <= 20
"""


def _word_windows(size: str, slide: str | None = None):
    """Counts per window and word; for sliding windows, counts per step are added up."""
    def build(rows: DataFrame) -> DataFrame:
        exploded = rows.select(F.window("arrived_at", slide or size).alias("w"), F.explode(words("value")).alias("word"))
        counted = exploded.groupBy("w", "word").agg(F.count(F.lit(1)).alias("n"))
        if slide:
            counted = counted.groupBy(F.window(F.window_time("w"), size, slide).alias("w"), "word").agg(F.sum("n").alias("n"))
        return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                              "word", "n")
    return build


WORD_LINE_SCHEMA = "line_id bigint, arrived_at timestamp, value string"


def word_window_counts(spark: SparkSession, base: str, size: str, slide: str | None, lateness: str, name: str,
                       out: str | None, checkpoint: str | None) -> DataFrame:
    """Word counts per event-time window of arrival, as an append-mode streaming aggregate."""
    out, checkpoint = places(spark, name, out, checkpoint)
    stream = landed_stream(spark, table_files(base, "word_lines"), WORD_LINE_SCHEMA)
    return windowed_aggregate(stream, read_table(spark, base, "word_lines"), _word_windows(size, slide), "arrived_at",
                              lateness, size, out, checkpoint, keys=["window_start", "word"])


def word_minute_count(spark: SparkSession, base: str, lateness: str = WORD_LATENESS,
                      out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Streaming word counts per one-minute window of arrival time, emitted once final."""
    rows = word_window_counts(spark, base, "1 minute", None, lateness, "word-minute", out, checkpoint)
    return rows.select("window_start", "word", "n")


WORD_MINUTE_COUNT_SQL = """
SELECT time_bucket(INTERVAL '1 minute', arrived_at) AS window_start, word, count(*) AS n
FROM (SELECT arrived_at, unnest(string_split(value, ' ')) AS word FROM word_lines WHERE value IS NOT NULL)
WHERE word <> ''
GROUP BY ALL
"""


def word_sliding_window_count(spark: SparkSession, base: str, size: str = "10 seconds",
                              slide: str = "1 second", lateness: str = WORD_LATENESS,
                              out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Word counts over the last 10 seconds of the stream, refreshed every second."""
    rows = word_window_counts(spark, base, size, slide, lateness, "word-sliding", out, checkpoint)
    return rows.select("window_start", "word", "n")


WORD_SLIDING_WINDOW_COUNT_SQL = """
SELECT to_timestamp(floor(epoch(arrived_at)) - k) AS window_start, word, count(*) AS n
FROM (SELECT arrived_at, unnest(string_split(value, ' ')) AS word FROM word_lines WHERE value IS NOT NULL),
     range(0, 10) AS r(k)
WHERE word <> ''
GROUP BY ALL
"""


def word_stream_batch_count(spark: SparkSession, base: str, lateness: str = WORD_LATENESS,
                            out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Word counts within each one-second batch of arrival; counts never carry over.

    A batch is the second a line arrived in, so a second split across two
    micro-batches still gives one count per word.
    """
    rows = word_window_counts(spark, base, "1 second", None, lateness, "word-batches", out, checkpoint)
    return rows.select(F.col("window_start").alias("batch_start"), "word", "n")


WORD_STREAM_BATCH_COUNT_SQL = """
SELECT to_timestamp(floor(epoch(arrived_at))) AS batch_start, word, count(*) AS n
FROM (SELECT arrived_at, unnest(string_split(value, ' ')) AS word FROM word_lines WHERE value IS NOT NULL)
WHERE word <> ''
GROUP BY ALL
"""


def micro_batch_word_counts(stream: DataFrame, out: str, checkpoint: str, trigger: str | None = "1 second"):
    """Count words inside each micro-batch as it arrives (counts reset every batch).

    Each batch's counts go to their own folder, replaced if the batch is retried.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        count_words(batch).write.mode("overwrite").parquet(batch_folder(out, batch_id))
    return foreach_batch(stream, handle, checkpoint, trigger=trigger)


def day_word_counts(spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Word counts per day of delivery over text files that arrive in `folder`/day=yyyy-MM-dd.

    The files are read as a stream. Each batch writes its own counts, replaced if the batch is
    retried, and the result adds them up; with `out` and `checkpoint` given, a later run reads only
    files that arrived since. A line break of any kind ends a word.
    """
    out, checkpoint = places(spark, "day-words", out, checkpoint)
    lines = spark.readStream.schema("value string, day date").text(folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        count_words(batch, by=("day",)).write.mode("overwrite").parquet(batch_folder(out, batch_id))

    foreach_batch(lines, handle, checkpoint)
    counts = spark.read.schema("day date, word string, n bigint, batch_id bigint").parquet(out)
    return counts.groupBy("day", "word").agg(F.sum("n").alias("n"))


DAY_WORD_COUNTS_SQL = """
SELECT CAST(arrived_at AS DATE) AS day, word, count(*) AS n
FROM (SELECT arrived_at, unnest(string_split(replace(replace(value, chr(13), ' '), chr(10), ' '), ' ')) AS word
      FROM word_lines WHERE value IS NOT NULL)
WHERE word <> ''
GROUP BY ALL
"""
