from cairn.plans import words
from tests.compare import assert_same_rows, duck


def test_word_count_matches_sql(spark, sf_mid):
    assert_same_rows(words.word_count(spark, sf_mid), duck(words.WORD_COUNT_SQL, sf_mid))


def test_word_tokens_matches_sql(spark, sf_mid):
    assert_same_rows(words.word_tokens(spark, sf_mid), duck(words.WORD_TOKENS_SQL, sf_mid))


def test_word_top_k_matches_sql(spark, sf_mid):
    assert_same_rows(words.word_top_k(spark, sf_mid), duck(words.WORD_TOP_K_SQL, sf_mid))


def test_words_keep_case_punctuation_and_tabs(spark):
    # Lines made up for the test: double spaces, tabs, punctuation, NULL and empty lines.
    df = spark.createDataFrame([(1, "Ka ka, ka  ka"), (2, "a\tb  "), (3, None), (4, "")], "line_id long, value string")
    got = {r["word"]: r["n"] for r in words.count_words(df).collect()}
    assert got == {"Ka": 1, "ka,": 1, "ka": 2, "a\tb": 1}
    toks = sorted((r["line_id"], r["pos"], r["word"]) for r in words.tokens(df).collect())
    assert toks == [(1, 0, "Ka"), (1, 1, "ka,"), (1, 2, "ka"), (1, 3, "ka"), (2, 0, "a\tb")]


def test_streaming_word_windows_match_batch(spark, sf_small):
    assert_same_rows(words.word_minute_count(spark, sf_small), duck(words.WORD_MINUTE_COUNT_SQL, sf_small))
    assert_same_rows(words.word_sliding_window_count(spark, sf_small),
                     duck(words.WORD_SLIDING_WINDOW_COUNT_SQL, sf_small))
    assert_same_rows(words.word_stream_batch_count(spark, sf_small),
                     duck(words.WORD_STREAM_BATCH_COUNT_SQL, sf_small))


def test_micro_batch_counts_reset_every_batch(spark, scratch):
    # Two landed files of made-up lines, one per micro-batch.
    spark.createDataFrame([(1, "a b a")], "line_id long, value string").coalesce(1).write.parquet(f"{scratch}/in/f1")
    spark.createDataFrame([(2, "a")], "line_id long, value string").coalesce(1).write.parquet(f"{scratch}/in/f2")
    stream = (spark.readStream.schema("line_id long, value string").option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(f"{scratch}/in"))
    words.micro_batch_word_counts(stream, f"{scratch}/out", f"{scratch}/ck", trigger=None)
    got = sorted((r["batch_id"], r["word"], r["n"]) for r in spark.read.parquet(f"{scratch}/out").collect())
    per_batch = {}
    for b, w, n in got:
        per_batch.setdefault(b, {})[w] = n
    assert sorted(per_batch.values(), key=len) == [{"a": 1}, {"a": 2, "b": 1}]


def test_window_counts_on_empty_input(spark, scratch):
    # An empty landing folder: the stream runs no batch, every window comes from the batch pass.
    empty = spark.createDataFrame([], words.WORD_LINE_SCHEMA)
    empty.write.parquet(f"{scratch}/word_lines.parquet")
    assert words.word_minute_count(spark, scratch).count() == 0


def test_window_counts_resume_after_stop(spark, sf_small, scratch):
    import time

    from pyspark.sql import functions as F

    from cairn.sources.messages import landed_stream
    from cairn.sources.tables import read_table
    from cairn.streaming.runner import parquet_sink, windowed_aggregate

    lines = read_table(spark, sf_small, "word_lines")
    middle = lines.agg(F.percentile_approx("arrived_at", 0.5)).first()[0]
    lines.filter(F.col("arrived_at") < middle).coalesce(1).write.parquet(f"{scratch}/in")
    time.sleep(1.5)
    lines.filter(F.col("arrived_at") >= middle).coalesce(1).write.mode("append").parquet(f"{scratch}/in")

    def stream():
        return landed_stream(spark, f"{scratch}/in", words.WORD_LINE_SCHEMA, max_files_per_trigger=1)

    build = words._word_windows("1 minute")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    first = parquet_sink(build(stream().withWatermark("arrived_at", words.WORD_LATENESS)), out, ck, trigger="1 second")
    while not first.recentProgress or first.recentProgress[-1]["numInputRows"] == 0:
        time.sleep(0.2)
    first.stop()
    resumed = windowed_aggregate(stream(), lines, build, "arrived_at", words.WORD_LATENESS, "1 minute", out, ck,
                                 keys=["window_start", "word"])
    assert_same_rows(resumed.select("window_start", "word", "n"), duck(words.WORD_MINUTE_COUNT_SQL, sf_small))
