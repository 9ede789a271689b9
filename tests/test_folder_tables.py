"""Streams read a table whether it is one file or a folder of part files, and resume after a stop."""

import shutil

import pytest
from pyspark.sql import functions as F

from cairn.plans import messages, tasks, words
from tests.compare import assert_same_rows, duck

STREAMED = {"messages": [
    (messages.message_decode_job, messages.MESSAGE_DECODE_JOB_SQL), (messages.message_replay_job, messages.MESSAGE_REPLAY_JOB_SQL),
    (messages.message_minute_stats, messages.MESSAGE_MINUTE_STATS_SQL), (messages.message_batch_sql, messages.MESSAGE_BATCH_SQL_SQL),
    (messages.message_sliding_window_counts, messages.MESSAGE_SLIDING_WINDOW_COUNTS_SQL),
    (messages.message_sliding_window, messages.MESSAGE_SLIDING_WINDOW_SQL), (messages.message_hour_text_sink, messages.MESSAGE_HOUR_TEXT_SINK_SQL),
    (messages.message_console_preview, messages.PARQUET_OPTIONS_READ_SQL)],
    "word_lines": [(words.word_minute_count, words.WORD_MINUTE_COUNT_SQL), (words.word_sliding_window_count, words.WORD_SLIDING_WINDOW_COUNT_SQL),
                   (words.word_stream_batch_count, words.WORD_STREAM_BATCH_COUNT_SQL)]}


@pytest.fixture(scope="module")
def folders(spark, sf_small, tmp_path_factory):
    """The small tables, those that streams read as folders of three files."""
    base = tmp_path_factory.mktemp("tables")
    for name in ("messages", "word_lines", "vector_lines"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")
    shutil.copy(f"{sf_small}/task_lines.parquet", base)
    return str(base)


@pytest.mark.parametrize("job, sql", [x for jobs in STREAMED.values() for x in jobs], ids=lambda x: getattr(x, "__name__", ""))
def test_same_rows_from_a_folder(spark, sf_small, folders, job, sql):
    assert_same_rows(job(spark, folders), duck(sql, sf_small), rel=1e-9)


def test_points_and_retries_from_a_folder(spark, sf_small, folders):
    for job in (tasks.point_stream_cluster_assign, messages.message_dedup_retries):
        assert job(spark, folders).count() == job(spark, sf_small).count() > 0


def test_windows_come_from_the_stream_itself(spark, folders, scratch):
    messages.message_sliding_window_counts(spark, folders, out=f"{scratch}/out", checkpoint=f"{scratch}/ck")
    assert spark.read.parquet(f"{scratch}/out").count() > 100


@pytest.mark.parametrize("job, sql", [STREAMED["messages"][0], STREAMED["messages"][2]], ids=["decode", "minutes"])
def test_stopped_jobs_resume(spark, sf_small, folders, scratch, job, sql):
    log = spark.read.parquet(f"{folders}/messages.parquet").withColumn("late", F.col("timestamp") >= "2026-03-09")
    base = f"{scratch}/tables"
    for late in (False, True):
        log.filter(F.col("late") == late).drop("late").write.mode("append").parquet(f"{base}/messages.parquet")
        got = job(spark, base, out=f"{scratch}/out", checkpoint=f"{scratch}/ck")
    assert_same_rows(got, duck(sql, sf_small), rel=1e-9)
    with pytest.raises(ValueError, match="both"):
        job(spark, base, out=f"{scratch}/out")
