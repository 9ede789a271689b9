"""The SQL-checkable jobs over the small tables with nulls, repeated rows and repeated keys."""

import pytest

from cairn.plans import messages, words
from tests.compare import assert_same_rows, duck


STREAM_CASES = [
    (messages.message_decode_job, messages.MESSAGE_DECODE_JOB_SQL),
    (messages.message_minute_stats, messages.MESSAGE_MINUTE_STATS_SQL),
    (messages.message_sliding_window_counts, messages.MESSAGE_SLIDING_WINDOW_COUNTS_SQL),
    (words.word_minute_count, words.WORD_MINUTE_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_odd_tables_streaming(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(sql, odd_dir), rel=1e-7, abs_tol=1e-7)


def test_odd_dedup_keeps_null_bearing_messages(spark, odd_dir):
    got = messages.message_dedup_retries(spark, odd_dir)
    want = duck("""SELECT (SELECT count(*) FROM (SELECT DISTINCT key, value FROM messages
                                             WHERE key IS NOT NULL AND value IS NOT NULL))
                        + (SELECT count(*) FROM messages WHERE key IS NULL OR value IS NULL) AS n""", odd_dir)
    assert got.count() == int(want["n"][0])
