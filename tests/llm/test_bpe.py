import os
import random

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cairn.llm import bpe, queries

with open(queries.ranks_path(), "rb") as file:
    ENCODER = bpe.Encoder(file.read())
LIBRARY = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ENCODER.ranks, special_tokens={})
SNIPPETS = ["'re", "'r", "e", "'", "'ll", " ", "  ", "\n", "\r\n\t", "word", "Ünï", "中文", "12", "³", "!?", "...", " ", "🙂", "'s", "<|endoftext|>", "\x00"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(SNIPPETS), max_size=40), st.integers(1, 9))
def test_halves_join_to_what_the_whole_text_gives(parts, leaf):
    text = "".join(parts)
    ids = ENCODER.encode(text, leaf).tolist()
    assert ids == LIBRARY.encode_ordinary(text)
    assert ENCODER.decode(ids) == text.encode()


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=60), st.integers(1, 5))
def test_any_text(text, leaf):
    assert ENCODER.encode(text, leaf).tolist() == LIBRARY.encode_ordinary(text)


def test_long_texts():
    random.seed(3)
    for text in ("a" * 50_000, " " * 50_000 + "x", "'" * 30_000, " ".join(random.choice(SNIPPETS) for _ in range(30_000))):
        ids = ENCODER.encode(text).tolist()
        assert ids == LIBRARY.encode_ordinary(text) and ENCODER.decode(ids) == text.encode()


def test_digests(spark):
    rows = [(1, "some words, some more"), (2, None), (3, ""), (None, "é"), (1, "some words, some more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = queries.token_digests(spark, docs).collect()
    for (doc_id, text), row in zip(rows, got):
        ids = LIBRARY.encode_ordinary(text or "")
        want = spark.range(1).select(F.sha2(F.lit(" ".join(map(str, ids))), 256), F.sha2(F.lit(text or ""), 256)).first()
        assert tuple(row) == (doc_id, len(ids), *want)
    assert queries.token_digests(spark, docs.limit(0)).count() == 0
    assert os.path.basename(queries.ranks_path()) == queries.RANKS


def test_columns_of_ids_round_trip(spark):
    texts = [f"text {i} " * (i % 7) for i in range(1000)] + [None, "", "é🙂 " * 20_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    ranks = bpe.load_ranks(spark, queries.ranks_path())
    ids = docs.select("doc_id", bpe.encode(F.col("text"), ranks).alias("ids"))
    got = {r.doc_id: (r.ids, bytes(r.text)) for r in ids.select("doc_id", "ids", bpe.decode(F.col("ids"), ranks).alias("text")).collect()}
    assert got == {i: (LIBRARY.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)}
