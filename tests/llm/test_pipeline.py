"""Each stage of the corpus pipeline against a plain version, on the rows that the stage before it kept."""

import os
from collections import Counter

import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe

import corpus_pipeline
from cairn.llm import bpe, mixing, simhash
from cairn.llm.staging import stage
from tests.llm.test_quality import plain_counts
from tests.llm.test_repeats import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BIG = 2**60
PASSAGE = prose("shared", 64)


def made_up_texts():
    """Made up for the test: ordinary texts, junk, copies and texts that share a passage; ids too large for floating point."""
    texts = {BIG + i: prose(f"t{i}x", 40 + 8 * (i % 9)) for i in range(60)}
    texts |= {BIG + 100: None, BIG + 101: "", BIG + 102: "too short", BIG + 103: "one two three four five " * 9}
    texts |= {BIG + 200 + i: texts[BIG + i] for i in range(0, 20, 2)} | {BIG + 300 + i: texts[BIG + i].upper() + "\n" for i in range(0, 9, 3)}
    texts |= {BIG + 400 + i: f"{prose(f'p{i}x', 48)}\n{PASSAGE}\n{prose(f'q{i}x', 48)}" for i in range(5)}
    return texts


def rows_of(docs):
    return Counter((r.doc_id, r.text, r.source) for r in docs.collect())


def plain_good(rows):
    def good(text):
        words, *_, repeated = plain_counts(text)
        return words >= 10 and 100 * repeated <= 20 * words
    return Counter({row: n for row, n in rows.items() if good(row[1])})


def plain_without_copies(rows):
    kept, groups = Counter(), []
    for row in sorted(rows):
        mark = simhash.simhash(row[1])
        near = [g for g in groups if any(((mark ^ other) & (2**64 - 1)).bit_count() <= 2 for other in g)]
        groups = [g for g in groups if g not in near] + [{mark}.union(*near)]
        if not near:
            kept[row] = 1
    return kept


def plain_cut(rows):
    first = min(doc_id for doc_id, text, _ in rows if PASSAGE in text)
    return Counter((i, text if i == first else text.replace(PASSAGE, ""), source) for i, text, source in rows)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """What goes into each stage, and what comes out of the last."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", ["a", "b", None][i % 3], len(text or "")) for i, text in made_up_texts().items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    # Without labels only the fixed rules reject documents.
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    tables = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, step in corpus_pipeline.STAGES:
        tables.append(stage(step(spark, tables[-1], folder), name.replace(" ", "-")))
    return tables


def test_columns_stay_until_the_last_stage(stages):
    assert all(t.columns == stages[0].columns for t in stages[:-1])


@pytest.mark.parametrize("number, plain", list(enumerate([plain_good, plain_without_copies, plain_cut])))
def test_filtering_stages(stages, number, plain):
    before, after = rows_of(stages[number]), rows_of(stages[number + 1])
    assert after == plain(before) and after != before


def test_mix_takes_whole_documents_up_to_the_targets(stages):
    before, after = rows_of(stages[3]), rows_of(stages[4])
    assert set(after) <= set(before) and max(after.values()) <= 2
    size = lambda row: len(row[1].split())
    targets = mixing.source_targets(stages[3].selectExpr("source", "size(split(trim(text), '\\\\s+')) as size").groupBy("source").sum("size").toDF("source", "source_size"))
    for r in targets.collect():
        taken = sum(size(row) * n for row, n in after.items() if row[2] == r.source)
        assert abs(taken - r.target) <= max(size(row) for row in before if row[2] == r.source)


def test_tokens_are_those_of_the_library(stages):
    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = Counter((r.doc_id, tuple(plain.encode_ordinary(r.text))) for r in stages[4].collect())
    assert Counter((r.doc_id, tuple(r.ids)) for r in stages[5].collect()) == want
    assert all(r.n_tokens == len(r.ids) for r in stages[5].collect())
