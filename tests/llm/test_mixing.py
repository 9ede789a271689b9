from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cairn.llm import mixing

WORDS = "doc_id long, source string, text string, size int, key string"


def plain_targets(sizes, share, most):
    """Deal out by weight; what is above a source's limit goes round again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, open_sources, left = dict.fromkeys(names, 0.0), set(names), share * sum(sizes.values())
    while left > 1e-9 and open_sources:
        total = sum(weight[s] for s in open_sources)
        for s in open_sources:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in open_sources)
        for s in list(open_sources):
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                open_sources.remove(s)
    return target


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 7, "c": 50, None: 900, "é": 3, "z": 0}, {"a": 5}, {None: 0}, {"b": 10, "a": 10, "c": 10}])
def test_targets_match_dealing_in_turns(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert got == pytest.approx(plain_targets(sizes, 1.5, 2), abs=1e-6)


def test_sources_come_near_their_targets(spark):
    rows = [(i, ["hot", "b", "c", None][min(3, i % 12 // 3 if i % 2 else 0)], " ".join(["word"] * (i % 37)), 1, "k") for i in range(6000)]
    rows += [(7, "d", None, 1, "k"), (None, "d", "a b", 1, "k"), (None, "d", "a b", 1, "k")]
    docs = spark.createDataFrame(rows, WORDS)
    mix = mixing.mix_sources(docs)
    taken, size, target = defaultdict(int), defaultdict(int), {}
    for r in mix.collect():
        taken[r.source] += r.size * r.copies
        size[r.source] += r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 2 and r.source_size >= r.size
    assert len(target) == 5 and target == pytest.approx(plain_targets(size, 1.5, 2))
    assert all(abs(taken[s] - target[s]) <= 40 for s in target)
    again = mixing.mix_sources(docs.repartition(7))
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, mix.collect()))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == mix.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_better_documents_are_sampled_more_often(spark):
    prose, odd = "these words have common length here", "x " * 6
    docs = spark.createDataFrame([(i, "ab"[i % 7 == 0], (prose, odd)[i % 2], 0, "") for i in range(8000)], WORDS)
    mix = mixing.mix_sources(docs, weights=(1,), share=0.5).filter("source = 'a'")
    share = {r.odd: r.taken for r in mix.groupBy((F.col("doc_id") % 2).alias("odd")).agg(F.avg("copies").alias("taken")).collect()}
    assert share[0] > 1.3 * share[1] > 0
