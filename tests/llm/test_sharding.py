import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cairn.llm import sharding


def test_growth_moves_documents_only_into_the_new_shard(spark):
    rows = [(i, "text é"[: i % 7]) for i in range(4000)] + [(None, None), (None, None), (5, "again"), (5, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    tree = sharding.even_tree(16)
    placed = sharding.assign_shards(docs, tree, sharding.with_own_region(tree, 16)).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in placed) == Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 1.35 * 250 and 150 < sum(r.grown_shard == 16 for r in placed) < 330
    assert sharding.assign_shards(docs.limit(0), tree, tree).count() == 0


def test_weights_rule_and_bound_movement(spark):
    tree = {"a": {"r": {0: 1.0, 1: 3.0}}, "b": {"r": {2: 4.0}, "s": {3: 0.0}}}
    heavier = {"a": tree["a"], "b": {"r": {2: 4.0}, "s": {3: 8.0}}}
    keys = spark.range(20_000).select(sharding.draw(tree, F.col("id")).alias("x"), sharding.draw(heavier, F.col("id")).alias("y"))
    rows = keys.collect()
    share = {s: n / 20_000 for s, n in Counter(r.x for r in rows).items()}
    assert share == pytest.approx({0: 0.125, 1: 0.375, 2: 0.5}, abs=0.02)
    assert all(r.y == r.x or r.y in (2, 3) for r in rows) and not any(r.x == 2 and r.y in (0, 1) for r in rows)
    with pytest.raises(ValueError, match="no shard"):
        sharding.draw({"a": {"r": {0: 0.0}}}, F.col("id"))
