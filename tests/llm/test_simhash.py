import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from cairn.llm import simhash
from cairn.operators.components import connected_components


def plain_simhash(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, max_bits=2):
    """Smallest index reachable over pairs that differ in at most so many bits."""
    root = list(range(len(values)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, a in enumerate(values):
        for j in range(i):
            if bin(a ^ values[j]).count("1") <= max_bits:
                a_root, b_root = sorted((find(i), find(j)))
                root[b_root] = a_root
    return [find(i) for i in range(len(values))]


def test_fingerprints_match_a_plain_count(spark):
    texts = ["", None, " \t\n", "One", "two WORDS", "a b c", "Ä É straße A b x y", "x " * 5000, "the cat sat on the mat " * 3, "\x1f a \x0b b"]
    assert [simhash.simhash(t) % 2**64 for t in texts] == [plain_simhash(t) for t in texts]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = docs.select(simhash.fingerprint("text").alias("f")).select(simhash.hex_digits("f").alias("f"))
    assert [r.f for r in got.collect()] == [f"{plain_simhash(t):016x}" for t in texts]


def test_groups_match_all_pairs(spark):
    random.seed(5)
    seeds = [random.getrandbits(64) for _ in range(12)] + [0, 2**64 - 1]
    values = [s ^ sum({1 << random.randrange(64) for _ in range(random.randrange(5))}) for s in seeds for _ in range(20)] + [0, 0]
    rows = spark.createDataFrame([(i, i, int(np.uint64(v).astype(np.int64))) for i, v in enumerate(values)], "row_id long, doc_id long, fingerprint long")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(rows).collect()}
    assert [got[i] for i in range(len(values))] == plain_groups(values)


def test_segment_tables_and_crowded_segments_find_all_groups(spark):
    random.seed(9)
    seeds = [random.getrandbits(64) for _ in range(6)]
    values = list({s ^ sum({1 << random.randrange(64) for _ in range(random.randrange(7))}) for s in seeds for _ in range(40)}
                  | {seeds[0] ^ sum({1 << random.randrange(32) for _ in range(8)}) for _ in range(60)})
    signed = [v - (v >> 63 << 64) for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for max_bits in (1, 2, 3):
        near = {(a, b) for a in values for b in values if a != b and (a ^ b).bit_count() <= max_bits}
        want = plain_groups(values, max_bits)
        # No value is crowded, some are, all are.
        for bucket in (1000, 20, 0):
            links = {(r.a % 2**64, r.b % 2**64) for r in simhash.hamming_links(prints, max_bits, bucket).collect()}
            assert links <= near and (bucket < 1000 or links == near)
            groups = {v: v for v in values}
            while any(groups[a] > groups[b] for a, b in links | {(b, a) for a, b in links}):
                for a, b in links:
                    groups[a] = groups[b] = min(groups[a], groups[b])
            assert len({(groups[v], w) for v, w in zip(values, want)}) == len(set(want)) == len(set(groups.values()))


def test_probes_are_never_broadcast(spark):
    prints = spark.range(50).select(F.xxhash64("id").alias("fingerprint"))
    plan = simhash.hamming_links(prints)._jdf.queryExecution().executedPlan().toString()
    assert [line for line in plan.splitlines() if "Join" in line and "Inner" in line and "SortMergeJoin" not in line] == []


def test_few_rows_for_each_fingerprint_and_none_through_the_driver(spark):
    prints = spark.range(500).select(F.xxhash64("id").alias("fingerprint"))
    for max_bits, pairs in enumerate((1, 3, 6, 10)):
        assert simhash.segment_tables(prints, max_bits).count() == pairs * 500
    # All of these share the bits of a pair of segments, so they meet by whole probes.
    half = spark.range(500).select(F.xxhash64("id").bitwiseAND(F.lit(-1 << 32)).alias("fingerprint"))
    for rows in (prints, half):
        plan = simhash.hamming_links(rows)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan


def test_groups_are_not_sent_through_the_driver(spark):
    prints = spark.range(50).select(F.col("id").alias("row_id"), F.col("id").alias("doc_id"), F.xxhash64("id").alias("fingerprint"))
    assert "BroadcastHashJoin" not in simhash.near_duplicate_groups(prints)._jdf.queryExecution().executedPlan().toString()


def test_links_within_one_bit_and_none(spark):
    prints = spark.createDataFrame([(0,), (1,), (3,), (7 << 40,)], "fingerprint long")
    assert {tuple(sorted(r)) for r in simhash.hamming_links(prints, 1).collect()} == {(0, 1), (1, 3)}
    assert simhash.hamming_links(prints, 0).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    roots = connected_components(links.union(links).union(spark.createDataFrame([(900, 901), (5, 5)], "a long, b long")))
    assert {(r.node, r.root) for r in roots.collect()} == {(i, 0) for i in range(1, 301)} | {(901, 900)}


def test_one_document_of_each_group_stays(spark):
    text = "some words that are long enough to be told apart from all of the others here"
    rows = [(3, text, "x"), (1, text.upper(), "y"), (1, text.upper(), "y"), (None, text, "z"), (7, None, None), (8, "", ""), (9, "other text", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.fingerprint or "") for r in kept.collect()) == [(1, "y"), (7, ""), (9, "w")]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
    groups = simhash.near_duplicates(docs)
    assert sorted((r.component_id) for r in groups.collect()) == [1, 1, 1, 1, 7, 7, 9]
