import json
import os
import random
import shutil
from collections import defaultdict

from cairn.plans import messages
from cairn.sources.messages import landed_message_stream
from cairn.streaming.keyed_table import current_rows, merge_batch
from tests.compare import assert_same_rows, duck

ROW = "name string, age string, at long, no long"


def stored_files(path):
    return {os.path.join(folder, f): os.path.getmtime(os.path.join(folder, f)) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_any_order_and_retries_give_one_table(spark, scratch):
    random.seed(8)
    rows = [(f"n{random.randrange(30)}", random.choice(["1", None]), random.randrange(20), i) for i in range(200)]
    want = {}
    for row in sorted(rows, key=lambda r: r[2:]):
        want[row[0]] = row
    for turn in range(2):
        random.shuffle(rows)
        batches = [spark.createDataFrame(rows[i:i + 50], ROW) for i in range(0, 200, 50)] + [spark.createDataFrame([], ROW)]
        path = f"{scratch}/table{turn}"
        for number, batch in enumerate(batches):
            merge_batch(batch, path, number, "name", ["at", "no"], 4)
            if number in (0, 2):
                merge_batch(batch, path, number, "name", ["at", "no"], 4)
        assert {r.name: tuple(r) for r in current_rows(spark, path, batches[0].schema).collect()} == want


def test_a_batch_writes_only_its_buckets(spark, scratch):
    path = f"{scratch}/table"
    merge_batch(spark.createDataFrame([(f"n{i}", "1", 1, i) for i in range(50)], ROW), path, 0, "name", ["at", "no"], 8)
    before = stored_files(path)
    merge_batch(spark.createDataFrame([("n7", "2", 2, 0)], ROW), path, 1, "name", ["at", "no"], 8)
    after = stored_files(path)
    assert before.items() <= after.items() and len(set(after) - set(before)) == 1
    assert current_rows(spark, path, spark.createDataFrame([], ROW).schema).count() == 50


def test_stream_resumes(spark, sf_small, scratch):
    table = spark.read.parquet(f"{sf_small}/messages.parquet").repartition(4)
    table.write.parquet(f"{scratch}/all")
    parts = sorted(f for f in os.listdir(f"{scratch}/all") if f.endswith(".parquet"))
    os.mkdir(f"{scratch}/landed")
    for some in (parts[:2], parts[2:]):
        for part in some:
            shutil.copy(f"{scratch}/all/{part}", f"{scratch}/landed/{part}")
        stream = landed_message_stream(spark, f"{scratch}/landed", 1)
        messages.profile_stream(stream, f"{scratch}/table", f"{scratch}/checkpoint", trigger=None)
    found = current_rows(spark, f"{scratch}/table", messages._profiles(table).schema)
    assert_same_rows(found, duck(messages.PERSON_PROFILE_TABLE_SQL, sf_small))


def plain_fields(value, path=""):
    """Path and type of everything inside a JSON value."""
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    inside = [(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict) else [(f"{path}[]", v) for v in value]
    for name, inner in inside:
        yield name, kinds.get(type(inner), "number")
        if isinstance(inner, (dict, list)):
            yield from plain_fields(inner, name)


def test_fields_of_nested_payloads(spark, scratch):
    # Payloads made up for the test, some of them malformed.
    keys = ['{"a": 1, "b": {"c": [1, "x", {"d": null}], " e": {}}}', '{"a": "1", "b": []}', "{}", '{"a": true, "f[]": 2.5e3, "b": [[1], [2, {"d": 1}]]}', '{"a": 1}']
    bad = ["{'a':1", "{'a':1} x", "{'a':1},{'b':2}", "", None, "[1]", "7"]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys + bad + ["{'a': 'single', 'a': 'twice'}"])], "key string, offset long")
    rows.write.parquet(f"{scratch}/messages.parquet")
    want = defaultdict(int)
    for key in keys:
        for found in set(plain_fields(json.loads(key))):
            want[found] += 1
    want["a", "string"] += 1
    got = {(r.path, r.type): (r.n_messages, r.share) for r in messages.message_field_profile_job(spark, scratch).collect()}
    assert got == {k: (n, n / (len(keys) + 1)) for k, n in want.items()}
