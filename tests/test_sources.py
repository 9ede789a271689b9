from cairn.sources.messages import DEFAULT_PRODUCER_SETTINGS, kafka_reader_options, kafka_writer_options
from cairn.sources.lines import labeled_points, schema_from_names, vectors
from cairn.functions.text import jvm_trim, split_drop_trailing_empty, split_keep_empty


def test_kafka_options():
    opts = kafka_reader_options("b1:9092", "t", min_partitions=5)
    assert opts["subscribe"] == "t" and opts["startingOffsets"] == "earliest" and opts["minPartitions"] == "5"
    w = kafka_writer_options("b1:9092", "t", {"retries": "3"})
    assert w["kafka.acks"] == "all" and w["kafka.retries"] == "3" and w["kafka.linger.ms"] == "1"
    assert w["kafka.batch.size"] == DEFAULT_PRODUCER_SETTINGS["batch.size"] == "16384"


def test_split_and_trim(spark):
    # Values made up for the test: trailing empty fields and control characters.
    df = spark.createDataFrame([("a|b||",), ("\t x \x00",)], "v string")
    row = df.select(split_keep_empty("v", "|").alias("k"), split_drop_trailing_empty("v", "|").alias("d"),
                    jvm_trim("v").alias("t")).collect()
    assert row[0]["k"] == ["a", "b", "", ""] and row[0]["d"] == ["a", "b"]
    assert row[1]["t"] == "x"


def test_labeled_points_reasons(spark):
    # Lines made up for the test: one per parsing outcome.
    rows = [(1, "5,1 1"), (2, ""), (3, "5,1,1"), (4, "x,1 1"), (5, "5,1  1"), (6, "5,1 2 3"), (7, " 5 , 1 1 ")]
    got = {r["line_id"]: (r["reason"], r["features"]) for r in
           labeled_points(spark.createDataFrame(rows, "line_id long, value string")).collect()}
    assert got[1] == (None, [1.0, 1.0]) and got[7] == (None, [1.0, 1.0])
    assert [got[i][0] for i in (2, 3, 4, 5, 6)] == ["no_comma", "extra_comma", "bad_label", "bad_features",
                                                   "bad_features"]


def test_vectors_any_length(spark):
    # Vector lines made up for the test.
    rows = [(1, "1 2 3"), (2, "1  2"), (3, ""), (4, "1 x")]
    got = {r["line_id"]: (r["valid"], r["features"]) for r in
           vectors(spark.createDataFrame(rows, "line_id long, value string")).collect()}
    assert got == {1: (True, [1.0, 2.0, 3.0]), 2: (False, None), 3: (False, None), 4: (False, None)}


def test_schema_from_names():
    assert [f.name for f in schema_from_names("name age").fields] == ["name", "age"]


def test_text_line_stream_counts_words(spark, scratch):
    from cairn.plans.words import micro_batch_word_counts
    from cairn.sources.messages import text_line_stream
    import os
    # Made-up text files landed in a folder.
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.txt", "w") as f:
        f.write("a b a\nb\n")
    words_out = f"{scratch}/out"
    micro_batch_word_counts(text_line_stream(spark, f"{scratch}/in", max_files_per_trigger=1), words_out,
                            f"{scratch}/ck", trigger=None)
    got = {r["word"]: r["n"] for r in spark.read.parquet(words_out).collect()}
    assert got == {"a": 2, "b": 2}


def test_kafka_envelope_casts_binary_payloads(spark):
    import datetime as dt

    from cairn.sources.messages import MESSAGE_SCHEMA, kafka_envelope
    # A made-up record shaped like the Kafka source's rows (binary key and value).
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame([(bytearray("{'name':'王'}".encode()), None, "t", 0, 5, ts, 0)],
                                "key binary, value binary, topic string, partition int, offset long, "
                                "timestamp timestamp, timestampType int")
    out = kafka_envelope(raw)
    assert out.schema == MESSAGE_SCHEMA
    row = out.first()
    assert row["key"] == "{'name':'王'}" and row["value"] is None and row["offset"] == 5


def test_typed_json_scan(spark, scratch):
    import os

    from cairn.sources.records import PERSON_SCHEMA, json_typed_scan
    # Made-up JSON person lines, one with an extra field and one without an age.
    os.makedirs(f"{scratch}/people")
    with open(f"{scratch}/people/part.json", "w") as f:
        f.write('{"name":"Bo","age":3}\n{"age":4,"name":"Cy","city":"x"}\n{"name":"Di"}\n')
    rows = sorted(tuple(r) for r in json_typed_scan(spark, f"{scratch}/people", PERSON_SCHEMA).collect())
    assert rows == [("Bo", 3), ("Cy", 4), ("Di", None)]
