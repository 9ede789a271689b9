from pyspark.sql import functions as F

from cairn.functions.format import concat_fields, date_stamp, row_to_map


def test_concat_and_map(spark):
    # A made-up row with a NULL in the middle.
    df = spark.createDataFrame([(1, None, "x")], "a int, b string, c string")
    row = df.select(concat_fields("|", "a", "b", "c").alias("s"), row_to_map("a", "c").alias("m"),
                    date_stamp(F.lit("2026-03-02 10:00:00").cast("timestamp")).alias("d")).first()
    assert row["s"] == "1||x" and row["m"] == {"a": "1", "c": "x"} and row["d"] == "2026-03-02"
