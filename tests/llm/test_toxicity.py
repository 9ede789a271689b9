import os

from pyspark.sql import functions as F

from cairn.llm import queries, toxicity


def test_held_out_documents(spark, sf_mid):
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet")).filter("toxic is not null")
    scored = queries.document_toxicity(spark, sf_mid).join(labels, "doc_id").filter("held_out")
    right = scored.select(F.avg((F.col("predicted") == F.col("toxic")).cast("int")), F.count("*")).first()
    assert right[0] >= 0.95 and right[1] > 50


def test_odd_rows(spark):
    # Made up for the test: one word stands for toxic text.
    rows = [(i, f"plain words number{i}" + (" blorghest" if i % 5 == 0 else "") + " here") for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, "¡!"), (None, "BLORGHEST"), (1, "repeated id"), (1003, "w" * 300_000)]
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(1000, 0), (3, None), (4, 9)], "doc_id long, toxic int")
    scored = {(r.doc_id, r.gain > 0): r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all((score >= 0.5) == (i is None or i < 1000 and i % 5 == 0) for (i, _), score in scored.items())
    unlabelled = toxicity.score_toxicity(docs, labels.limit(0))
    assert unlabelled.count() == len(rows) and unlabelled.filter("score >= 0.5").count() == 0
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_likelihood_never_falls():
    scores = toxicity.calibrated({0: (90, 1), 2: (5, 5), 3: (9, 2), 7: (0, 20)})
    assert scores == sorted(scores) and len(scores) == toxicity.MOST_GAIN + 1 and scores[0] < 0.1 and scores[-1] > 0.9
