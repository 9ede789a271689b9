import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cairn.llm import quality


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside))


def test_counts_match_plain_ones():
    random.seed(1)
    texts = [None, "", " \n\n ", "a\na\n a\na", "x y z w v # $ é𝒳", "a b c d e a b c d e", "a a a a a a a", "\x1c \x85"]
    texts += ["".join(random.choice("ab \n#") for _ in range(random.randrange(200))) for _ in range(200)]
    for text in texts:
        assert quality.measure(text)[:5] == plain_counts(text), repr(text)


def test_base_rules_and_labels(spark):
    good = lambda i: " ".join(f"word{i}x{j}" + ",."[j % 2] * (j % (2 + i % 7) == 0) for j in range(40)) + "&" * (i % 3)
    odd = lambda i: " ".join(f"#$%{i}&{j}|" for j in range(40))  # made up for the test
    rows = [(i, good(i), "keep") for i in range(300)] + [(1000 + i, odd(i), "odd") for i in range(30)]
    rows += [(2000, None, None), (2001, "", ""), (2002, "too short", ""), (2003, "one two three four five " * 9, ""), (None, good(7), ""), (0, good(0), "keep")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, measures string")
    labels = spark.createDataFrame([(i, 1) for i in range(200)] + [(1000 + i, 0) for i in range(15)] + [(5, None), (6, 7), (2000, 0)], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*range(300), None, 0])
    judged = quality.score_documents(docs, labels)
    assert {r.doc_id for r in judged.filter("base_failed").collect()} == {2000, 2001, 2002, 2003}
    assert quality.keep_good(docs, labels.limit(0)).count() == len(rows) - 4
    assert quality.keep_good(docs.limit(0), labels).count() == 0


def test_good_documents_stay(spark, sf_mid):
    docs, labels = (spark.read.parquet(os.path.join(sf_mid, f"{t}.parquet")) for t in ("documents", "labels"))
    judged = quality.score_documents(docs, labels).join(labels, "doc_id").filter("not base_failed")
    share = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] >= 0.98 and share[0] < 0.5
