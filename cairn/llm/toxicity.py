"""Toxic documents by compression distance.

Two zstandard dictionaries are made from labelled texts, one of words typical of toxic texts and
one of ordinary words. A toxic word compresses better with the first. The gain of a text is the
largest one among its windows, and labelled texts tell how likely a gain means a toxic text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.staging import stage

#: Labelled documents that the dictionaries are made from, at most.
TRAINING_ROWS = 10_000
DICTIONARY_WORDS = 4000
MOST_GAIN = 40
_LEVEL = 3
_MEMORY = 300_000
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# The compressor finds no matches near the end of its input and stores short inputs as they are.
# This text stands around each window and in both dictionaries, so that only the window counts.
_FRAME = b"0123456789abcdefghijklmnopqrstuvwxyz"


def compressor(words: list[str]) -> zstandard.ZstdCompressor:
    """A compressor with a dictionary of words, the most important ones last, where they cost least."""
    content = b" " + " ".join(reversed(words)).encode() + b" " + _FRAME
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=_LEVEL)
    return zstandard.ZstdCompressor(level=_LEVEL, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False)


class GainMeter:
    """Bytes that the toxic dictionary saves over the ordinary one."""

    def __init__(self, toxic: list[str], ordinary: list[str]):
        self._toxic, self._ordinary = compressor(toxic), compressor(ordinary)
        self._known: dict[bytes, int] = {}

    def window(self, word: bytes) -> int:
        gain = self._known.get(word)
        if gain is None:
            if len(self._known) >= _MEMORY:
                self._known.clear()
            framed = b"%b %b %b" % (_FRAME, word, _FRAME)
            gain = self._known[word] = len(self._ordinary.compress(framed)) - len(self._toxic.compress(framed))
        return gain

    def text(self, text: str | None) -> int:
        """The largest gain of all windows, from 0 to MOST_GAIN; 0 without words."""
        words = set(_WORD.findall((text or "").encode("utf-8", "surrogatepass").translate(_LOWER)))
        return min(MOST_GAIN, max(0, max(map(self.window, words), default=0)))


def gains(text: Column, toxic: list[str], ordinary: list[str]) -> Column:
    """Column of the gains of texts."""

    @F.pandas_udf("int")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        meter = GainMeter(toxic, ordinary)
        for texts in batches:
            yield pd.Series([meter.text(t) for t in texts], dtype="int32")

    return of_texts(text)


def training_words(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[list[str], list[str]]:
    """Words for the toxic and for the ordinary dictionary, the most important first.

    At most `rows` labelled documents are read, spread by a hash of their id. A word counts once for
    each different word before it, so near copies of a text add next to nothing. A word is typical of
    toxic texts if it is surely over four times as frequent there: the rates are compared at the
    unfavourable ends of their ranges of two standard errors.
    """
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    gaps = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    words = F.array_remove(F.split(F.translate("text", capitals, capitals.lower()), gaps), "")
    texts = docs.join(F.broadcast(sample), "doc_id").filter("text != ''").select("toxic", words.alias("words"))
    follows = F.transform("words", lambda word, at: F.struct(word.alias("word"), F.xxhash64(word, F.get("words", at - 1)).alias("pair")))
    pairs = texts.select("toxic", F.inline(follows)).filter("length(word) <= 64").distinct()
    counts = stage(pairs.groupBy("word").agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_ordinary")), "training-words")
    n = counts.agg(F.sum("in_toxic").alias("toxic"), F.sum("in_ordinary").alias("ordinary")).first()
    low = (F.col("in_toxic") - 2 * F.sqrt("in_toxic")) / max(n.toxic or 0, 1)
    high = (F.col("in_ordinary") + 1 + 2 * F.sqrt(F.col("in_ordinary") + 1)) / max(n.ordinary or 0, 1)
    first = lambda words, by: [r.word for r in words.orderBy(F.desc(by), "word").limit(DICTIONARY_WORDS).collect()]
    return first(counts.filter(low > 4 * high), "in_toxic"), first(counts.filter("in_ordinary > 0"), "in_ordinary")


def calibrated(counts: dict[int, tuple[int, int]]) -> list[float]:
    """Likelihood of a toxic text for every gain from 0 to MOST_GAIN, never falling.

    `counts` has the labelled texts by gain: ordinary ones and toxic ones. Neighbouring gains
    whose likelihood would fall are pooled; each pool counts one more text with the overall rate.
    """
    ordinary, toxic = (sum(c[i] for c in counts.values()) for i in (0, 1))
    rate = (toxic + 0.5) / (ordinary + toxic + 1) if toxic else 0.01
    pools: list[list[float]] = []
    for gain in range(MOST_GAIN + 1):
        a, b = counts.get(gain, (0, 0))
        pools.append([b, a + b, 1])
        while len(pools) > 1 and (not pools[-1][1] or not pools[-2][1] or pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]):
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last)]
    scores = [(hits + rate) / (size + 1) for hits, size, width in pools for _ in range(int(width))]
    return [max(scores[: i + 1]) for i in range(len(scores))]


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Likelihood that each document is toxic: `doc_id, gain, score`.

    `docs` has `doc_id` and `text`; `labels` has `doc_id` and `toxic` (1 or 0) and holds only rows to
    learn from. The dictionaries come from a bounded sample of them, the calibration from all.
    Null and empty texts have gain 0 and the lowest score.
    """
    labels = labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    toxic, ordinary = training_words(docs, labels)
    scored = stage(docs.select("doc_id", gains(F.col("text"), toxic, ordinary).alias("gain")), "gains")
    counts = scored.join(labels, "doc_id").groupBy("gain").agg(F.sum(1 - F.col("toxic")).alias("a"), F.sum("toxic").alias("b")).collect()
    scores = calibrated({r.gain: (r.a, r.b) for r in counts})
    return scored.withColumn("score", F.element_at(F.array(*map(F.lit, scores)), F.col("gain") + 1))
