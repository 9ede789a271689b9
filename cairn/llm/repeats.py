"""Passages that repeat across documents: found by hashing windows of words, kept once, cut elsewhere.

A window is as long as the shortest passage to cut, so one that occurs twice is a repeated passage
by itself, however common its words are. Of all windows of a text, some are chosen by their words
alone, and thus at the same words wherever a passage is pasted. Others begin or end at the bounds
of sentences and lines, where passages mostly do. A stock phrase that many clean documents share
is shorter than a window and stays where it is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cairn.llm.staging import beside, stage

#: Words that a repeated passage must have to be cut.
MIN_WORDS = 30
#: Among so many windows in a row, one is always chosen. So each passage of MIN_WORDS + REACH - 1
#: words is found wherever it begins, and shorter ones if a chosen window lies in them.
REACH = 22

# Sentences and the like end at line ends, after closing punctuation and before a capitalised word.
_GAP = regex.compile(r"\s*\n\s*|(?<=[.!?])\s+|\s+(?=\p{Lu}\p{Ll})")
# White space by code point; none lies beyond.
_SPACE = np.array([chr(i).isspace() for i in range(0x3002)])
_MEMORY = 300_000
_WINDOWS = "doc_id long, text_key long, word int, start int, end int, digest long, length int"
_NONE = (np.empty(0, dtype="int64"),) * 5


def lowest(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Places of the lowest hash among each `reach` in a row, the first of equal ones."""
    if len(hashes) < reach:
        return np.empty(0, dtype="int64")
    return np.lib.stride_tricks.sliding_window_view(hashes, reach).argmin(axis=1) + np.arange(len(hashes) - reach + 1)


class WindowHasher:
    """Chosen windows of `size` words of a text: number of the first word, start and end in characters, digest, length."""

    def __init__(self, size: int):
        self._size = size
        # Odd, so that windows that differ in one word never have the same digest.
        self._weights = np.array([xxhash.xxh64_intdigest(str(i)) | 1 for i in range(size)], dtype="uint64")
        self._known: dict[str, int] = {}

    def _hash(self, word: str) -> int:
        if len(self._known) >= _MEMORY:
            self._known.clear()
        found = self._known[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return found

    def windows(self, text: str) -> tuple[np.ndarray, ...]:
        words, size, known = text.lower().split(), self._size, self._known
        if len(words) < size:
            return _NONE
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="uint32")
        space = np.concatenate([[True], _SPACE[np.minimum(points, len(_SPACE) - 1)], [True]])
        edges = np.flatnonzero(space[1:] != space[:-1]).astype("int32")
        starts, ends = edges[::2], edges[1::2]
        hashes = np.array([known.get(w) or self._hash(w) for w in words], dtype="uint64")
        letters = np.cumsum([0, *map(len, words)], dtype="int32")
        bounds = np.searchsorted(starts, np.array([0, *(gap.end() for gap in _GAP.finditer(text)), len(text)], dtype="int32"))
        chosen = np.zeros(len(words) + 1, dtype=bool)
        chosen[lowest(hashes[:len(words) - size + 1], REACH)] = chosen[bounds] = chosen[bounds[bounds >= size] - size] = True
        first = np.flatnonzero(chosen[:len(words) - size + 1])
        views = np.lib.stride_tricks.sliding_window_view(hashes, size)
        digests = np.concatenate([views[first[i:i + 10_000]] @ self._weights for i in range(0, len(first), 10_000)])
        return first, starts[first], ends[first + size - 1], digests.view("int64"), letters[first + size] - letters[first]


def _hashed(size: int):
    def of_batches(batches):
        hasher = WindowHasher(size)
        for docs in batches:
            parts, rows = [], 0
            for doc_id, key, text in zip(docs["id"], docs["text_key"], docs["text"]):
                found = hasher.windows(text)
                parts.append((doc_id, key, found))
                rows += len(found[0])
                if rows > 100_000:
                    yield _frame(parts)
                    parts, rows = [], 0
            yield _frame(parts)

    return of_batches


def _frame(parts: list) -> pd.DataFrame:
    names = [c.split()[0] for c in _WINDOWS.split(", ")]
    if not parts:
        return pd.DataFrame(columns=names).astype("int64")
    sizes = [len(found[0]) for _, _, found in parts]
    ids = pd.Series([None if doc_id is None else int(doc_id) for doc_id, _, _ in parts], dtype="Int64").repeat(sizes).reset_index(drop=True)
    keys = np.repeat(np.array([key for _, key, _ in parts], dtype="int64"), sizes)
    return pd.DataFrame(dict(zip(names, [ids, keys, *(np.concatenate(column) for column in zip(*(found for _, _, found in parts)))])))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every passage of at least `min_words` words that an earlier document or place has too.

    `docs` has `doc_id` and `text`. The earliest place by doc_id (nulls first), then position,
    keeps the passage; a place that overlaps it is no repeat. A long passage may be put together
    from several that earlier places have, each of at least `min_words` words. Returns one row for
    each place to cut: `doc_id, text_key` (a hash of the text, which tells documents without an id
    apart), `start` and `end` in characters of the original text, `n_words`, and `kept_doc_id`, a
    document that keeps the passage. Rows that repeat both id and text are one document.
    """
    # Ids go to Python as text, since a null beside them would turn large ones into floating point.
    texts = docs.filter("text != ''").select(F.col("doc_id").cast("string").alias("id"), F.xxhash64("text").alias("text_key"), "text")
    windows = stage(texts.mapInPandas(_hashed(min_words), _WINDOWS), "text-windows")
    place = F.struct("doc_id", "text_key", "word")
    # Written down, this side of the join is a plain table, so a digest with very many places is
    # split over tasks.
    first = stage(windows.groupBy("digest", "length").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                  .filter("first != last").select("digest", "length", "first"), "first-places")
    same_text = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    again = (windows.join(first, ["digest", "length"]).filter(~same_text | (F.col("word") >= F.col("first.word") + min_words))
             .select("doc_id", "text_key", "word", "start", "end", F.col("first.doc_id").alias("kept_doc_id")))
    # From here on, all rows of one document are together; a document bounds their number.
    in_text = Window.partitionBy("doc_id", "text_key").orderBy("word")
    apart = F.col("word") > F.lag("word").over(in_text) + min_words
    runs = again.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0))).withColumn("run", F.sum("apart").over(in_text))
    return (runs.groupBy("doc_id", "text_key", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), (F.max("word") - F.min("word") + min_words).cast("long").alias("n_words"),
                 F.min("kept_doc_id").alias("kept_doc_id"))
            .drop("run"))


def cut_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Cut repeated passages out of the texts; documents of which nothing is left go.

    Returns the columns of `docs`; where `n_chars` is among them, it is counted anew for cut
    texts. Texts that were null or blank before stay as they are.
    """
    cuts = stage(repeated_passages(docs, min_words).groupBy("doc_id", "text_key")
                 .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts")), "cuts")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    joined = rows.join(beside(cuts.withColumnRenamed("text_key", "cut_key")),
                       F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("text_key") == F.col("cut_key")), "left")
    # What stays lies between one cut's end and the next one's start.
    begins = F.concat(F.array(F.lit(0)), F.col("cuts.end"))
    ends = F.concat(F.col("cuts.start"), F.array(F.length("row.text")))
    left = F.array_join(F.zip_with(begins, ends, lambda a, b: F.substring(F.col("row.text"), a + 1, b - a)), "")
    joined = joined.withColumn("left", F.when(F.col("cuts").isNotNull(), left))
    new = {"text": F.col("left")} | ({"n_chars": F.length("left").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    row = F.when(F.col("cuts").isNull(), F.col("row")).otherwise(
        F.struct(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns)))
    return joined.filter("cuts is null or left rlike '\\\\S'").select(row.alias("row")).select("row.*")
