"""Passages of benchmark items inside documents, found by winnowing.

From every window of ten words the smallest hash of its five-word grams is kept, so a window that
an item and a document share always gives both the same fingerprint. Documents are first held
against a filter of fixed size that the items' fingerprints set; where it lets one pass, the whole
window around it is hashed too. Fingerprint and window are then joined with those of the items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.staging import stage

#: Words that a document and an item must have in a row; an item with fewer counts as a whole.
WINDOW = 10
#: The filter has 2 ** SLOT_BITS numbers of 64 bits: two megabytes.
SLOT_BITS = 18

# Letters in lower case, digits and bytes of other characters stay; all else parts words.
_KEPT = bytes(b if b >= 0x80 or chr(b).isalnum() and not chr(b).isupper() else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_ODD = np.array([xxhash.xxh64_intdigest(str(i)) | 1 for i in range(2 * WINDOW)], dtype="uint64")
_MEMORY = 300_000
_WINDOWS = "array<struct<start: int, length: int, print: bigint, window: bigint>>"
_KIND = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("print", pa.int64()), ("window", pa.int64())])


class _Hashes(dict):
    """Hashes of words; those of recent ones are remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MEMORY:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


def _weighted(hashes: np.ndarray, size: int, weights: np.ndarray) -> np.ndarray:
    """A hash of every `size` neighbours. The weights are odd, so one that differs always shows."""
    n = len(hashes) - size + 1
    return sum(hashes[i:i + n] * weights[i] for i in range(size))


def fingerprints(hashes: np.ndarray, length: int) -> np.ndarray:
    """The smallest gram hash in each window of `length` word hashes; grams have half as many words."""
    gram = -(-length // 2)
    grams = _weighted(hashes, gram, _ODD)
    n = len(hashes) - length + 1
    least = grams[:n]
    for i in range(1, length - gram + 1):
        least = np.minimum(least, grams[i:i + n])
    return least


def _slot(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and bit that stand for each fingerprint in the filter."""
    return prints >> np.uint64(64 - SLOT_BITS), prints & np.uint64(63)


def _windows(text, lengths: list[int] | None = None, seen: np.ndarray | None = None):
    """Column `struct<n_words, windows>` of texts.

    Windows have each of `lengths` words and a fingerprint that is in the filter `seen`. Without
    `lengths` these are all windows of a benchmark item.
    """

    @F.arrow_udf(f"struct<n_words: bigint, windows: {_WINDOWS}>")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _Hashes()
        for texts in batches:
            counts, found, sizes = [], [], []
            for text in texts:
                words = (text.as_py() or "").encode().translate(_KEPT).split()
                counts.append(len(words))
                hashes, size = np.array(list(map(known.__getitem__, words)), dtype="uint64"), 0
                for length in lengths if lengths is not None else {min(WINDOW, len(words))} - {0}:
                    if length > len(words):
                        continue
                    prints = fingerprints(hashes, length)
                    starts = np.arange(len(prints))
                    if seen is not None:
                        slot, bit = _slot(prints)
                        starts = np.flatnonzero(seen[slot] >> bit & np.uint64(1))
                    if len(starts):
                        # Few windows are left of a document, so each is hashed by itself.
                        around = sum(hashes[starts + i] * _ODD[WINDOW + i] for i in range(length))
                        found.append((starts, np.full(len(starts), length), prints[starts], around))
                        size += len(starts)
                sizes.append(size)
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, "uint64")] * 4
            rows = pa.StructArray.from_arrays([pa.array(c.astype(t)) for c, t in zip(columns, ("int32", "int32", "int64", "int64"))], fields=list(_KIND))
            windows = pa.ListArray.from_arrays(np.cumsum([0, *sizes], dtype="int32"), rows)
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), windows], names=["n_words", "windows"])

    return of_texts(text)


def item_windows(items: DataFrame) -> DataFrame:
    """Every distinct window of benchmark items with the ids of the items that have it, sorted as text.

    Rows with one id are one item; items without an id count together as one whose id is empty.
    """
    spread = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), _windows(F.col("text")).alias("found"))
    return (spread.select("item", F.explode("found.windows").alias("w")).groupBy("w.length", "w.print", "w.window")
            .agg(F.sort_array(F.collect_set("item")).alias("items")))


def _filter_of(windows: DataFrame) -> np.ndarray:
    """The filter that the windows' fingerprints set; its size doesn't depend on their number."""
    bits = windows.select(F.shiftrightunsigned("print", 64 - SLOT_BITS).alias("slot"), F.expr("shiftleft(1L, cast(print & 63 as int))").alias("bit"))
    rows = bits.groupBy("slot").agg(F.bit_or("bit").alias("bits")).toPandas()
    seen = np.zeros(1 << SLOT_BITS, dtype="uint64")
    seen[rows["slot"].to_numpy("int64")] = rows["bits"].to_numpy("int64").view("uint64")
    return seen


def benchmark_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """What each document shares with benchmark items, one row per row of `docs`.

    `docs` has `doc_id` and `text`, `items` has `item_id` and `text`. Words are runs of letters,
    digits and characters beyond ASCII, with A-Z in lower case. Returns `doc_id, n_words`; `n_hit`, the
    words inside a window of WINDOW words that an item has too; and `items`, the sorted ids of those
    items. Texts that are null or without words have no windows.
    """
    known = stage(item_windows(items), "item-windows")
    lengths = [row.length for row in known.select("length").distinct().collect()]
    read = stage(docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id",
                             _windows(F.col("text"), sorted(lengths), _filter_of(known)).alias("found")), "document-windows")
    met = read.select("row_id", F.explode("found.windows").alias("w")).select("row_id", "w.*").join(known, ["length", "print", "window"])
    place = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    hits = met.groupBy("row_id").agg(F.sort_array(F.collect_list(place)).alias("places"), F.collect_set("items").alias("items"))
    # Places in order: each adds the words that lie beyond all earlier ones.
    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    n_hit = F.aggregate("places", none, lambda seen, p: F.struct(
        F.greatest(seen.end, p.end).alias("end"),
        (seen.n + F.greatest(F.lit(0), p.end - F.greatest(seen.end, p.start))).alias("n"))).n
    hits = hits.select("row_id", n_hit.cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    return (read.select("row_id", "doc_id", "found.n_words").join(hits, "row_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")))
