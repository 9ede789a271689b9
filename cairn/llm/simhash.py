"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each the majority vote of the hashes of all word shingles. It is cut
into two segments more than bits may differ, so near fingerprints agree in two segments at least. Every
pair of segments has a table of the fingerprints by their bits there, and those with the same bits are compared in
full. Bits that many fingerprints share, as those of near copies may, are left out there:
their fingerprints meet in buckets of whole probes instead, which stay small however many they are.
"""

from __future__ import annotations

from itertools import accumulate, combinations, pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.staging import beside, stage
from cairn.operators.components import connected_components

#: Fingerprints with the same bits in a pair of segments that are compared one by one; more meet by whole probes.
BUCKET = 32
SEED = 42
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit fingerprint of a text: zero if it has no words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Texts with
    fewer words than a shingle count as one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1:]
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, n, _BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], SEED)
                           for a, b in zip(starts[i:min(n, i + _BLOCK)], last[i:i + _BLOCK])], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big", signed=True)


def fingerprint(text: str, shingle_words: int = 3) -> Column:
    """Column of fingerprints of the texts in a column."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(F.col(text))


def _signed(mask: int) -> int:
    """64 bits as a signed number."""
    return mask - (1 << 64) if mask >> 63 else mask


def _ball(width: int, radius: int) -> list[int]:
    """Masks that turn up to `radius` of `width` bits, as signed 64-bit numbers."""
    return [_signed(sum(1 << bit for bit in bits)) for n in range(radius + 1) for bits in combinations(range(width), n)]


def _segment_pairs(max_bits: int) -> list[int]:
    """Masks of all pairs of segments, of which fingerprints within `max_bits` agree in one at least."""
    n = max_bits + 2
    segments = [(1 << high) - (1 << low) for low, high in pairwise(64 * i // n for i in range(n + 1))]
    return [_signed(a | b) for a, b in combinations(segments, 2)]


def segment_tables(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each `fingerprint` once for every pair of segments: the number of the `pair`, and the `value` of its bits there."""
    values = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in _segment_pairs(max_bits)))
    return prints.select("fingerprint", F.posexplode(values).alias("pair", "value"))


def _turned(rows: DataFrame, value: str, masks: list[int]) -> DataFrame:
    """Each row once for every mask, with `value` changed by it, and the mask."""
    every = rows.select("*", F.explode(F.lit(masks).cast("array<bigint>")).alias("mask"))
    return every.withColumn(value, F.col(value).bitwiseXOR(F.col("mask")))


def hamming_links(prints: DataFrame, max_bits: int = 2, bucket: int = BUCKET) -> DataFrame:
    """Links `a, b` that tie all fingerprints within `max_bits` (0 to 3) of one another.

    `prints` has a bigint column `fingerprint` without repeats. Every link is within `max_bits`. Where more than
    `bucket` fingerprints share a pair of segments, they may be tied over others instead of all to all; no link between groups is lost.
    """
    if max_bits not in range(4):
        raise ValueError("max_bits must be from 0 to 3")
    place = ["pair", "value"]
    tables = segment_tables(prints, max_bits)
    shared = stage(tables.groupBy(place).count().filter("count > 1"), "shared-segments")
    # Both sides may have several rows for each fingerprint, so neither is sent through the driver.
    few, crowded = (shared.filter(which).select(place).hint("merge") for which in (F.col("count") <= bucket, F.col("count") > bucket))
    met = tables.join(few, place, "left_semi").groupBy(place).agg(F.collect_list("fingerprint").alias("found"))
    pairs = met.select("pair", "found", F.explode("found").alias("a")).select("pair", "a", F.explode("found").alias("b"))
    turned = F.col("a").bitwiseXOR(F.col("b"))
    # Fingerprints that agree in several pairs of segments are linked in the first.
    first = F.coalesce(*(F.when(turned.bitwiseAND(F.lit(mask)) == 0, i) for i, mask in enumerate(_segment_pairs(max_bits))))
    links = pairs.filter((F.col("a") != F.col("b")) & (F.bit_count(turned) <= max_bits)).filter(F.col("pair") == first).select("a", "b")
    if crowded.isEmpty():
        return links
    return links.union(_probe_links(tables.join(crowded, place, "left_semi").select("fingerprint").distinct(), max_bits)).distinct()


def _probe_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links by whole probes: two fingerprints are within `max_bits` if one can be turned into a probe near the other.

    A bucket holds at most as many fingerprints as there are masks. All are tied to one that is at most half of `max_bits` from the probe.
    """
    half = max_bits // 2
    probes = _turned(prints.withColumn("probe", F.col("fingerprint")), "probe", _ball(64, max_bits - half))
    hub = F.min(F.when(F.bit_count("mask") <= half, F.col("fingerprint")))
    met = probes.groupBy("probe").agg(F.collect_list("fingerprint").alias("found"), hub.alias("b")).filter("size(found) > 1 and b is not null")
    return met.select(F.explode("found").alias("a"), "b").filter("a != b")


def near_duplicate_groups(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Add to rows with `row_id, doc_id, fingerprint` the group that each belongs to.

    Groups are connected: a row belongs to the group of every row whose fingerprint differs
    in at most `max_bits`. Adds `component_id`, the smallest doc_id of the group (null only if
    all are null), and `first_row`, the row_id of the row that has it; of several, the smallest.
    Tables with a row for each fingerprint are small on disk but large as a hash table, so they are merged, never broadcast.
    """
    order = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("doc_id"), F.col("row_id").alias("row_id"))
    distinct = stage(prints.groupBy("fingerprint").agg(F.min(order).alias("first")), "fingerprints")
    roots = connected_components(hamming_links(distinct.select("fingerprint"), max_bits))
    named = (distinct.join(roots.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left")
             .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    firsts = named.groupBy("root").agg(F.min("first").alias("first"))
    # As a plain table, so that the join splits fingerprints with very many rows over tasks.
    groups = stage(named.drop("first").join(firsts.hint("merge"), "root").select(
        "fingerprint", F.col("first.doc_id").alias("component_id"), F.col("first.row_id").alias("first_row")), "fingerprint-groups")
    return prints.join(groups.hint("merge"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, one row each.

    `docs` has `doc_id` and `text`. Null and empty texts have fingerprint zero and form a
    group like any other; repeated rows each get a row.
    """
    prints = stage(docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id",
                               fingerprint("text", shingle_words).alias("fingerprint")), "document-prints")
    return near_duplicate_groups(prints, max_bits).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest doc_id.

    Returns the columns of `docs`. Of rows that repeat both id and text one stays. Texts are read
    twice and not copied: groups are made of ids and fingerprints, and what is sent to the texts
    names the rows to drop.
    """
    own = F.struct("doc_id", F.xxhash64("text").alias("text_key"))
    prints = stage(docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", own.alias("own"),
                               fingerprint("text", shingle_words).alias("fingerprint")), "document-prints")
    marked = near_duplicate_groups(prints, max_bits).groupBy("own").agg(
        F.max(F.col("row_id") == F.col("first_row")).alias("kept"), F.count("*").alias("n"))
    marked = stage(marked.filter("not kept or n > 1").select(F.col("own").alias("other"), "kept"), "near-duplicates")
    rows, same = docs.select(F.struct("*").alias("row"), own.alias("own")), F.expr("own <=> other")
    once = rows.join(beside(marked.select("other")), same, "left_anti").select("row.*")
    repeated = marked.filter("kept").select("other")
    if repeated.isEmpty():
        return once
    return once.union(rows.join(beside(repeated), same, "left_semi").dropDuplicates(["own"]).select("row.*"))


def hex_digits(fingerprint_column: str) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(fingerprint_column)), 16, "0")
