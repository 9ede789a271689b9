"""Alignment of the tokens that two tokenizers make of the same texts.

Both token rows of a text cover the same bytes. Where a token of each ends at the same byte, the
text can be cut, and what lies between two cuts is a group of tokens that stand for one another.
Cuts are found by divide and conquer: one near the middle of a stretch is looked up, then both
halves are searched in the same way, until a stretch has no cut inside.

The first cuts need no search. No token of either side goes on after a single space between two
other characters, so the words there are encoded and aligned apart, and common ones only once.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.bpe import PATTERN
from cairn.llm.staging import stage

_WORDS = re.compile(r" (?<=\S )(?=\S)")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
_SPACE = "▁"
#: Characters of groups that are remembered, twice over.
_MEMORY = 8_000_000
#: New words that are aligned together.
_TOGETHER = 5_000
#: Texts that are aligned and handed on together.
_TEXTS = 64


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Numbers of the A tokens that end where a B token ends too.

    Takes the ascending ends of both sides' tokens; the last ones are equal. In every stretch the
    A end nearest to the middle that B has too is looked up by bisection. It parts the stretch
    into two, which are then searched likewise; all stretches of one depth go together.
    """
    low, high = np.array([0]), np.array([len(a_ends) - 1])
    cuts = [high]
    while len(low):
        middle, cut = (low + high) // 2, np.full(len(low), -1)
        open_ones, step = np.flatnonzero(high > low), 0
        while len(open_ones):
            for side in {-step, step}:
                at = middle[open_ones] + side
                inside = (at >= low[open_ones]) & (at < high[open_ones])
                ends = a_ends[np.where(inside, at, 0)]
                shared = inside & (b_ends[np.searchsorted(b_ends, ends)] == ends)
                cut[open_ones[shared]] = at[shared]
                open_ones = open_ones[~shared]
            step += 1
            open_ones = open_ones[step <= high[open_ones] - middle[open_ones]]
        found = cut >= 0
        cuts.append(cut[found])
        low, high = np.concatenate([low[found], cut[found] + 1]), np.concatenate([cut[found], high[found]])
    return np.sort(np.concatenate(cuts))


def _raw_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the others follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = sorted(set(range(0x100)) - set(plain))
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class ByteVocabulary:
    """The byte-level BPE of a tokenizer file in JSON, applied by tiktoken in the order of its merges."""

    def __init__(self, content: bytes):
        data = json.loads(content)
        if data["normalizer"] or data["pre_tokenizer"]["type"] != "ByteLevel" or data["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("not a plain byte-level BPE")
        raw = _raw_bytes()
        vocabulary = data["model"]["vocab"]
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in data["model"]["merges"]]
        tokens = list(dict.fromkeys([*raw, *merged]))
        self.ids = np.array([vocabulary[t] for t in tokens])
        spelled = [bytes(raw[c] for c in t) for t in tokens]
        self.sizes = np.array(list(map(len, spelled)))
        self._encode = tiktoken.Encoding("merges", pat_str=PATTERN, special_tokens={},
                                         mergeable_ranks={t: i for i, t in enumerate(spelled)}).encode_ordinary

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text's tokens, and the bytes at which they end."""
        ranks = np.array(self._encode(text))
        return self.ids[ranks], np.cumsum(self.sizes[ranks])


class PieceVocabulary:
    """A piece model with byte fallback, which puts a space before each text."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
            raise ValueError("a piece goes on after a space, so words can't be encoded apart")
        self._spelled = [bytes([int(m[1], 16)]) if (m := _BYTE.fullmatch(p)) else p.replace(_SPACE, " ").encode() for p in pieces]
        self.sizes = np.array(list(map(len, self._spelled)))

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of the tokens of a space and the text, and the bytes at which they end; None if they spell something else."""
        ids = self._model.encode(text)
        if b"".join(map(self._spelled.__getitem__, ids)) != (" " + text).encode():
            return None
        ids = np.array(ids)
        return ids, np.cumsum(self.sizes[ids])


class Aligner:
    """Aligns texts under two vocabularies: a byte-level BPE (A) and a piece model (B).

    Remembers for each of the words met last its numbers of A and B tokens, its groups as text
    `a1,a2|b1;a3|b2`, and for each group the last A and the last B token as one number, `a * b_size + b`.
    """

    def __init__(self, a_json: bytes, b_model: bytes):
        self._a, self._b = ByteVocabulary(a_json), PieceVocabulary(b_model)
        self.b_size = len(self._b.sizes)
        self._names = np.array(list(map(str, range(max(self._a.ids.max() + 1, self.b_size)))), dtype=object)
        self._known: dict[str, tuple | None] = {}
        self._older: dict[str, tuple | None] = {}
        self._held = 0

    def align(self, texts: list[str | None]) -> list[tuple[int, int, str, bytes]]:
        """Numbers of A and B tokens, groups and pairs of each text.

        A text that is null, empty or not spelled by its B tokens has no tokens.
        """
        split = [_WORDS.split(text) if text else [] for text in texts]
        self._learn(set().union(*split))
        found = []
        for words in split:
            parts = list(map(self._known.__getitem__, words))
            if not parts or None in parts:
                found.append((0, 0, "", b""))
            else:
                n_a, n_b, groups, pairs = zip(*parts)
                found.append((sum(n_a), sum(n_b), ";".join(groups), b"".join(pairs)))
        return found

    def _learn(self, words: set[str]) -> None:
        if self._held > _MEMORY:
            self._known, self._older, self._held = {}, self._known, 0
        new = words.difference(self._known)
        for word in filter(self._older.__contains__, new):
            self._known[word] = self._older[word]
            self._held += 10 * len(word)
        new = new.difference(self._older)
        # Next to another word, white space at a word's edge would be taken for one run with the space between.
        alone = {word for word in new if word != word.strip()}
        for word in alone:
            self._align_words([word])
        new = list(new - alone)
        for i in range(0, len(new), _TOGETHER):
            self._align_words(new[i:i + _TOGETHER])

    def _align_words(self, words: list[str]) -> None:
        """Align words put together to one text; all their ends are shared."""
        text = " ".join(words)
        b = self._b.tokens(text)
        if b is None and len(words) > 1:
            self._align_words(words[:len(words) // 2])
            self._align_words(words[len(words) // 2:])
            return
        if b is None:
            self._known[text] = None
            return
        (a_ids, a_ends), (b_ids, b_ends) = self._a.tokens(" " + text), b
        a_cuts = shared_cuts(a_ends, b_ends)
        b_cuts = np.searchsorted(b_ends, a_ends[a_cuts])
        pairs = (a_ids[a_cuts] * self.b_size + b_ids[b_cuts]).tobytes()
        a_to, b_to = np.append(0, a_cuts + 1), np.append(0, b_cuts + 1)
        # The tokens of both sides in one row, group by group, each with the sign that follows it.
        a_group, b_group = np.repeat(np.arange(len(a_cuts)), np.diff(a_to)), np.repeat(np.arange(len(a_cuts)), np.diff(b_to))
        a_places, b_places = np.arange(len(a_ids)), np.arange(len(b_ids))
        row = np.empty(len(a_ids) + len(b_ids), dtype=object)
        row[a_places + b_to[a_group]] = self._names[a_ids] + np.where(a_places == a_cuts[a_group], "|", ",").astype(object)
        row[b_places + a_to[b_group + 1]] = self._names[b_ids] + np.where(b_places == b_cuts[b_group], ";", ",").astype(object)
        upto = np.searchsorted(a_ends[a_cuts], np.cumsum([len(word.encode()) + 1 for word in words])) + 1
        row, a_upto, b_upto = row.tolist(), a_to[upto].tolist(), b_to[upto].tolist()
        a_done = b_done = done = 0
        for word, a, b, groups in zip(words, a_upto, b_upto, upto.tolist()):
            joined = "".join(row[a_done + b_done:a + b])[:-1]
            self._known[word] = a - a_done, b - b_done, joined, pairs[8 * done:8 * groups]
            self._held += len(joined)
            a_done, b_done, done = a, b, groups


_aligners: dict[int, Aligner] = {}


def _aligner(files: Broadcast) -> Aligner:
    """The aligner of this Python process, made once."""
    key = hash(files.value)
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(*files.value)
    return _aligners[key]


def load_vocabularies(spark: SparkSession, a_json: str, b_model: str) -> Broadcast:
    """Send both vocabulary files, a few megabytes that don't grow with the data, to all tasks."""
    contents = []
    for path in (a_json, b_model):
        with open(path, "rb") as file:
            contents.append(file.read())
    return spark.sparkContext.broadcast(tuple(contents))


def align_texts(docs: DataFrame, files: Broadcast) -> DataFrame:
    """Token groups of every text of `docs`, one row each, with `row_id` and `doc_id`.

    Has `n_a` and `n_b`, the numbers of tokens; `groups_sha256`, the digest of the groups written as
    `a1,a2|b1;a3|b2` (empty without tokens); and `pairs`, for each group its last A and last B
    token, which end at the same byte, as `a * (size of B) + b`. Null and empty texts, and texts
    that the B tokens don't spell, have no tokens.
    """
    schema = "struct<n_a: bigint, n_b: bigint, groups_sha256: string, pairs: array<bigint>>"
    kind = pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64()))])

    @F.arrow_udf(schema)
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _aligner(files)
        for texts in batches:
            for start in range(0, len(texts), _TEXTS):
                n_a, n_b, groups, pairs = zip(*aligner.align(texts.slice(start, _TEXTS).to_pylist()))
                ends = np.cumsum([0, *(len(p) // 8 for p in pairs)], dtype="int32")
                yield pa.StructArray.from_arrays([
                    pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                    pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups], pa.string()),
                    pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(pairs), dtype="int64"))], fields=list(kind))

    return (docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", of_texts(F.col("text")).alias("found"))
            .select("row_id", "doc_id", "found.*"))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens ends together in all texts: `pair, n`.

    Of two such tokens one ends with the other, so there are no more pairs than both vocabularies
    have bytes, however many texts there are.
    """
    return aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))


def weigh_pairs(aligned: DataFrame, counts: DataFrame, b_size: int) -> DataFrame:
    """For each `row_id` of aligned texts `n_best`, the groups whose pair is the most frequent of its B token,
    and `count_sum`, the counts of all their pairs. Equally frequent pairs are all best.
    """
    most = F.max("n").over(Window.partitionBy(F.col("pair") % b_size))
    weights = counts.select("pair", "n", (F.col("n") == most).cast("long").alias("best"))
    # The vocabularies bound the number of pairs, so their counts fit every task.
    return (aligned.select("row_id", F.explode("pairs").alias("pair")).join(F.broadcast(weights), "pair")
            .groupBy("row_id").agg(F.sum("best").alias("n_best"), F.sum("n").alias("count_sum")))


def align_tokenizers(docs: DataFrame, a_json: str, b_model: str) -> DataFrame:
    """Align two tokenizers on the texts of `docs`, which has `doc_id` and `text`.

    `a_json` is the file of a byte-level BPE and `b_model` that of a piece model. Returns one row
    per row of `docs`: see `align_texts` and `weigh_pairs`; `n_groups` is the number of groups.
    """
    files = load_vocabularies(docs.sparkSession, a_json, b_model)
    aligned = stage(align_texts(docs, files), "aligned-texts")
    b_size = sentencepiece.SentencePieceProcessor(model_file=b_model).get_piece_size()
    weights = weigh_pairs(aligned, pair_counts(aligned), b_size)
    found = aligned.withColumn("n_groups", F.greatest(F.size("pairs"), F.lit(0)).cast("long")).drop("pairs").join(weights, "row_id", "left").drop("row_id")
    return found.fillna(0, ["n_best", "count_sum"])
