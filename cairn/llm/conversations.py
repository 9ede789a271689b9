"""Repair of conversations so that user and assistant take turns, at the lowest cost.

A repaired conversation may begin with one system message; then user and assistant messages
follow in pairs. Each message is kept, given another role or deleted, and empty messages may be
inserted. The cheapest edits are found as a lightest derivation: what can be said of the first messages
is an item with a cost and a list of edits, cheaper items are taken from an agenda first, and an item
is final once taken. Nothing that follows from an item is cheaper than the item itself.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.staging import stage
from cairn.operators.relational import number_in_order

#: Costs of giving a message another role, deleting it and inserting one, and of a kept message that breaks off.
REROLE, DELETE, INSERT, BROKEN = 2, 3, 2, 1
#: Messages that are derived at once; longer conversations are put together from such stretches.
STRETCH = 64
_BLOCK = 10_000
_SPACE = r"\x20\x09-\x0D"

# Role that ends a repaired beginning ("" for an empty one) -> roles that may follow; the last two may end the whole.
_FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
_WHOLE = ("", "a")
_FULL_ROLE = {"u": "user", "a": "assistant"}


def derive(codes: str, start: str = "", whole: bool = True) -> dict[str, tuple[int, str]]:
    """The cheapest edits of messages that follow a repaired beginning which ends with role `start`.

    `codes` has two characters for each message: s, u, a or another letter for its role, and 0 for a
    sound message, 1 for one that breaks off, 2 for one to delete. Returns, by the role that then comes last,
    the cost and the initials of the edits: Keep, Rerole, Delete, Insert. Among equal costs the
    first in ASCII order wins. With `whole`, only the cheapest way to end the conversation.
    """
    agenda, final, ends = [(0, "", 0, start)], set(), {}
    while agenda:
        cost, edits, at, last = heappop(agenda)
        if (at, last) in final:
            continue
        final.add((at, last))
        if at == len(codes):
            ends[last] = cost, edits
            if whole and last in _WHOLE:
                return {last: ends[last]}
        for role in _FOLLOW[last].replace("s", ""):
            heappush(agenda, (cost + INSERT, edits + "I", at, role))
        if at < len(codes):
            heappush(agenda, (cost + DELETE, edits + "D", at + 2, last))
            own, fault = codes[at], codes[at + 1]
            for role in _FOLLOW[last] if fault != "2" else "":
                broken = BROKEN * int(fault)
                if role == own:
                    heappush(agenda, (cost + broken, edits + "K", at + 2, role))
                if role != "s":
                    heappush(agenda, (cost + REROLE + broken, edits + "R", at + 2, role))
    return ends


def _joined(left: dict, right: dict) -> dict:
    """Edits of two neighbouring stretches: for each role before and after, the cheapest over the roles between."""
    found = {}
    for (start, between), (cost, edits) in left.items():
        for end in _FOLLOW:
            if (between, end) in right:
                more, further = right[between, end]
                way = cost + more, edits + further
                found[start, end] = min(found.get((start, end), way), way)
    return found


@lru_cache(maxsize=100_000)
def _short(codes: str) -> tuple[int, str]:
    return next(iter(derive(codes).values()))


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and edits of a whole conversation, in time that grows little faster than its length."""
    if len(codes) <= 2 * STRETCH:
        return _short(codes)
    parts = [{(start, end): way for start in _FOLLOW for end, way in derive(codes[i:i + 2 * STRETCH], start, False).items()}
             for i in range(0, len(codes), 2 * STRETCH)]
    while len(parts) > 1:
        parts = [_joined(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return min(way for (start, end), way in parts[0].items() if start == "" and end in _WHOLE)


def messages_left(codes: str, edits: str) -> list[tuple[int | None, str | None]]:
    """For each message after the edits: its number before them (from 1) and its new role; None if inserted or kept."""
    left, at, last = [], 0, ""
    for edit in edits:
        if edit != "I":
            at += 1
        if edit != "D":
            last = codes[2 * at - 2] if edit == "K" else _FOLLOW[last][-1]
            left.append((None if edit == "I" else at, None if edit == "K" else _FULL_ROLE[last]))
    return left


def _repaired(codes: str) -> Column:
    """Column of illegal neighbours, cost and edits of each conversation, and the messages left."""

    @F.pandas_udf("illegal long, cost long, audit string, left array<struct<position: bigint, new_role: string>>")
    def of_codes(conversations: pd.Series) -> pd.DataFrame:
        rows = []
        for one in conversations:
            cost, edits = cheapest_edits(one)
            illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(one[::2], one[2::2])))
            rows.append((illegal, cost, edits, [{"position": p, "new_role": r} for p, r in messages_left(one, edits)]))
        return pd.DataFrame(rows, columns=["illegal", "cost", "audit", "left"])

    return of_codes(codes)


def marked_messages(rows: DataFrame) -> DataFrame:
    """Messages with their place in the conversation and the first fault of each, without the texts.

    Columns: `conversation` (the id as text, empty for null), `position` from 1 by turn (nulls first), then role and
    text digest, `turn`, `role`, `text_key`, and `fault`: 'blank' text, 'duplicate' of role and text before it,
    'truncated' if the last character isn't one of .!? and '' for a sound message.
    """
    text = F.coalesce("text", F.lit(""))
    fault = (F.when(~text.rlike(f"[^{_SPACE}]"), "blank").when(~text.rlike(rf"[.!?][{_SPACE}]*\z"), "truncated").otherwise(""))
    shaped = rows.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conversation"), "turn",
                         F.coalesce("role", F.lit("")).alias("role"), F.xxhash64(text).alias("text_key"), fault.alias("fault"))
    placed = stage(number_in_order(shaped.withColumn("place", F.struct("turn", "role", "text_key")), "conversation", "place", "position")
                   .drop("place"), "placed-messages")
    first = placed.groupBy("conversation", "role", "text_key").agg(F.min("position").alias("position")).select("conversation", "position", F.lit(True).alias("first"))
    return (placed.join(first, ["conversation", "position"], "left")
            .withColumn("fault", F.when(F.col("first").isNull() & (F.col("fault") != "blank"), "duplicate").otherwise(F.col("fault"))).drop("first"))


def _codes(marked: DataFrame) -> DataFrame:
    """Roles and faults of each conversation as one text, put together block by block: two bytes a message."""
    initial = F.substring("role", 1, 1)
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("o"),
                    F.when(F.col("fault") == "", "0").when(F.col("fault") == "truncated", "1").otherwise("2"))
    in_order = lambda place, value: F.array_join(F.sort_array(F.collect_list(F.struct(place, value))).getField(value), "")
    blocks = (marked.select("conversation", "position", code.alias("code"), F.floor(F.col("position") / _BLOCK).alias("block"))
              .groupBy("conversation", "block").agg(in_order("position", "code").alias("codes")))
    return blocks.groupBy("conversation").agg(in_order("block", "codes").alias("codes"))


def _digests(batches):
    """Digest of each conversation's `role:text` lines; the rows come in order, so only one text is held."""
    now, digest = None, None
    for rows in batches:
        done = []
        for conversation, role, text in zip(rows["conversation"], rows["role"], rows["text"]):
            if conversation != now:
                if now is not None:
                    done.append((now, digest.hexdigest()))
                now, digest = conversation, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pd.DataFrame(done, columns=["conversation", "repaired_sha256"])
    if now is not None:
        yield pd.DataFrame([(now, digest.hexdigest())], columns=["conversation", "repaired_sha256"])


class Repair:
    """The cheapest repair of conversations in `rows`, with columns `conv_id`, `turn`, `role` and `text`.

    Nulls: rows without `conv_id` are one conversation, roles and texts that are null count as empty, and a null turn
    comes first. Of rows with the same turn, role and text all but one are duplicates.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._marked = stage(marked_messages(rows), "marked-messages")
        self._edits = stage(_codes(self._marked).withColumn("repair", _repaired("codes")).select("conversation", "repair.*"), "conversation-edits")

    def messages(self) -> DataFrame:
        """The repaired messages: `conversation`, `place` from 0, `role` and `text`."""
        left = self._edits.select("conversation", F.posexplode("left").alias("place", "message")).select("conversation", "place", "message.*")
        inserted = left.filter("position is null").select("conversation", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
        # A message that is left is the only one of its role and text.
        texts = (self._rows.groupBy(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conversation"),
                                    F.coalesce("role", F.lit("")).alias("role"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
                 .agg(F.min("text").alias("text")))
        kept = (left.filter("position is not null").join(self._marked.select("conversation", "position", "role", "text_key"), ["conversation", "position"])
                .join(texts, ["conversation", "role", "text_key"])
                .select("conversation", "place", F.coalesce("new_role", "role").alias("role"), "text"))
        return kept.unionByName(inserted)

    def report(self, conversations: DataFrame | None = None) -> DataFrame:
        """One row per conversation: its faults and the cheapest edits.

        Returns `conv_id`; `gaps`, the turn numbers missing between the first and the last; the numbers of `blank`, `duplicate` and
        `truncated` messages; `illegal`, neighbours whose roles may not follow one another; `cost` and `audit`
        of the edits; and `repaired_sha256`, the digest of the repaired `role:text` lines. Ids of `conversations`
        that have no messages get zeros and the digest of nothing.
        """
        ids = (conversations if conversations is not None else self._rows).select("conv_id").distinct()
        number = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
        spread = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
        counts = self._marked.groupBy("conversation").agg(F.coalesce(spread, F.lit(0)).alias("gaps"), *map(number, ("blank", "duplicate", "truncated")))
        digests = (self.messages().repartition("conversation").sortWithinPartitions("conversation", "place")
                   .mapInPandas(_digests, "conversation string, repaired_sha256 string"))
        found = (ids.withColumn("conversation", F.coalesce(F.col("conv_id").cast("string"), F.lit("")))
                 .join(counts, "conversation", "left").join(self._edits.drop("left"), "conversation", "left").join(digests, "conversation", "left"))
        zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        return found.select("conv_id", *zero, F.coalesce("audit", F.lit("")).alias("audit"),
                            F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
