"""Formatting helpers: joining fields into text, maps of fields, date stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairn.functions.text import col_of


def concat_fields(sep: str, *cols: Column | str, null_as: str = "") -> Column:
    """Join values with `sep`. NULLs become `null_as` instead of being skipped, so fields
    never shift position (concat_ws alone would drop them)."""
    return F.concat_ws(sep, *[F.coalesce(col_of(c).cast("string"), F.lit(null_as)) for c in cols])


def row_to_map(*names: str) -> Column:
    """A map from each column name to its value as text (every value cast to string)."""
    pairs = []
    for n in names:
        pairs += [F.lit(n), F.col(n).cast("string")]
    return F.create_map(*pairs)


def date_stamp(ts: Column | str | None = None, pattern: str = "yyyy-MM-dd") -> Column:
    """A timestamp (the current one by default) rendered as date text in the session time zone."""
    return F.date_format(F.current_timestamp() if ts is None else col_of(ts), pattern)
