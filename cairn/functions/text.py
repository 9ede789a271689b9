"""Text helpers that keep the JVM line-processing conventions the jobs are defined by."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters U+0000 through U+0020, which JVM String.trim strips from both ends.
# Spark's own trim strips only spaces, so tabs and control characters need this set.
JVM_TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# A decimal number with optional sign, fraction and exponent: what the jobs accept
# as a coordinate, label or feature. 'NaN', 'Infinity', hex and '22,61' do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An optional sign followed by digits: an integer literal.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def evaluate_once(df, **exprs: Column):
    """Add columns whose expressions are evaluated exactly once per row.

    Filters on columns derived from an expensive expression (a split, a parse) are
    normally pushed below the projection by substituting the expression, so it is
    re-evaluated for every reference. Emitting the values from a one-row generator
    turns them into plain attributes that later predicates read instead.
    """
    return df.select("*", F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))


def is_one_object(text: Column, single_quotes: bool = False) -> Column:
    """True for text that is one complete JSON object and nothing else; NULL text gives NULL.

    As the first of two elements of an array, text that holds several values, an
    open end or a brace too many gives another number of elements or none.
    """
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',"_end"]')), "array<string>",
                       {"allowSingleQuotes": str(single_quotes).lower()})
    ended = (F.size(pair) == 2) & (F.get(pair, 1) == "_end")
    return F.when(text.isNotNull(), F.coalesce(ended, F.lit(False)) & text.rlike(r"(?s)^\s*\{.*\}\s*$"))


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jvm_trim(c: Column | str) -> Column:
    """Strip U+0000-U+0020 from both ends, like JVM String.trim."""
    return F.btrim(col_of(c), F.lit(JVM_TRIM_CHARS))


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove one carriage return at the very end of a line, if present."""
    return F.regexp_replace(col_of(c), r"\r\z", "")


def split_keep_empty(c: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping every empty field, trailing ones too."""
    return F.split(col_of(c), _regex_escape(sep), -1)


def split_drop_trailing_empty(c: Column | str, sep: str) -> Column:
    """Split like JVM String.split: trailing empty fields are dropped."""
    escaped = _regex_escape(sep)
    stripped = F.regexp_replace(col_of(c), f"({escaped})+$", "")
    return F.split(stripped, escaped, -1)


def _regex_escape(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in sep)


def finite_double(c: Column | str) -> Column:
    """The text as a double when it is a finite decimal number, else NULL.

    The text is not trimmed here; callers trim first where the format allows padding.
    """
    text = col_of(c)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def strict_long(c: Column | str) -> Column:
    """The text as a 64-bit integer when it is an optional sign and digits that fit, else NULL."""
    text = col_of(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def strict_int(c: Column | str) -> Column:
    """The text as a 32-bit integer when it is an optional sign and digits that fit, else NULL."""
    text = col_of(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def words(c: Column | str) -> Column:
    """Pieces of a line split on single spaces, empty pieces dropped.

    Case, punctuation and tabs inside a piece are kept, so 'Ka', 'ka,' and 'ka'
    are three different words. A NULL line gives NULL.
    """
    return F.filter(F.split(col_of(c), " ", -1), lambda piece: piece != "")


def code_points(c: Column | str) -> Column:
    """The characters of a string, one element per Unicode code point."""
    return F.regexp_extract_all(col_of(c), F.lit("(?s)."), 0)


def parse_utc_timestamp(c: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse wall-clock text as a UTC instant, whatever the session time zone; NULL if unparsable."""
    return F.try_to_timestamp(F.concat(col_of(c), F.lit("+00:00")), F.lit(pattern + "XXX"))


def format_utc(c: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render a timestamp as UTC wall-clock text, whatever the session time zone."""
    local = col_of(c).cast("timestamp_ntz")
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), local), pattern)
