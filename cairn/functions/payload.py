"""Person payloads carried as JSON text in message keys: decoding, faults and encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairn.functions.text import col_of, is_one_object

PERSON_FIELDS = ("name", "age", "width", "sex")

# Every field is read as text: an unquoted number keeps its digits, a quoted value
# keeps its inner spaces. The extra column receives the text of malformed input.
_DECODE_SCHEMA = ", ".join(f"{f} string" for f in PERSON_FIELDS) + ", _corrupt string"
_DECODE_OPTIONS = {
    "allowSingleQuotes": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
}


def parse_person(key: Column | str) -> Column:
    """The raw JSON parse of a person key (fields as text plus the malformed-input column)."""
    return F.from_json(col_of(key), _DECODE_SCHEMA, _DECODE_OPTIONS)


def decode_person(key: Column | str, parsed: Column | None = None, whole: Column | None = None) -> Column:
    """Decode a person key into struct<decoded, name, age, width, sex, reason>.

    The key must be one JSON object; strings may use single or double quotes.
    Field values are the text under each name, NULL when absent or null. When the
    key is NULL, empty or malformed, `decoded` is false, the fields are NULL and
    `reason` says why ('null_key', 'empty_key', 'malformed'); a decoded key that
    lacks a field has reason 'missing_field'; a complete one has reason NULL.
    `parsed` may pass in a parse already computed with `parse_person`, and `whole` whether the key
    is one complete object (`is_one_object`), so that each is worked out once per row.
    """
    k = col_of(key)
    parsed = parse_person(k) if parsed is None else parsed
    whole = is_one_object(k, single_quotes=True) if whole is None else whole
    ok = parsed.isNotNull() & parsed["_corrupt"].isNull() & whole
    fields = [F.when(ok, parsed[f]).alias(f) for f in PERSON_FIELDS]
    missing = F.lit(False)
    for f in PERSON_FIELDS:
        missing = missing | parsed[f].isNull()
    reason = (F.when(k.isNull(), "null_key")
              .when(k == "", "empty_key")
              .when(~ok, "malformed")
              .when(missing, "missing_field"))
    return F.struct(F.coalesce(ok, F.lit(False)).alias("decoded"), *fields, reason.alias("reason"))


def person_line(name, age, width, sex) -> Column:
    """'name = N, age = A, width = W, sex =S', writing 'null' for a missing value."""
    return F.format_string("name = %s, age = %s, width = %s, sex =%s",
                           col_of(name), col_of(age), col_of(width), col_of(sex))


def digits_age(age: Column | str) -> Column:
    """An age given as digits only, as an int; anything else is NULL."""
    text = col_of(age)
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int"))


def _quoted(text: Column) -> Column:
    escaped = F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), "'", r"\\'")
    return F.when(text.isNull(), F.lit("null")).otherwise(F.concat(F.lit("'"), escaped, F.lit("'")))


def encode_person_key(name, age) -> Column:
    """"{'name':'N','age':A}": the name single-quoted with quotes and backslashes escaped,
    'null' unquoted for a NULL name or age, the age as plain digits."""
    age_text = F.coalesce(col_of(age).cast("string"), F.lit("null"))
    return F.concat(F.lit("{'name':"), _quoted(col_of(name)), F.lit(",'age':"), age_text, F.lit("}"))
