"""Parsers compared with plain-Python readings of the same rules on random dirty lines."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cairn.sources.lines import labeled_points, person_records, task_points

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def jvm_trim(s):
    return s.strip("".join(chr(c) for c in range(0x21)))


def number(s):
    if s is None or not NUMBER.match(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def task_reason(line):
    if line.endswith("\r"):
        line = line[:-1]
    f = line.split("|")
    if len(f) < 3:
        return "too_few_fields"
    if number(jvm_trim(f[1])) is None:
        return "bad_latitude"
    if number(jvm_trim(f[2])) is None:
        return "bad_longitude"
    return None


def regression_reason(line):
    parts = line.split(",")
    if len(parts) == 1:
        return "no_comma"
    if len(parts) > 2:
        return "extra_comma"
    if number(jvm_trim(parts[0])) is None:
        return "bad_label"
    pieces = jvm_trim(parts[1]).split(" ")
    if len(pieces) != 2 or any(number(p) is None for p in pieces):
        return "bad_features"
    return None


def person_reason(line):
    parts = line.split(",")
    if len(parts) < 2:
        return "too_few_fields"
    age = jvm_trim(parts[1])
    if not re.match(r"^[+-]?[0-9]+$", age) or not -2**63 <= int(age) < 2**63:
        return "bad_age"
    return None


pieces = st.sampled_from(["22.5", " 22.5 ", "\t1e3", "N/A", "", "22,61", "-0", ".5", "5.", "1e999", "NaN", "x3",
                          "113", "  ", "七", "|", ",", "\r", " ", "99999999999999999999", "-7", "+3"])
lines = st.lists(pieces, min_size=0, max_size=6).map("".join)
settings_ = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _run(spark, parse, values):
    df = spark.createDataFrame(list(enumerate(values)), "line_id long, value string")
    return {r["line_id"]: r["reason"] for r in parse(df).select("line_id", "reason").collect()}


@settings_
@given(st.lists(lines, min_size=50, max_size=120))
def test_task_lines_match_plain_reading(spark, values):
    got = _run(spark, task_points, values)
    assert got == {i: task_reason(v) for i, v in enumerate(values)}


@settings_
@given(st.lists(lines, min_size=50, max_size=120))
def test_regression_lines_match_plain_reading(spark, values):
    got = _run(spark, labeled_points, values)
    assert got == {i: regression_reason(v) for i, v in enumerate(values)}


@settings_
@given(st.lists(lines, min_size=50, max_size=120))
def test_person_lines_match_plain_reading(spark, values):
    got = _run(spark, person_records, values)
    assert got == {i: person_reason(v) for i, v in enumerate(values)}
