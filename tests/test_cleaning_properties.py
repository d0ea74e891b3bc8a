"""Cleaning expressions against plain-Python statements of the same rules,
on generated texts (made up for the tests)."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.functions import cleaning as C

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
WS = " \t\n\r\f\v"


def in_range(v):
    return v if v is not None and LONG_MIN <= v <= LONG_MAX else None


def py_number(text):
    if text is None:
        return None
    t = text.strip(WS)
    if not DECIMAL.fullmatch(t):
        return None
    v = float(t)
    return in_range(int(v)) if v == v and abs(v) != float("inf") else None


def py_int_part(text):
    t = text.strip(WS)
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None


def py_duration(text):
    if text is None:
        return None
    if ":" in text:
        parts = [py_int_part(p) for p in text.split(":")]
        if None in parts or len(parts) not in (2, 3):
            return None
        weights = (3600, 60, 1) if len(parts) == 3 else (60, 1)
        return in_range(sum(w * p for w, p in zip(weights, parts)))
    direct = py_int_part(text)
    return in_range(direct) if direct is not None else py_number(text)


def py_machine(text):
    if text is None:
        return None
    t = text.strip().replace("Machine", "").replace("machine", "").strip()
    return t or None


texts = st.lists(
    st.one_of(
        st.none(),
        st.text(alphabet="0123456789:.+-eE \tabcMachinemachine", max_size=12),
        st.from_regex(r"[ \t]?[0-9]{1,3}(:[0-9]{1,3}){0,2}[ \t]?", fullmatch=True),
        st.from_regex(r"[+-]?[0-9]{0,4}\.?[0-9]{0,4}([eE][+-]?[0-9]{1,2})?", fullmatch=True),
        st.just("9999999999999999:0:0"),
        st.just("99999999999999999999"),
    ),
    min_size=1,
    max_size=60,
)


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr("v")).collect()]


@settings(max_examples=15, deadline=None)
@given(texts)
def test_durations_follow_the_rule(spark, values):
    assert evaluate(spark, values, C.parse_duration) == [py_duration(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(texts)
def test_numbers_follow_the_rule(spark, values):
    assert evaluate(spark, values, C.truncated_number) == [py_number(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(texts)
def test_machine_ids_follow_the_rule(spark, values):
    assert evaluate(spark, values, C.clean_machine_id) == [py_machine(v) for v in values]
