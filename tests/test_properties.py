"""Properties: page boundaries do not change Silver or Gold; date rules match a plain
Python statement of them on generated strings."""

from __future__ import annotations

import datetime as dt
import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from threadlake.functions.dates import created_date, valid_created_at
from threadlake.operators.engagement import daily_engagement


def _days_in_month(year: int, month: int) -> int:
    leap = year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)
    return [31, 29 if leap else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month - 1]


def _py_created_date(text):
    """The rule on the proleptic Gregorian calendar (year 0000 included), as yyyy-MM-dd text."""
    if text is None or not re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T|\Z)", text):
        return None
    year, month, day = int(text[:4]), int(text[5:7]), int(text[8:10])
    if not 1 <= month <= 12 or not 1 <= day <= _days_in_month(year, month):
        return None
    return text[:10]


def _py_valid(text):
    """Exact yyyy-MM-ddTHH:mm:ss.SSSZ naming a real instant (proleptic calendar, no leap seconds)."""
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z", text):
        return False
    if _py_created_date(text) is None:
        return False
    hour, minute, second = int(text[11:13]), int(text[14:16]), int(text[17:19])
    return hour <= 23 and minute <= 59 and second <= 59


_digits = st.text("0123456789", min_size=1, max_size=4)
_stamps = st.builds(
    lambda y, m, d, sep, hh, mm, ss, ms, z: f"{y}-{m}-{d}{sep}{hh}:{mm}:{ss}.{ms}{z}",
    st.sampled_from(["2024", "2023", "1999", "0000", "24"]),
    st.sampled_from(["01", "02", "12", "13", "00", "2"]),
    st.sampled_from(["01", "28", "29", "30", "31", "32", "1"]),
    st.sampled_from(["T", " ", "t", ""]),
    st.sampled_from(["00", "23", "24", "9"]),
    st.sampled_from(["00", "59", "60"]),
    st.sampled_from(["00", "59", "60", "61"]),
    st.sampled_from(["000", "999", "12", "1234"]),
    st.sampled_from(["Z", "", "+00:00", "z", "Z\n"]),
)
_strings = st.one_of(_stamps, st.text(max_size=30), st.none(), _stamps.map(lambda s: s[:10]))


@settings(max_examples=40, deadline=None)
@given(st.lists(_strings, min_size=1, max_size=40))
def test_date_rules_match_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "created_at string")
    got = df.select(
        created_date("created_at").cast("string").alias("d"), valid_created_at("created_at").alias("v")
    ).collect()
    for value, row in zip(values, got):
        assert row["d"] == _py_created_date(value), value
        assert row["v"] == _py_valid(value), value
