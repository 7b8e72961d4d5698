"""Parsing and ZIP normalization against straightforward Python versions of the same rules,
on generated text that mixes valid shapes, near misses and junk."""

from __future__ import annotations

import calendar
import datetime as dt
import re

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripforge.functions import normalize_zip, parse_instant_text

TEXT_SHAPE = re.compile(
    r"\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[T ](\d{1,2})(?::(\d{1,2})(?::(\d{1,2})(?:\.(\d*))?"
    r"(?: ?(?:(Z|UTC)|([+-])(\d{2})(?::?(\d{2}))?))?)?)?)?)?)?\s*",
    re.ASCII,
)


def python_instant(text):
    """The instant rules, written out directly: shape first, then calendar and clock ranges."""
    if text is None:
        return None
    match = TEXT_SHAPE.fullmatch(text)
    if not match:
        return None
    year, month, day, hour, minute, second, fraction, _, sign, off_h, off_m = match.groups()
    year, month, day = int(year), int(month or 1), int(day or 1)
    hour, minute, second = int(hour or 0), int(minute or 0), int(second or 0)
    if year < 1 or not 1 <= month <= 12 or not 1 <= day <= calendar.monthrange(year, month)[1]:
        return None
    if hour > 23 or minute > 59 or second > 59:
        return None
    micros = int((fraction or "").ljust(6, "0")[:6])
    value = dt.datetime(year, month, day, hour, minute, second, micros)
    if sign:
        offset = dt.timedelta(hours=int(off_h), minutes=int(off_m or 0))
        value = value - offset if sign == "+" else value + offset
    return value


def python_zip(text):
    if text is None:
        return None
    match = re.fullmatch(r"([0-9]+)(\.0+)?", text.strip(" "))
    return match.group(1) if match else None


# Generated text is made up for the tests, including deliberately broken values.
digits = st.text(alphabet="0123456789", min_size=1, max_size=3)
valid_like = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone, pad: (
        f"{pad}{y}-{mo}-{d}{sep}{h}:{mi}{s}{frac}{zone}{pad}"
    ),
    st.integers(1990, 2030).map(str),
    st.sampled_from(["1", "01", "2", "02", "12", "13", "00", "9"]),
    st.sampled_from(["1", "01", "28", "29", "30", "31", "32", "0"]),
    st.sampled_from(["T", " ", "  ", "t", "_"]),
    st.sampled_from(["00", "09", "23", "24", "9"]),
    st.sampled_from(["00", "59", "60", "5"]),
    st.sampled_from(["", ":00", ":59", ":60", ":5"]),
    st.sampled_from(["", ".1", ".123", ".123456", ".1234567", "."]),
    st.sampled_from(["", "Z", "+05:30", "-04:00", "+00:00", "+14:00", "+0530", "+05", " UTC", "z"]),
    st.sampled_from(["", " ", "  ", "\t", "\n"]),
)
short_forms = st.builds(
    lambda y, rest: y + rest,
    st.integers(1990, 2030).map(str),
    st.sampled_from(["", "-03", "-3", "-13", "-03-01", "-3-1", "-02-29", "-02-30", "T10:00", "-03-01T"]),
)
junk = st.text(alphabet="0123456789-T Z./\tNa", max_size=25)
instant_text = st.one_of(valid_like, short_forms, junk, st.none())
zip_text = st.one_of(
    st.builds(lambda p, d, f, s: f"{p}{d}{f}{s}", st.sampled_from(["", " ", "\t", "0"]), digits,
              st.sampled_from(["", ".0", ".00", ".5", ".", "-1234", "\n", " "]),
              st.sampled_from(["", " ", "  "])),
    st.text(alphabet="0123456789. -\t１a", max_size=8),
    st.none(),
)

# A failing example is reported as found: making it smaller takes a Spark job per try.
SETTINGS = settings(max_examples=40, deadline=None, phases=(Phase.explicit, Phase.reuse, Phase.generate),
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def evaluate(spark, values, expression):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", T.StringType())]))
    return [row[0] for row in df.select(expression(F.col("x")).cast(
        T.TimestampNTZType() if expression is parse_instant_text else T.StringType())).collect()]


@SETTINGS
@given(st.lists(instant_text, min_size=1, max_size=60))
def test_instant_parse_matches_python_rules(utc, values):
    assert evaluate(utc, values, parse_instant_text) == [python_instant(v) for v in values]


@SETTINGS
@given(st.lists(zip_text, min_size=1, max_size=60))
def test_zip_matches_python_rules(spark, values):
    assert evaluate(spark, values, normalize_zip) == [python_zip(v) for v in values]
