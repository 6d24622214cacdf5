"""Column helpers on small made-up values, including odd ones, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfline.functions import json_text, numbers, text, time


def one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_decimal_text(spark):
    values = ["12", " 12.50 ", "-3", "+4.", ".5", "1e3", "1E-2", "NaN", "nan", "TBD", "$19.99",
              "1d", "1_000", "", "   ", None, "0", "0.00", "\t5"]
    got = one_column(spark, values, numbers.decimal_text_to_double)
    assert got == [12.0, 12.5, -3.0, 4.0, 0.5, 1000.0, 0.01, None, None, None, None,
                   None, None, None, None, None, 0.0, 0.0, None]
    nan = one_column(spark, ["NaN"], lambda c: numbers.decimal_text_to_double(c, allow_nan=True))
    assert math.isnan(nan[0])


def test_text_after_a_number_is_never_ignored(spark):
    assert one_column(spark, ["12\n", "12\r\n", "12\u2028", "1 2"], numbers.decimal_text_to_double) == [None] * 4
    assert one_column(spark, ["7\n", "7\n\n"], numbers.integer_text_to_long) == [None] * 2


def test_floor_price(spark):
    values = ["45.5", "-1", "0", "NaN", None, "abc", "1e20"]
    assert one_column(spark, values, numbers.price_from_text) == [45.5, 0.0, 0.0, 0.0, 0.0, 0.0, 1e20]


def test_integer_and_boolean_text(spark):
    assert one_column(spark, ["7", " -3 ", "1.5", "many", "", None, "+0", "99999999999999999999"],
                      numbers.integer_text_to_long) == [7, -3, None, None, None, None, 0, None]
    assert one_column(spark, ["true", "TRUE", "Yes", "1", "no", "False", "0", "", "maybe", None, " yes "],
                      numbers.boolean_text) == [True, True, True, True, False, False, False, None, None, None, True]


def test_text_around_an_array_makes_it_malformed(spark):
    broken = ['["http://a"] trailing', '["http://a"]]', '["http://a"]["http://b"]', '["a",]', '["a" "b"]', "['a']",
              '[true]', '[["a"]]', '["a\nb"]', '["\\x"]', "[null"]
    assert one_column(spark, broken, json_text.parse_string_array) == [None] * len(broken)
    sound = ['["a\\n\\u00e9\\"", null ,"b" ]', "[null]", "[ ]", json.dumps(["x" * 20_000])]
    assert one_column(spark, sound, json_text.parse_string_array) == [json.loads(v) for v in sound]


def test_string_arrays_and_urls(spark):
    values = ['["https://a.test/1.jpg", null]', "[]", '[1, "a"]', '"x"', "[https://a", " [\"b\"] ", "", None]
    got = one_column(spark, values, json_text.parse_string_array)
    assert got == [["https://a.test/1.jpg", None], [], None, None, None, ["b"], None, None]
    urls = ["https://a.test/x", "img.test/x", "https://a b", "ftp+s://x", "1http://x", None, "http://x\u00a0y"]
    assert one_column(spark, urls, json_text.url_is_valid) == [True, False, False, True, False, False, False]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.characters(max_codepoint=0x2100))), max_size=20))
def test_json_string_literal_matches_python_json(spark, values):
    got = one_column(spark, values, json_text.json_string_literal)
    want = [json.dumps(v, ensure_ascii=False) for v in values]
    assert got == want


def test_text_helpers(spark):
    assert one_column(spark, ["  a b  ", "\ta ", "   ", None], text.trim_spaces) == ["a b", "\ta", "", None]
    assert one_column(spark, [" \t\u00a0x\n ", "\u3000", None], text.strip_unicode_space) == ["x", "", None]
    ws = one_column(spark, ["Red  red\tBLUE", "  ", "Ärger ärger"], lambda c: F.array_sort(text.word_set(c)))
    assert ws == [["blue", "red"], [], ["ärger"]]


def test_utc_helpers(spark):
    vals = ["2026-01-02 03:04:05", "2026-01-02T03:04:05Z", "N/A", None, "2026-02-30 00:00:00", "2026-01-02T03:04:05"]
    got = one_column(spark, vals, lambda c: F.unix_seconds(time.parse_utc_text(c)))
    assert got == [1767323045, 1767323045, None, None, None, None]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        d = spark.sql("select timestamp'2026-01-02 03:00:00+00:00' AS t").select(time.utc_date("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(d) == "2026-01-02"


def test_word_split_matches_python_for_ascii(spark):
    titles = ["A  b\tc", " lead", "trail ", "x\u00a0y"]
    got = one_column(spark, titles, lambda c: F.array_sort(text.word_set(c)))
    assert got == [sorted(set(w for w in re.split(r"\s+", t.lower()) if w)) for t in titles]


@settings(max_examples=40, deadline=None)
@given(st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31)), st.booleans())
def test_utc_text_matches_python(spark, moment, iso):
    moment = moment.replace(microsecond=0)
    text = moment.strftime("%Y-%m-%dT%H:%M:%SZ" if iso else "%Y-%m-%d %H:%M:%S")
    got = one_column(spark, [text], lambda c: F.unix_seconds(time.parse_utc_text(c)))[0]
    assert got == int(moment.replace(tzinfo=dt.timezone.utc).timestamp())


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**15), min_size=1, max_size=20))
def test_two_decimal_price_text(spark, cents):
    prices = [c / 100 for c in cents]
    got = one_column(spark, prices, numbers.price_text_two_decimals, "double")
    assert got == [f"{Decimal(c) / 100:.2f}" for c in cents]
    big = one_column(spark, [1e16, float("inf"), float("nan"), None], numbers.price_text_two_decimals, "double")
    assert big == [None, None, None, None]
