"""Edge cases of the column expressions, on small rows built here."""

import json
import math

import pytest

from shoplens.functions import (cosine, feature_tags, l2_normalize, mean_pool, parse_rewrite, price_bucket,
                                product_text, short_title, trust_label, vector_problem)


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize("title,expected", [
    (None, ""),
    ("(New) Mouse", ""),
    ("Hi-fi amp", "Hi"),
    ("one two three four five six", "one two three four five six"),
    ("one two three four five six seven", "one two three four five six..."),
    ("  Padded  Title  , rest", "Padded  Title"),
    ("Big 27\" Monitor | 4K", "Big 27\" Monitor"),
    ("Line one\nline two [x]", "Line one\nline two"),
    ("a  b   c d e f g h", "a b c d e f..."),
])
def test_short_title(spark, title, expected):
    assert one(spark, short_title("t"), "t string", (title,)) == expected


@pytest.mark.parametrize("text,expected", [
    ("balance board", ["noise cancelling"]),
    ("dynamic", []),
    ("no microphone", ["microphone"]),
    ("USB mic stand", ["microphone"]),
    ("micro usb", []),
    ("Smart TV stand, over-ear", ["over-ear", "tv/home use"]),
    ("built in speakers, 144Hz, 1ms", ["high refresh rate", "fast response", "built-in speakers"]),
    ("60h playtime", ["battery life"]),
    ("a60h", []),
])
def test_feature_tags(spark, text, expected):
    assert one(spark, feature_tags("t", "x"), "t string, x string", (text, "")) == expected


def test_feature_tags_null_title(spark):
    assert one(spark, feature_tags("t", "x"), "t string, x string", (None, "Wireless")) == ["wireless"]


@pytest.mark.parametrize("rating,count,label", [
    (4.3, 40, "highly trusted"),
    (4.3, 39, "well reviewed"),
    (4.0, 40, "well established"),
    (3.5, 10, "reasonably rated"),
    (5.0, 9, "more weakly supported by buyer feedback"),
    (3.97, 100, "reasonably rated"),
    (0.0, 0, "more weakly supported by buyer feedback"),
])
def test_trust_label(spark, rating, count, label):
    assert one(spark, trust_label("r", "n"), "r double, n bigint", (rating, count)) == label


@pytest.mark.parametrize("price,bucket", [
    (None, "unknown"), (float("nan"), "unknown"), (49.99, "budget"), (0.0, "budget"),
    (50.0, "mid-range"), (149.99, "mid-range"), (150.0, "premium"),
])
def test_price_bucket(spark, price, bucket):
    assert one(spark, price_bucket("p"), "p double", (price,)) == bucket


def test_product_text_collapses_white_space(spark):
    row = ("  Title  with", ["bullet\tone", None, "two\n"], None)
    got = one(spark, product_text("t", "f", "d"), "t string, f array<string>, d string", row)
    assert got == "Title with bullet one two"
    assert one(spark, product_text("t", "f", "d"), "t string, f array<string>, d string", (None, [], None)) == ""


# Raw model answers below are made up for the test.
GOOD = json.dumps({"overview": "Nice \"quoted\" é", "why_best_overall": "Because.", "extra": 1})


@pytest.mark.parametrize("raw,parsed", [
    (GOOD, True),
    ("Sure! " + GOOD + " Hope it helps", True),
    ("no braces at all", False),
    (None, False),
    ("", False),
    ('{"overview": "a"} {"why_best_overall": "b"}', False),
    ('{"overview": "a", "why_best_overall": "b"}, {"overview": "c", "why_best_overall": "d"}', False),
    ('{"overview": "a", "why_best_overall": "b"}] }', False),
    ('{"overview": "a", "why_best_overall": "b"}] and {more}', False),
    ("{'overview': 'a', 'why_best_overall': 'b'}", False),
    ('{"overview": "a"}', False),
    ('{"overview": null, "why_best_overall": "b"}', False),
    ('{"overview": ["a"], "why_best_overall": "b"}', False),
    ('{"overview": 1, "why_best_overall": "b"}', False),
    ('{"overview": "cut off', False),
    ('} backwards {', False),
])
def test_parse_rewrite(spark, raw, parsed):
    got = one(spark, parse_rewrite("r"), "r string", (raw,))
    assert got["parsed"] is parsed
    if parsed:
        obj = json.loads(raw[raw.index("{"): raw.rindex("}") + 1])
        assert got["overview"] == obj["overview"] and got["why_best_overall"] == obj["why_best_overall"]
    else:
        assert got["overview"] is None and got["why_best_overall"] is None


@pytest.mark.parametrize("vec,reason", [
    (None, "null"), ([1.0] * 31, "bad_length"), ([1.0] * 31 + [float("nan")], "bad_value"),
    ([1.0] * 31 + [float("inf")], "bad_value"), ([0.0] * 32, "zero"), ([0.5] * 32, None),
])
def test_vector_problem(spark, vec, reason):
    assert one(spark, vector_problem("v"), "v array<float>", (vec,)) == reason


def test_vector_problem_legacy_model_first(spark):
    assert one(spark, vector_problem("v", model="m"), "v array<float>, m string", ([1.0] * 24, "enc-1")) == "legacy_model"


def test_normalize_and_cosine(spark):
    assert one(spark, l2_normalize("v"), "v array<float>", ([3.0, 4.0],)) == [0.6, 0.8]
    assert one(spark, l2_normalize("v"), "v array<float>", ([0.0, 0.0],)) == [0.0, 0.0]
    assert one(spark, l2_normalize("v"), "v array<float>", ([1.0, float("nan")],)) is None
    assert one(spark, cosine("a", "b"), "a array<float>, b array<float>", ([0.0, 0.0], [1.0, 0.0])) == 0.0
    assert math.isclose(one(spark, cosine("a", "b"), "a array<float>, b array<float>", ([1.0, 1.0], [2.0, 0.0])),
                        1 / math.sqrt(2))


def test_mean_pool(spark):
    schema = "t array<array<float>>, m array<int>"
    assert one(spark, mean_pool("t", "m"), schema, ([[1.0, 2.0], [3.0, 4.0], [9.0, 9.0]], [1, 1, 0])) == [2.0, 3.0]
    assert one(spark, mean_pool("t", "m"), schema, ([[1.0, 2.0]], [0])) == [0.0, 0.0]


def test_conform_and_fill_defaults(spark):
    from pyspark.sql import types as T

    from shoplens.operators.frames import conform, fill_defaults
    df = spark.createDataFrame([("a", "T", float("nan"), None)], "parent_asin string, title string, s double, n double")
    schema = T.StructType([T.StructField("item_id", T.StringType()), T.StructField("title", T.StringType()),
                           T.StructField("product_text", T.StringType()), T.StructField("s", T.DoubleType()),
                           T.StructField("n", T.DoubleType())])
    out = conform(df, schema, {"parent_asin": "item_id"}, {"product_text": ""})
    assert out.columns == ["item_id", "title", "product_text", "s", "n"]
    row = fill_defaults(out, {"s": 0.0, "n": 0.0, "title": ""}, integers=("n",)).first()
    assert row["product_text"] == "" and row["s"] == 0.0 and row["n"] == 0


def test_filter_candidates(spark):
    from shoplens.operators.annotate import filter_candidates
    df = spark.createDataFrame([(1, "a", ["comfort"]), (1, "b", ["comfort"]), (1, "c", [])],
                               "request_id bigint, item_id string, key_features array<string>")
    used = spark.createDataFrame([(1, "a")], "request_id bigint, item_id string")
    assert [r["item_id"] for r in filter_candidates(df, "comfort", used).collect()] == ["b"]
