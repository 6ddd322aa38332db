"""Parsing, null tokens, encoding, rounding and padding on small rows built here."""

import pytest
from pyspark.sql import functions as F

from leadspark.functions import features as fx
from leadspark.functions.text import is_missing, null_if_token, parse_number, zero_pad_code


def one_column(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_feature_parsing_accepts_numbers_and_sentinels_the_rest(spark):
    # Deliberately malformed texts, made up for the test.
    values = ["1e3", "", "None", "NaN", "abc", "1,5", "1d", "0x1p3", " 12 ", "inf", "-Infinity", ".5", "+2", None, "nan"]
    got = [r[0] for r in one_column(spark, values).select(fx.parsed_feature("s")).collect()]
    inf = float("inf")
    assert got == [1000.0, -9999999.0, -9999999.0, -9999999.0, -9999999.0, -9999999.0, -9999999.0, -9999999.0,
                   12.0, inf, -inf, 0.5, 2.0, -9999999.0, -9999999.0]


def test_null_tokens_match_exactly(spark):
    values = ["NULL", " null", "null", "N/A", "n/a", "x", "", "#N/A N/A", None]
    got = [r[0] for r in one_column(spark, values).select(null_if_token("s")).collect()]
    assert got == [None, " null", None, None, None, "x", None, None, None]
    missing = [r[0] for r in one_column(spark, values).select(is_missing("s")).collect()]
    assert missing == [True, False, True, True, True, False, True, True, True]


def test_entity_encoding_is_case_and_blank_sensitive(spark):
    df = spark.createDataFrame([("INTERBANK",), ("interbank",), (" INTERBANK",), ("X",), (None,)], "ent_1erlntcrallsfm01 string")
    got = [tuple(r) for r in df.select(*fx.entity_indicators()).collect()]
    assert got == [(1, 0), (0, 1), (0, 1), (0, 1), (0, 1)]


@pytest.mark.parametrize("x,expected", [(0.00015, 0.0001), (0.00125, 0.0012), (1.00005, 1.0001), (-9999999.0, -9999999.0)])
def test_rounding_is_half_to_even_at_four_decimals(spark, x, expected):
    got = spark.createDataFrame([(x,)], "x double").select(fx.round4(F.col("x"))).first()[0]
    assert got == expected


def test_float_widening_keeps_the_short_decimal(spark):
    df = one_column(spark, ["123456.789", "228074.88"])
    got = [r[0] for r in df.select(fx.rounded_feature("s")).collect()]
    assert got == [123456.79, 228074.88]


def test_features_parsed_together_equal_those_parsed_alone(spark):
    # Deliberately malformed and extreme texts, made up for the test.
    odd = ["1e3", "", "NaN", "abc", "1,5", "1d", "0x1p3", " 12 ", "\t7\n", "\x0b8", "1 2", "+-1", "++1", "5.", ".", "-.5", "+2", "inf", "-Infinity", "1e50", "-1e400",
           "1e-60", "0.00015", "0.00125", "1.00005", "123456.789", "33554432", "\u0661", None]
    texts = odd + [f"{(k * 7919 % 100003 - 50000) / 10 ** (k % 8)}" for k in range(2000)]
    rows = one_column(spark, texts)
    alone = fx.rounded_feature("s")
    bounded = F.when(F.abs(alone) == float("inf"), F.signum(alone) * F.lit(fx.LARGEST)).otherwise(alone)
    together = fx.parsed_features(["s", "s"])
    differing = rows.select("s", fx.parsed_feature("s").alias("a"), bounded.alias("b"), together.alias("c"), fx.model_values(together).alias("d"))
    assert differing.where("c != array(a, a) or d != array(b, b)").collect() == []
    assert differing.where("c is null or d is null").count() == 0


def test_zero_padding_keeps_sign_and_never_cuts(spark):
    got = [r[0] for r in one_column(spark, ["123", "-5", "12345678901", None, "0000000123"]).select(zero_pad_code("s")).collect()]
    assert got == ["0000000123", "-000000005", "12345678901", None, "0000000123"]


def test_business_values_impute_defaults(spark):
    df = spark.createDataFrame([("0.5", "99"), (None, "1,5"), ("abc", " 2.5e2 "), ("NaN", "-1")], "p string, m string")
    got = [tuple(r) for r in df.select(fx.contact_probability("p"), fx.amount("m")).collect()]
    assert got == [(0.5, 99.0), (0.000001, 0.0), (0.000001, 250.0), (0.000001, -1.0)]


def test_freshness_weights(spark):
    got = [r[0] for r in one_column(spark, ["G1", "G2", "G3", "G4", "G5", "g2", " G3", "", None], "grp_campecs06m")
           .select(fx.freshness_weight()).collect()]
    assert got == [0.066, 0.028, 0.022, 0.008, 0.004, 0.004, 0.004, 0.004, 0.004]


@pytest.mark.parametrize(
    "prob,contact,amount,group,expected",
    [(0.8, 0.5, 999.0, "G1", 0.182364739), (0.5, 0.5, 99.0, "G2", 0.032236191), (0.5, 0.5, -0.5, "G4", -0.001386294),
     (0.5, 0.5, 0.0, "G1", 0.0), (0.5, 0.5, -1.0, "G1", None), (0.5, 0.5, -5.0, "G1", None)],
)
def test_tlv(spark, prob, contact, amount, group, expected):
    df = spark.createDataFrame([(prob, contact, amount, group)], "p double, c double, m double, grp_campecs06m string")
    got = df.select(fx.tlv(F.col("p"), F.col("c"), F.col("m"), fx.freshness_weight())).first()[0]
    assert (got is None and expected is None) or round(got, 9) == expected


def test_parse_number_double(spark):
    assert one_column(spark, ["  7.25"]).select(parse_number("s")).first()[0] == 7.25
