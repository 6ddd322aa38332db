"""Column expressions that turn raw feature text into model inputs and business values."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from leadspark.config import (
    DEFAULT_AMOUNT,
    DEFAULT_CONTACT_PROBABILITY,
    ENTITY_COLUMN,
    ENTITY_KEPT,
    ENTITY_OTHER,
    FEATURE_SENTINEL,
    FEATURES,
    FRESHNESS_DEFAULT,
    FRESHNESS_WEIGHTS,
)
from leadspark.functions.text import parse_number, parse_or_default

BLANKS = " \t\n\x0b\f\r"
#: ``text.NUMBER_PATTERN`` as Arrow reads it, without blanks around.
ARROW_NUMBER = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))$"
LARGEST = np.finfo(np.float64).max


def parsed_feature(name: Column | str) -> Column:
    """A raw feature text as float; missing, null tokens, NaN and non-numbers give the sentinel."""
    return F.coalesce(parse_number(name, "float"), F.lit(FEATURE_SENTINEL).cast("float"))


def widen_float(c: Column) -> Column:
    """A float widened to double through its shortest decimal text (123456.79 stays 123456.79)."""
    return c.cast("string").cast("double")


def round4(c: Column) -> Column:
    """Rounds a double to four decimals with halves to even, as ``rint(x * 1e4) / 1e4``."""
    return F.rint(c * F.lit(10000.0)) / F.lit(10000.0)


def rounded_feature(name: str) -> Column:
    """The model-input value of a raw feature: parsed, widened and rounded."""
    return round4(widen_float(parsed_feature(name)))


def _texts(names: Iterable[str]) -> Column:
    return F.array(*[F.col(f) for f in names])


def _like(lists: pa.Array, values: pa.Array) -> pa.Array:
    """Lists of the same lengths with other values."""
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), ends)), values)


@F.arrow_udf(ArrayType(FloatType()))
def _parsed(texts: pa.Array) -> pa.Array:
    text = pc.ascii_trim(texts.flatten(), BLANKS)
    number = pc.if_else(pc.match_substring_regex(text, ARROW_NUMBER), text, pa.scalar(None, text.type))
    return _like(texts, pc.fill_null(pc.cast(pc.ascii_ltrim(number, "+"), pa.float32()), pa.scalar(FEATURE_SENTINEL, pa.float32())))


def rounded_floats(x: np.ndarray) -> np.ndarray:
    """Floats widened through their shortest decimal text and rounded, as :func:`widen_float` and :func:`round4` do.

    A text with more than five decimals is never halfway between two results, so the float itself gives the same one.
    """
    wide = x.astype(np.float64)
    left = np.flatnonzero(np.isfinite(x) & (wide != np.rint(wide)))
    for decimals in range(1, 6):
        short = np.rint(wide[left] * 10.0**decimals) / 10.0**decimals
        found = short.astype(np.float32) == x[left]
        wide[left[found]] = short[found]
        left = left[~found]
    large = np.abs(x) >= 2.0**24  # whole numbers whose text may end in zeros
    wide[large] = x[large].astype(str).astype(np.float64)
    return np.rint(wide * 10000.0) / 10000.0


@F.arrow_udf(ArrayType(DoubleType()))
def _model_values(floats: pa.Array) -> pa.Array:
    values = pc.fill_null(floats.flatten(), pa.scalar(0.0, pa.float32())).to_numpy()
    return _like(floats, pa.array(np.clip(rounded_floats(values), -LARGEST, LARGEST)))


def parsed_features(names: Iterable[str] = FEATURES) -> Column:
    """All parsed features in one array, each as :func:`parsed_feature` gives it.

    They are parsed a column of texts at a time, which takes a fraction of the time of one text after another.
    """
    return _parsed(_texts(names))


def rounded_features(names: Iterable[str] = FEATURES) -> Column:
    """All model-input values in one array, by Spark's own expressions alone."""
    return F.transform(F.transform(_texts(names), parsed_feature), lambda x: round4(widen_float(x)))


def model_values(parsed: Column) -> Column:
    """Parsed features as a model takes them: rounded, and infinities as the largest finite value of their sign, missing ones as 0."""
    return _model_values(parsed)


def feature_map(values: Iterable[tuple[str, Column]]) -> Column:
    """A map from feature name to value, keys in the given order."""
    args: list[Column] = []
    for name, value in values:
        args += [F.lit(name), value]
    return F.create_map(*args)


def raw_feature_map(features: Iterable[str] = FEATURES) -> Column:
    return feature_map((f, F.col(f)) for f in features)


def entity_indicators(column: str = ENTITY_COLUMN) -> list[Column]:
    """Indicator columns of the collapsed entity category, one per kept value plus the catch-all.

    Matching is exact, so other spellings, blanks, empty text and null all fall in the catch-all.
    """
    raw = F.col(column)
    kept = [F.coalesce(raw == F.lit(v), F.lit(False)) for v in ENTITY_KEPT]
    cols = [k.cast("int").alias(f"{column}_{v}") for k, v in zip(kept, ENTITY_KEPT)]
    any_kept = kept[0]
    for k in kept[1:]:
        any_kept = any_kept | k
    cols.append((~any_kept).cast("int").alias(f"{column}_{ENTITY_OTHER}"))
    return cols


def freshness_weight(column: str = "grp_campecs06m") -> Column:
    """The fixed weight of a freshness group; exact match, anything else the default."""
    expr = None
    for group, weight in FRESHNESS_WEIGHTS.items():
        cond = F.col(column) == F.lit(group)
        expr = F.when(cond, F.lit(weight)) if expr is None else expr.when(cond, F.lit(weight))
    return expr.otherwise(F.lit(FRESHNESS_DEFAULT))


def contact_probability(column: str = "prob_value_contact") -> Column:
    return parse_or_default(column, DEFAULT_CONTACT_PROBABILITY)


def amount(column: str = "monto") -> Column:
    return parse_or_default(column, DEFAULT_AMOUNT)


def tlv(prob: Column, contact: Column, amount_value: Column, freshness: Column) -> Column:
    """TLV priority score ``prob * contact * ln(amount + 1) * freshness``, left to right.

    An amount at or below -1 has no logarithm and gives null.
    """
    return F.when(
        amount_value > F.lit(-1.0),
        ((prob * contact) * F.log(amount_value + F.lit(1.0))) * freshness,
    )
