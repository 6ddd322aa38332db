"""Column expressions for raw text: null tokens, number parsing and code padding.

Everything here is a built-in Spark expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadspark.config import CUSTOMER_CODE_WIDTH, NULL_TOKENS

# A number, ignoring surrounding blanks: a decimal with optional sign, fraction and exponent,
# or inf / infinity in any case.
NUMBER_PATTERN = r"^\s*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The text, or null when it exactly equals a null token (case and blanks count)."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def is_missing(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """True when the text is null or a null token."""
    c = _col(c)
    return c.isNull() | c.isin(*tokens)


def trimmed(c: Column | str) -> Column:
    """The text without surrounding whitespace."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_number(c: Column | str) -> Column:
    """True when the text, ignoring surrounding blanks, is a number; false for null."""
    return F.coalesce(_col(c).rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(c: Column | str, dtype: str = "double") -> Column:
    """The text's numeric value in ``dtype`` when it is a number, else null.

    Spark's cast itself ignores surrounding blanks, so the text is cast as it is.
    """
    return F.when(is_number(c), _col(c).try_cast(dtype))


def parse_or_default(c: Column | str, default: float, dtype: str = "double") -> Column:
    """The text's value when it is a number, else ``default``."""
    return F.coalesce(parse_number(c, dtype), F.lit(default).cast(dtype))


def zero_pad_code(c: Column | str, width: int = CUSTOMER_CODE_WIDTH) -> Column:
    """Left-pads a code with zeros to ``width`` characters, after a leading sign, never cutting.

    ``'123'`` gives ``'0000000123'``, ``'-5'`` gives ``'-000000005'`` and a longer code
    stays as it is; null stays null.
    """
    c = _col(c)
    signed = c.startswith("-") | c.startswith("+")
    body = F.when(signed, F.substring(c, 2, 1 << 30)).otherwise(c)
    sign = F.when(signed, F.substring(c, 1, 1)).otherwise(F.lit(""))
    room = F.greatest(F.lit(width) - F.length(sign), F.lit(0))
    padded = F.when(F.length(body) >= room, body).otherwise(F.lpad(body, room, "0"))
    return F.when(c.isNotNull(), F.concat(sign, padded))
