"""Brazilian number parsing as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitas.functions.text import blank_to_null

# Text that stands for "no amount" in the procurement extracts.
AMOUNT_NULL_TOKENS = ("-", "NaN")
# A plain decimal number, optionally signed, '.' as the decimal mark.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
WHOLE_PATTERN = r"^[+-]?[0-9]+$"

MONEY = "decimal(22,4)"


def decimal_text(c: Column) -> Column:
    """Brazilian decimal text to plain text: every comma becomes a dot, then every dot but the
    last is deleted. ``1.234,56`` -> ``1234.56``; ``1.234`` -> ``1.234``; ``1.234.567`` -> ``1234.567``."""
    return F.regexp_replace(F.replace(c, F.lit(","), F.lit(".")), r"\.(?=.*\.)", "")


def parse_decimal(c: Column, dtype: str = MONEY, null_tokens=AMOUNT_NULL_TOKENS) -> Column:
    """Brazilian decimal text to a decimal; null-like text (blank and ``null_tokens``) and
    unreadable text give null."""
    cleaned = F.trim(blank_to_null(c))
    if null_tokens:
        cleaned = F.when(~cleaned.isin(list(null_tokens)), cleaned)
    plain = decimal_text(cleaned)
    return F.when(plain.rlike(NUMBER_PATTERN), plain.try_cast(dtype))


def parse_amount(c: Column, dtype: str = MONEY) -> Column:
    """Amount with null-like text as 0 (the procurement convention)."""
    return F.coalesce(parse_decimal(c, dtype), F.lit(0).cast(dtype))


def quantity_status(c: Column) -> Column:
    """Why a quantity text cannot be read, or null when it can.

    Null, blank or ``-`` is fine (it becomes 0). Otherwise commas become dots; text with more than
    one dot, or that is not a plain number, is rejected."""
    cleaned = F.trim(c)
    plain = F.replace(cleaned, F.lit(","), F.lit("."))
    return (F.when(c.isNull() | c.rlike(r"^\s*$") | (cleaned == "-"), F.lit(None).cast("string"))
            .when(plain.rlike(r"\..*\."), F.lit("more_than_one_dot"))
            .when(~plain.rlike(NUMBER_PATTERN), F.lit("not_a_number"))
            .otherwise(F.lit(None).cast("string")))


def parse_quantity(c: Column) -> Column:
    """Whole quantity: comma as decimal point, rounded half to even (``2,5`` -> 2, ``3,5`` -> 4,
    ``1.000`` -> 1); null-like text is 0; unreadable text is null (see :func:`quantity_status`)."""
    cleaned = F.trim(c)
    plain = F.replace(cleaned, F.lit(","), F.lit("."))
    readable = plain.rlike(NUMBER_PATTERN) & ~plain.rlike(r"\..*\.")
    value = F.bround(plain.try_cast("decimal(38,10)"), 0).try_cast("bigint")
    return (F.when(c.isNull() | c.rlike(r"^\s*$") | (cleaned == "-"), F.lit(0).cast("bigint"))
            .when(readable, value))


def coerce_count(c: Column) -> Column:
    """Count text read with '.' as decimal mark and truncated toward zero (``3.7`` -> 3);
    null or anything unreadable (``x``, ``-``, ``2,0``, empty) is 0."""
    cleaned = F.trim(c)
    return F.coalesce(
        F.when(cleaned.rlike(NUMBER_PATTERN), cleaned.try_cast("double").try_cast("bigint")),
        F.lit(0).cast("bigint"))


def parse_coordinate(c: Column) -> Column:
    """Coordinate text with dot or comma as decimal mark to double; null when not a number."""
    plain = F.replace(F.trim(c), F.lit(","), F.lit("."))
    return F.when(plain.rlike(NUMBER_PATTERN), plain.try_cast("double"))


def finite_ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """``scale * num / den`` in double, with x/0 = -1 and 0/0 = 0 (nulls count as 0)."""
    n = F.coalesce(num, F.lit(0)).cast("double")
    d = F.coalesce(den, F.lit(0)).cast("double")
    return (F.when(d != 0, F.lit(float(scale)) * n / d)
            .when(n == 0, F.lit(0.0))
            .otherwise(F.lit(-1.0)))


def is_negative_number(c: Column) -> Column:
    """True when the trimmed text, with a comma read as a decimal point, is a number below zero."""
    plain = F.replace(F.trim(c), F.lit(","), F.lit("."))
    return F.coalesce(plain.rlike(NUMBER_PATTERN) & (plain.try_cast("double") < 0), F.lit(False))
