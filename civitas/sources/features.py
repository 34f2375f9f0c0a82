"""Feature JSON downloads (arrays of ``{"attributes": {...}}`` objects)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.dates import from_epoch_millis


def parse_answer(c: Column) -> Column:
    """Integer answer code: text containing ``nao`` (any case, accents kept) is 0, else text
    containing ``sim`` is 1, else an optionally signed whole number is that number; otherwise null."""
    low = F.lower(c)
    trimmed = F.trim(c)
    return (F.when(low.contains("nao"), F.lit(0).cast("bigint"))
            .when(low.contains("sim"), F.lit(1).cast("bigint"))
            .when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint")))


def typed_attribute(c: Column, kind: str) -> Column:
    """Value of one mapped attribute by its declared type: ``datetime`` (epoch ms, UTC, whole
    seconds), ``datetime3`` (the same, three hours earlier: local time), ``float``, ``int`` (answer
    code), anything else as text."""
    if kind == "datetime":
        return from_epoch_millis(c.cast("bigint"))
    if kind == "datetime3":
        return from_epoch_millis(c.cast("bigint"), -3)
    if kind == "float":
        return c.cast("string").try_cast("double")
    if kind == "int":
        return parse_answer(c.cast("string"))
    return c.cast("string")


def read_features(spark: SparkSession, path: str, mapping) -> DataFrame:
    """Flatten each feature's ``attributes`` and keep, rename and type only mapped names.

    ``mapping`` is a list of (attribute name, column name, type). Each file is a JSON array of
    ``{"attributes": {...}}`` objects, possibly with a UTF-8 byte-order mark; attributes are
    parsed as a text map, so names absent from a download give null instead of failing."""
    text = spark.read.option("wholetext", True).text(path)
    body = F.regexp_replace(F.col("value"), "^\ufeff", "")
    features = text.select(F.explode(F.from_json(body, "array<struct<attributes:map<string,string>>>")).alias("f"))
    attrs = F.col("f.attributes")
    return features.select(*[typed_attribute(F.try_element_at(attrs, F.lit(name)), kind).alias(column)
                             for name, column, kind in mapping])
