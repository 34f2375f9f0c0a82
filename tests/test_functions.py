"""Scalar functions on small rows built here, including odd values."""

import datetime as dt
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from civitas.functions import (coerce_count, finite_ratio, from_epoch_millis, normalize_key, normalize_text,
                               parse_amount, parse_decimal, parse_dmy, parse_quantity, parse_yyyymmdd,
                               quantity_status)
from civitas.functions.codes import CLIENTELE, NOT_INFORMED, map_values
from civitas.functions.text import PUNCTUATION, dataset_name, join_present, match_key, normalize_label
from civitas.plans.health import format_address, kept_periods
from civitas.sources.features import parse_answer


def one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_decimal(spark):
    got = one(spark, parse_decimal, ["1.234.567,89", "1.234", "1.234.567", "NaN", "", None, "-", " 12,5 ", "abc"])
    assert got == [Decimal("1234567.8900"), Decimal("1.2340"), Decimal("1234.5670"), None, None, None, None,
                   Decimal("12.5000"), None]


def test_parse_amount_defaults_to_zero(spark):
    assert one(spark, parse_amount, ["-", None, "NaN", "10,00"]) == [Decimal(0), Decimal(0), Decimal(0), Decimal(10)]


def test_parse_quantity_rounds_half_to_even(spark):
    assert one(spark, parse_quantity, ["2,5", "3,5", "-3", "1.000", "1.234,5", "-", None, "x"]) == [2, 4, -3, 1, None, 0, 0, None]
    assert one(spark, quantity_status, ["1.234,5", "x", "2,5"]) == ["more_than_one_dot", "not_a_number", None]


def test_parse_dates(spark):
    assert one(spark, parse_dmy, ["1/2/2021", "31/02/2021", "2021-05-04", "01/02/21", " ", None]) == \
        [dt.date(2021, 2, 1), None, None, None, None, None]
    assert one(spark, parse_yyyymmdd, ["20230430", "00000000", "", "2023043"]) == [dt.date(2023, 4, 30), None, None, None]


def test_epoch_millis_plain_and_shifted(spark):
    plain = one(spark, from_epoch_millis, [1609459200000], "bigint")
    shifted = one(spark, lambda c: from_epoch_millis(c, -3), [1609459200999], "bigint")
    assert plain == [dt.datetime(2021, 1, 1, 0, 0)]
    assert shifted == [dt.datetime(2020, 12, 31, 21, 0)]


def test_coerce_count(spark):
    assert one(spark, coerce_count, ["3.7", "x", None, "-", "2,0", "", " 4 ", "-3.9"]) == [3, 0, 0, 0, 0, 0, 4, -3]


def test_finite_ratio(spark):
    df = spark.createDataFrame([(50.0, 200.0), (0.0, 0.0), (5.0, 0.0), (-5.0, 0.0)], "a double, b double")
    got = [r[0] for r in df.select(finite_ratio(F.col("a"), F.col("b"), 100.0)).collect()]
    assert got == [25.0, 0.0, -1.0, -1.0]


def test_normalize_text_examples(spark):
    got = one(spark, normalize_text, ["Ação, nº 5 (m²)", "a_b-c", "½", None])
    assert got == ["Acao n 5 m", "a_bc", "12", None]


def python_normalize(text):
    deleted = "".join(ch for ch in text if ch not in PUNCTUATION)
    return "".join(ch for ch in unicodedata.normalize("NFKD", deleted) if ord(ch) < 128).strip(" ")


def test_normalize_text_equals_nfkd_on_every_latin_and_symbol_character(spark):
    # one string per block of code points, covering Latin, punctuation, letterlike and number forms
    blocks = [range(0x80, 0x250), range(0x1E00, 0x1F00), range(0x2000, 0x2200), range(0x2460, 0x2500),
              range(0xFB00, 0xFB50), range(0xFF00, 0xFFEF)]
    texts = ["x " + "".join(chr(c) for c in block) + " y" for block in blocks]
    assert one(spark, normalize_text, texts) == [python_normalize(t) for t in texts]


def test_normalize_key_and_match_key(spark):
    assert one(spark, normalize_key, ["(são-joão)"]) == ["SAO-JOAO"]
    assert one(spark, match_key, ["  Serviço DE Limpeza "]) == ["servico de limpeza"]
    assert one(spark, normalize_label, [" Etanol  Hidratado ", "ÓLEO DIESEL S10"]) == ["ETANOL HIDRATADO", "OLEO DIESEL S10"]


def test_map_values_null_and_unmatched(spark):
    got = one(spark, lambda c: map_values(c, CLIENTELE, NOT_INFORMED, NOT_INFORMED), ["01", "1", None, "03"])
    assert got == [CLIENTELE["01"], NOT_INFORMED, NOT_INFORMED, CLIENTELE["03"]]


def test_address_and_tax_ids(spark):
    df = spark.createDataFrame([("RUA A", "S/N", "CENTRO", "NITEROI", "24000000", "1", " ", "3")],
                               "s string, n string, d string, c string, z string, a string, b string, e string")
    row = df.select(format_address(*[F.col(x) for x in "sndcz"]).alias("addr"),
                    join_present([F.col("a"), F.col("b"), F.col("e")]).alias("ids")).first()
    assert row["addr"] == "RUA A - CENTRO, NITEROI - RJ, 24000000"
    assert row["ids"] == "1 3"


def test_dataset_name_and_answers(spark):
    assert one(spark, dataset_name, ["tbLeito202105.csv"]) == ["tbLeito"]
    assert one(spark, parse_answer, ["Sim", "NAO", "7", "não", "2,5", " -1 "]) == [1, 0, 7, None, None, -1]


@pytest.mark.parametrize("as_of,expected", [
    (dt.date(2021, 6, 15), ["201812", "201906", "201912", "202006", "202012", "202101", "202102", "202103",
                            "202104", "202105"]),
    (dt.date(2021, 7, 15), ["201812", "201901", "201907", "201912", "202001", "202007", "202012", "202101",
                            "202102", "202103", "202104", "202105", "202106"]),
])
def test_kept_periods(as_of, expected):
    assert kept_periods(as_of) == expected
