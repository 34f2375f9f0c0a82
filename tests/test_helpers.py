"""Small helpers on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from civitas.functions import dates, text
from civitas.operators import relational

DAY = dt.datetime(2024, 1, 1)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_groups(spark):
    df = spark.createDataFrame([("a", 2), ("a", 1), ("b", 5), ("A", 0)], "k string, v int")
    assert rows(relational.number_in_group(df, ["k"], ["v"])) == [("A", 0, 1), ("a", 1, 1), ("a", 2, 2), ("b", 5, 1)]
    assert rows(relational.with_group_count(df, ["k"])) == [("A", 0, 1), ("a", 1, 2), ("a", 2, 2), ("b", 5, 1)]
    assert rows(relational.nest(df, ["k"], ["v"], "v").select("k", "items.v")) == [("A", [0]), ("a", [1, 2]), ("b", [5])]
    assert rows(relational.distinct_rows(df.union(df))) == rows(df)
    assert rows(relational.distinct_rows(df, ["k"])) == [("A", 0), ("a", 1), ("b", 5)]
    assert rows(relational.distinct_rows(df, ["k"], ignore_case=True)) == [("A", 0), ("b", 5)]


def test_splits_and_unions(spark):
    df = spark.createDataFrame([(1,), (5,), (None,)], "v int")
    large, others = relational.route(df, F.col("v") > 3)
    assert rows(large) == [(5,)] and {r.v for r in others.collect()} == {1, None}
    assert rows(relational.union_distinct(["v"], large, large, df.where("v = 1"))) == [(1,), (5,)]


def test_period_labels_and_joined_fields(spark):
    df = spark.createDataFrame([(dt.date(2021, 8, 5), "a", None), (None, None, "b")], "d date, x string, y string")
    found = df.select(dates.yyyymm(F.col("d")), dates.period_to_date(dates.yyyymm(F.col("d"))), dates.quarter_label(F.col("d")),
                      text.concat_fields([F.col("x"), F.col("y")], "-"))
    assert [tuple(r) for r in found.collect()] == [("202108", dt.date(2021, 8, 1), "T3_2021", "a-"), (None, None, None, "-b")]
