"""Relational, quality and incremental operators on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F
from civitas.operators.quality import check_manifest, column_catalogue, schema_compatibility, schema_drift, split_rejects
from civitas.operators.relational import (first_per_key, lookup, lookup_fallback, pivot_sum, regroup,
                                          extract_dimension, with_sequence)


def test_lookup_never_multiplies_rows(spark):
    facts = spark.createDataFrame([(1,), (2,), (3,), (None,)], "code bigint")
    dim = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c")], "code bigint, label string")
    out = lookup(facts, dim, "code", ["label"]).orderBy(F.col("code").asc_nulls_first()).collect()
    assert [(r.code, r.label) for r in out] == [(None, None), (1, "a"), (2, "c"), (3, None)]


def test_lookup_fallback_takes_first_source_with_a_type(spark):
    current = spark.createDataFrame([("u1", None, 9)], "k string, tipo bigint, sub bigint")
    older = spark.createDataFrame([("u1", 5, 1)], "k string, tipo bigint, sub bigint")
    oldest = spark.createDataFrame([("u1", 7, 2)], "k string, tipo bigint, sub bigint")
    facts = spark.createDataFrame([("u1",), ("u2",)], "k string")
    out = {r.k: (r.tipo, r.sub) for r in lookup_fallback(facts, [current, older, oldest], "k", ["tipo", "sub"], "tipo").collect()}
    assert out == {"u1": (5, 1), "u2": (None, None)}


def test_first_per_key_is_deterministic_on_ties(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 1, "w"), ("a", 0, "z"), ("b", 3, "q")], "k string, t int, v string")
    latest = {r.k: (r.t, r.v) for r in first_per_key(df, ["k"], ["t"], descending=True).collect()}
    assert latest == {"a": (1, "x"), "b": (3, "q")}
    first = {r.k: (r.t, r.v) for r in first_per_key(df, ["k"], ["t"]).collect()}
    assert first == {"a": (0, "z"), "b": (3, "q")}


def test_with_sequence_is_gap_free_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    out = with_sequence(df, ["k"], "seq").collect()
    pairs = sorted((r.seq, r.k) for r in out)
    assert [s for s, _ in pairs] == list(range(5000))
    assert [k for _, k in pairs] == sorted(k for _, k in pairs)


def test_pivot_and_regroup(spark):
    facts = spark.createDataFrame([(1, "furto", "T1", 2), (1, "roubo", "T2", 3), (2, "outro", "T1", 5)],
                                  "cisp bigint, typefield string, q string, n bigint")
    groups = spark.createDataFrame([("furto", "patrimonio"), ("roubo", "patrimonio"), ("roubo", "violentos"),
                                    ("nunca", "patrimonio")], "delito_simples string, delito_agregado string")
    grouped = regroup(facts, groups, "typefield", "delito_simples", "delito_agregado")
    wide = pivot_sum(grouped, ["delito_agregado", "cisp"], "q", "n", ["T1", "T2", "T3"]).collect()
    got = {(r.delito_agregado, r.cisp): (r.T1, r.T2, r.T3) for r in wide}
    assert got == {("patrimonio", 1): (2, 3, 0), ("violentos", 1): (0, 3, 0)}


def test_extract_dimension_keeps_smallest_label(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c")], "id bigint, label string")
    assert sorted(tuple(r) for r in extract_dimension(df, "id", "label").collect()) == [(1, "a"), (2, "c")]


def test_split_rejects_partitions_the_input(spark):
    df = spark.range(10)
    ok, bad = split_rejects(df, [("odd", F.col("id") % 2 == 1), ("big", F.col("id") > 7)])
    assert ok.count() + bad.count() == 10
    assert {r.id: r.reasons for r in bad.collect()}[9] == ["odd", "big"]


def test_check_manifest_reports_missing(spark):
    files = spark.createDataFrame([("202101", "tbLeito202101.csv"), ("202101", "extra.csv"), ("202102", "tbLeito202102.csv"),
                                   ("202102", "tbEquipamento202102.csv")], "period string, file_name string")
    kept, status = check_manifest(files, ["tbLeito", "tbEquipamento"])
    assert kept.count() == 3
    assert {r.period: (r.missing, r.complete) for r in status.collect()} == {
        "202101": (["tbEquipamento"], False), "202102": ([], True)}


def test_schema_checks(spark):
    a = spark.createDataFrame([], "x string, y decimal(10,2), z int")
    b = spark.createDataFrame([], "x string, y decimal(12,2), w int")
    drift = {r.column_name: r.change for r in schema_drift(column_catalogue(spark, "t", a.schema),
                                                             column_catalogue(spark, "t", b.schema)).collect()}
    assert drift == {"y": "changed", "z": "removed", "w": "added"}
    compat = {r.column_name: r.reason for r in schema_compatibility(column_catalogue(spark, "t", a.schema),
                                                                      column_catalogue(spark, "t", b.schema)).collect()}
    assert compat == {"y": "precision_differs", "z": "missing_in_target"}


def test_broadcast_check_bounds_rows_and_bytes(spark):
    from civitas.operators.relational import bounded_rows

    # made-up wide labels: 100 rows of 10 kB text, one null, plus an array column
    df = spark.createDataFrame([(i, "x" * 10_000 if i else None, [i, i]) for i in range(100)],
                               "k int, label string, parts array<int>")
    assert bounded_rows(df, 100)
    assert not bounded_rows(df, 99)
    assert bounded_rows(df, 100, max_bytes=2_000_000)
    assert not bounded_rows(df, 100, max_bytes=500_000)
    assert bounded_rows(df.limit(0), 10, max_bytes=1)
