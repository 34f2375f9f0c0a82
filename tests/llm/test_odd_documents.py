"""Repeated rows, missing ids, clashing column names and short benchmark items, in texts made up for the test."""

import hashlib

import pytest

from civitas.llm import decontaminate, fingerprints, line_dedup, personal_data, quality

CLASHING = "doc_id long, text string, source string, _repeated string, repeated string, _stats int, stat_length string, row int, kept int, id int, stats int"


def clashing(spark, rows):
    return spark.createDataFrame([(doc_id, text, source, "a", "b", 1, "c", 2, 3, 4, 5) for doc_id, text, source in rows], CLASHING)


def test_column_names_do_not_clash(spark):
    rows = [(n, f"own text {n}\nshared line", f"site{n}") for n in range(6)] + [(7, None, None), (None, "shared line", "x"), (6, "", "y")]
    df = clashing(spark, rows)
    cleaned = line_dedup.remove_shared_lines(df).collect()
    assert sorted(r.text for r in cleaned if r.doc_id in range(1, 6)) == [f"own text {n}" for n in range(1, 6)]
    assert {r.text for r in cleaned if r.doc_id in (None, 0, 6, 7)} == {"shared line", "own text 0\nshared line", "", None}
    scored = quality.score_quality(df, quality.QualityModel(0.0, {frozenset([("length", True, 1.0)]): 2.0}))
    for found in (line_dedup.remove_shared_lines(df), scored):
        assert found.columns[:11] == df.columns
        assert {tuple(r[3:11]) for r in found.collect()} == {("a", "b", 1, "c", 2, 3, 4, 5)}
    assert len({r.score for r in scored.collect()}) == 2


def test_repeated_rows_count_once(spark):
    text = "mail a@example.org or b@example.org"
    df = clashing(spark, [(5, text, "s"), (5, text, "s"), (5, None, "s"), (3, "other", "s")])
    spans = sorted((r.doc_id, r.start, r.end) for r in personal_data.personal_data(df).where("base").collect())
    assert spans == [(5, 5, 18), (5, 22, 35)]
    found = {r.doc_id: r for r in fingerprints.edited_likeness(df).collect()}
    edited = text[: len(text) - len(text) // 2] + "other"[: len(text) // 2]
    assert len(found) == 2 and found[5].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


@pytest.mark.parametrize("text, found", [
    ("he said yes to it", []), ("true or not and nothing more false", []), ("Question\nYes\nend", [1]), ("a\n true or  false", [2])])
def test_short_items_must_be_whole_lines(spark, text, found):
    items = spark.createDataFrame([(1, "yes"), (2, "true or false"), (3, "why does the moon look larger when it is near the horizon")], "item_id long, text string")
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert sorted(r.item_id for r in decontaminate.find_items(docs, items).collect()) == found
