"""Licence notices in small texts made up for the test."""

import random
import re

from civitas.llm import licenses
from civitas.llm.license_texts import NOTICES, PHRASES

SCHEMA = "doc_id long, text string, start string, found int"


def results(spark, rows):
    df = spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA)
    return [r.asDict() for r in licenses.scan(df).collect()]


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(1)
    parts = ["mit", "MIT", "license", "License,", "apache", "cc", "by", "CC-BY", "gnu general", "public license", "É", "x_y", "licenſe", "mit\nlicense", "\x00"]
    rows = [(n, " ".join(rng.choice(parts) for _ in range(rng.randint(0, 60)))) for n in range(150)]
    rows += [(1000, None), (1001, ""), (1002, "mit license " * 5000), (1003, " . "), (1004, "cc by")]
    found = {r["doc_id"]: r for r in results(spark, rows + [(None, "mit license"), rows[5]])}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        all_words, places, labels = words(text), [], set()
        for label, (phrase,) in PHRASES.items():
            size = len(phrase.split())
            at = [n for n in range(len(all_words)) if all_words[n:n + size] == phrase.split()]
            places, labels = places + at, labels | ({label} if at else set())
        row = found[doc_id]
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (len(all_words), len(places), sorted(labels)), text
        assert (row["first_word"], row["last_word"]) == (min(places, default=None), max(places, default=None))
        assert row["labels"] == row["base_labels"] and (row["score"] == 1) == bool(places)


def test_notices_are_found_with_changed_added_and_missing_words(spark):
    rng, rows, expected = random.Random(2), [], {}
    for label, (notice,) in NOTICES.items():
        for change in ("none", "replace", "insert", "drop", "half"):
            quoted = notice.split()
            for _ in range(len(quoted) // 20 if change != "none" else 0):
                at = rng.randrange(len(quoted))
                quoted[at:at + (change != "insert")] = [] if change == "drop" else ["changed"]
            quoted = quoted[: len(quoted) // 2] if change == "half" else quoted
            filler = " ".join(rng.choice("abcdefgh") for _ in range(100))
            expected[len(rows)] = label if change != "half" else None
            rows.append((len(rows), f"{filler} {' '.join(quoted).upper()} {filler}"))
    for row in results(spark, rows):
        label = expected[row["doc_id"]]
        assert label in row["labels"] if label else not set(row["labels"]) - set(row["base_labels"]), rows[row["doc_id"]]
        assert 0 < row["score"] <= 1


def test_rows_with_one_id_and_empty_tables(spark):
    rows = results(spark, [(1, "MIT License"), (1, "MIT License"), (1, "other text here")])
    assert sorted((r["n_words"], r["n_base"]) for r in rows) == [(2, 1), (3, 0)]
    assert licenses.scan(spark.createDataFrame([], SCHEMA)).count() == 0
