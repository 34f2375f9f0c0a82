"""The corpus operators against brute-force versions on small made-up texts."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from civitas.llm import (bpe, decontaminate, fingerprints, jaccard_join, line_dedup, packing, personal_data, quality,
                         secrets, substring_dedup, token_counts)
from civitas.llm.components import components
from civitas.llm.corpus import tokenizer_json

SCHEMA = "doc_id long, text string, source string, score string, n int"


@pytest.fixture(scope="module")
def rows():
    """Random words with copies, edited copies, shared passages, runs, a null, an empty and a long text."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7)))
    out, passage = [], " ".join(word() for _ in range(70))
    for n in range(0, 120, 3):
        text = [word() for _ in range(rng.randint(1, 150))]
        out.append((n, " ".join(text)))
        edited = text[:]
        edited[rng.randrange(len(text))] = "changed"
        out.append((n + 1, " \t".join(edited) if n % 2 else " ".join(text)))
        out.append((n + 2, f"{word()} {passage}\n{word()} {word()}" if n % 4 == 0 else " ".join(text[: len(text) * 4 // 5])))
    more = [None, "", "   ", "One", "x " * 300, "y " * 200 + passage, "z " * 90 + passage, passage * 40, "É ñ 日本 " * 30]
    return [(*row, "site", "clash", 1) for row in out] + [(200 + n, text, None, None, None) for n, text in enumerate(more)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_jaccard_join_equals_all_pairs(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
        sets[doc_id] = {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[d]] == group[d] for d in group):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert found == {d: (len(sets[d]), group[d]) for d in sets}


def test_repeated_rows_of_a_document_are_kept_once(spark):
    data = [(2, "a text of its own here"), (2, "a text of its own here"), (3, "a text of its own here"),
            (4, "something else is written there"), (4, None), (5, "one more"), (None, "no id"), (None, "no id")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(data, "doc_id long, text string"), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "no id")] * 2 + [(n, t) for n, t in (data[0], data[3], data[5])]


def test_components_of_a_path_and_a_star(spark):
    edges = [(n, n + 1) for n in range(20)] + [(100, n) for n in range(101, 140)] + [(5, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: 0 for n in range(21)} | {n: 100 for n in range(100, 140)}


def test_substring_dedup_equals_all_windows(docs, rows):
    found = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    first = {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for n in range(len(words) - 49):
            if first.setdefault(tuple(words[n : n + 50]), doc_id) < doc_id:
                gone.update(range(n, n + 50))
        kept = " ".join(w for n, w in enumerate(words) if n not in gone)
        assert (found[doc_id].n_words, found[doc_id].n_removed, found[doc_id].kept_text) == (len(words), len(gone), kept)


def test_token_counts_of_every_prefix():
    counter = bpe.PrefixCounter(tokenizer_json())
    count = lambda text: len(counter.tokenizer.encode(text, add_special_tokens=False).ids)
    rng = random.Random(1)
    texts = ["", "they're  we'll\n\n  'd", "a<|endoftext|> b<|endoftext|>", "né  日本\t 😀", " " * 40 + "x"]
    texts += ["".join(rng.choice(" \n\t'aresvlltd.!1é") for _ in range(40)) for _ in range(40)]
    for text in texts:
        changes = np.frombuffer(counter.prefixes(text), "i1")
        assert np.cumsum(changes).tolist() == [count(text[: n + 1]) for n in range(len(text))]
        assert len(counter.encode(text)) == 4 * count(text)


def test_token_counts_of_odd_neighbours():
    rng, counter = random.Random(5), bpe.PrefixCounter(tokenizer_json())
    parts = ["a", "the", " ", "  ", "\n", "\t", "é", "日本", "'s", "'", "12", " 3", ".", "\u3000", "ing", " th", "😀", "\x1f", "\x85", "<|endoftext|>"]
    for _ in range(400):
        text = "".join(rng.choices(parts, k=rng.randint(0, 20)))
        counts = np.frombuffer(counter.prefixes(text), "i1").cumsum().tolist()
        assert counts == [len(counter.tokenizer.encode(text[: n + 1], add_special_tokens=False).ids) for n in range(len(text))]


def test_prefix_questions(docs):
    table = token_counts.prefix_counts(docs, tokenizer_json()).where("n_tokens > 10")
    row = table.select("n_tokens", "n_chars", token_counts.tokens_before("changes", "n_chars").alias("all"),
                       token_counts.chars_within("changes", "n_tokens").alias("whole")).first()
    assert row["all"] == row.n_tokens and row.whole == row.n_chars


@pytest.mark.parametrize("text", ["a" + " " * 1_200_000 + "b", "x " + " \n\t" * 400_000])
def test_very_long_white_space(text):
    counter = bpe.PrefixCounter(tokenizer_json())
    ids = counter.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(counter.encode(text), "<u4").tolist() == ids
    assert counter.tokenizer.decode(ids, skip_special_tokens=False) == text
    changes = np.frombuffer(counter.prefixes(text), "i1").astype(int)
    assert len(changes) == len(text) and changes.sum() == len(ids)
    assert changes[:1000].sum() == len(counter.tokenizer.encode(text[:1000], add_special_tokens=False).ids)


def test_packing_is_a_round_trip(docs, rows):
    pieces = sorted(packing.pack(docs, tokenizer_json(), window=64).collect(), key=lambda r: (r.doc_id, r.start))
    encoder = bpe.Encoder(tokenizer_json())
    for doc_id, text, *_ in rows:
        own = [p for p in pieces if p.doc_id == doc_id]
        assert b"".join(p.token_ids for p in own) == encoder.encode(text or "") + bytes(4)
    filled = {}
    for p in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 64 and sum(64 - n for n in filled.values()) < 0.12 * sum(filled.values())


def test_cheapest_cuts_equal_exhaustive_search():
    rng = random.Random(5)
    for _ in range(50):
        points = sorted(rng.sample(range(1, 30), 9))
        points = [p for n, p in enumerate(points) if p - (points[n - 1] if n else 0) <= 10]
        costs = [rng.choice([0.0, 2.0, 6.0]) for _ in points]
        if any(b - a > 10 for a, b in zip([0, *points], points)):
            continue
        price = lambda cuts: sum(10 - (b - a) for a, b in zip([0, *cuts], cuts)) + sum(costs[points.index(c)] for c in cuts)
        sets = [[p for n, p in enumerate(points[:-1]) if mask >> n & 1] + points[-1:] for mask in range(1 << (len(points) - 1))]
        best = min(price(c) for c in sets if all(b - a <= 10 for a, b in zip([0, *c], c)))
        assert price(packing.cheapest_cuts(points, costs, 10)) == best


def test_edited_fingerprints(docs, rows, monkeypatch):
    monkeypatch.setattr(fingerprints, "STRETCH", 20)
    found = {r.doc_id: r for r in fingerprints.edited_likeness(docs).collect()}
    ordered = [(d, t or "") for d, t, *_ in sorted(rows, key=lambda r: -r[0])]
    for n, (doc_id, text) in enumerate(ordered):
        half = len(text) // 2
        edited = text[: len(text) - half] + ordered[(n + 1) % len(ordered)][1][:half]
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (edited != text) or found[doc_id].near_edited == 1.0


def test_fingerprints_within_radius(spark):
    rng = random.Random(2)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    values = [rng.getrandbits(128) for _ in range(30)]
    values += [v ^ sum(1 << b for b in rng.sample(range(128), k)) for v in values for k in (1, 3, 4)]
    table = spark.createDataFrame([(signed(v & (1 << 64) - 1), signed(v >> 64)) for v in values], "f0 long, f1 long")
    expected = sum((a ^ b).bit_count() <= 3 for a in values for b in values)
    assert fingerprints.within_radius(table, table, 3).count() == expected


def test_shared_lines_stay_in_the_first_document(spark):
    data = [(n, f"own {n}\nAll rights reserved.\nfew {n // 3}", f"site{n}", 5) for n in range(12)] + [(50, None, None, None), (51, "", "x", 0)]
    found = {r.doc_id: r for r in line_dedup.remove_shared_lines(spark.createDataFrame(data, "doc_id long, text string, source string, n_chars long")).collect()}
    assert found[0].text == data[0][1] and found[5].text == "own 5\nfew 1" and found[5].n_chars == len(found[5].text)
    assert found[50].text is None and found[51].text == "" and found[5].removed_lines == 1


def test_benchmark_items_are_found_in_long_texts(spark):
    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choice("abcdef") for _ in range(rng.randint(2, 5))) for _ in range(n))
    items = [(n, text(rng.randint(8, 60))) for n in range(70)]
    data = [(n, f"{text(rng.randint(0, 900))} {items[n][1]} {text(50)}") for n in range(40)] + [(n, text(400)) for n in range(40, 80)]
    data += [(90, None), (91, ""), (92, items[3][1][: len(items[3][1]) // 2])]
    found = decontaminate.find_items(spark.createDataFrame(data, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(n, n) for n in range(40)}


def test_short_benchmark_items_are_found_with_any_word_changed():
    words = [f"w{n}" for n in range(15)]
    index = decontaminate.Index([(1, " ".join(words))] + [(n, f"other{n} item{n} text{n}") for n in range(2, 40)])
    for n in range(15):
        edited = " ".join(["before"] * 30 + words[:n] + ["changed"] + words[n + 1 :] + ["after"] * 30)
        assert [hit[0] for hit in index.search(edited)] == [1]
    assert not list(index.search(" ".join(f"{w} between them" for w in words)))


def test_benchmark_scores_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    rng = random.Random(8)
    items = [(n, " ".join(f"w{int(rng.paretovariate(0.5)) % 500}" for _ in range(rng.randint(8, 90)))) for n in range(60)]
    docs = spark.createDataFrame([(n, f"before {t.rsplit(' ', 3)[0]} after " * 3) for n, t in items], "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    hits = lambda: {(r.doc_id, r.item_id, r.first_word, round(r.score, 9)) for r in decontaminate.find_items(docs, table).collect()}
    whole = hits()
    monkeypatch.setattr(decontaminate, "INDEX_ITEMS", 20)
    assert len(whole) >= 50 and hits() == whole


def test_personal_data_equals_plain_patterns(spark):
    # made-up addresses and numbers
    data = [(1, "a.b@c.de_f@g.hi x@y 1.2.3.4.5.6.7.8 300.1.1.1 007.1.1.255"), (2, "4539 1488 0343 6467, 4539148803436468 +1 (456) 555-2186 x +12"),
            (3, None), (4, ""), (5, "é 😀 mail: a@b.co, call (456) 555-2186 today"), (6, "1" * 5000 + "@" + "a." * 3000)]
    found = personal_data.personal_data(spark.createDataFrame(data, "doc_id long, text string")).where("base").collect()
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]", "card": r"[0-9]([\x20-]?[0-9])+"}
    expected = set()
    for doc_id, text in data:
        for kind, pattern in plain.items():
            for m in re.finditer(pattern, text or ""):
                digits = re.sub("[^0-9]", "", m[0])
                luhn = sum(int(c) if n % 2 == 0 else sum(divmod(2 * int(c), 10)) for n, c in enumerate(digits[::-1])) % 10 == 0
                if {"email": True, "ip": kind == "ip" and max(map(int, m[0].split("."))) < 256, "phone": 10 <= len(digits) <= 15,
                    "card": 14 <= len(digits) <= 19 and luhn}[kind]:
                    expected.add((doc_id, kind, m.start(), m.end()))
    assert {(r.doc_id, r.kind, r.start, r.end) for r in found} == expected


def test_reliabilities_follow_agreement():
    votes = [((1, 1, 1), 40), ((0, 0, 0), 50), ((1, 1, 0), 5), ((0, 0, 1), 5)]
    sure, harmless, likely, unlikely = personal_data.reliabilities(votes)
    assert sure > 0.95 and harmless < 0.05 and likely > 0.5 > unlikely


def test_secret_scan_learns_from_findings(spark):
    # made-up keys
    rng = random.Random(6)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(32))
    data = [(n, f"the harmlessandratherlongword and password={key()} here" if n % 2 else "an extraordinarilylongword follows") for n in range(60)] + [(99, None)]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    found = secrets.candidates(docs)
    labels = found.where("doc_id < 30").selectExpr("doc_id", "start", "found rlike '[0-9]' AS is_secret")
    assert sorted(r.doc_id for r in secrets.scan(docs, labels).collect()) == list(range(1, 60, 2))


def test_quality_rules_on_held_out_texts(spark):
    rng = random.Random(7)
    good = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(60)) + "."
    data = [(n, good() if n % 3 else "BUY!! NOW!! " * rng.randint(5, 40), int(n % 3 > 0)) for n in range(150)]
    docs = spark.createDataFrame([r[:2] for r in data] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in data] + [(None, 1), (3, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit(docs, labels.where(~quality.held_out()))).collect()}
    held = [r for r in data if zlib.crc32(str(r[0]).encode()) % 3 == 1]
    assert all((scores[r[0]] >= 0.5) == bool(r[2]) for r in held) and all(0 <= s <= 1 for s in scores.values())


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string, n_chars long")
    assert jaccard_join.near_duplicates(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
    assert line_dedup.remove_shared_lines(none).count() == 0
    assert packing.pack(none, tokenizer_json()).count() == 0
    assert fingerprints.edited_likeness(none).count() == 0
    assert personal_data.personal_data(none).count() == 0
    assert decontaminate.find_items(none, spark.createDataFrame([(1, "a b")], "item_id long, text string")).count() == 0
    model = quality.fit(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.score_quality(none, model).count() == 0
