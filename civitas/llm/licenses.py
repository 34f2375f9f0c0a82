"""Licence notices in texts, by diagonal voting.

Every text is cut into rolling sequences of words, and Spark joins their hashes with the places where
they stand in known notices. A text that quotes a notice matches it at a constant offset, so matches
vote for their offset (a diagonal of text places against notice places). Added or missing words move the rest
of a quotation to a neighbouring diagonal, so neighbours are merged. Each merged stretch is then compared with
the notice, word by word. Short phrases that name a licence are notices that must match exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.llm.corpus import documents, stored, texts
from civitas.llm.license_texts import NOTICES, PHRASES
from civitas.llm.words import word_hashes

#: Words in a hashed sequence; shorter phrases are hashed whole.
GRAM = 4
#: Votes a diagonal needs before it counts, for notices longer than a phrase.
VOTES = 3
#: A quotation may gain or lose this share of the notice's words between two neighbouring diagonals.
SLACK = 0.1
#: Share of a notice's words that must stand in the text, in order.
LEAST_SHARE = 0.8

# A-Z in lower case, every other ASCII character that is no letter or digit a space
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """Words of a text: letters A-Z (in lower case), digits and all characters beyond ASCII."""
    return text.encode("utf-8", "replace").translate(_FOLD).split()


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rolling hash of each ``size`` consecutive words."""
    out = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for n in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[n:n + len(out)]
    return out.astype(np.int64)


def shared_in_order(words: list[bytes], notice: list[bytes]) -> int:
    """Length of the longest common subsequence, a bit of a whole number for each word of ``notice``."""
    places: dict[bytes, int] = {}
    for n, word in enumerate(notice):
        places[word] = places.get(word, 0) | 1 << n
    every = (1 << len(notice)) - 1
    free = every
    for word in words:
        match = free & places.get(word, 0)
        free = (free + match | free - match) & every
    return len(notice) - free.bit_count()


def scan(docs: DataFrame, phrases: dict[str, list[str]] = PHRASES, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """Licences of every document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts the places of phrases, from word ``first_word`` to ``last_word`` (null without
    any); ``base_labels`` are the phrases' labels, ``labels`` those of all phrases and notices found;
    both are sorted arrays. ``score`` is the largest share of a phrase or notice that was found: 1
    where one stands word for word, 0 where nothing hints at a licence. A null text counts as empty.
    Rows without ``doc_id`` are left out. Of equal rows one is returned; rows with one id but unlike
    texts each have their own result."""
    spark = docs.sparkSession
    known = [(label, words_of(text), exact) for source, exact in ((phrases, True), (notices, False)) for label, all_texts in source.items() for text in all_texts]
    # the notices are part of the library or the caller's parameter: a few thousand places
    places = [(n, min(GRAM, len(words)), place, int(gram)) for n, (_, words, _) in enumerate(known)
              for place, gram in enumerate(grams(word_hashes(words), min(GRAM, len(words))))]
    wanted = {size: np.unique([gram for _, s, _, gram in places if s == size]) for size in {s for _, s, _, _ in places}}
    index = spark.createDataFrame(places, "notice int, size int, place int, gram long")
    sizes = spark.createDataFrame([(n, len(words), 0 if exact else int(len(words) * SLACK), 1 if exact else VOTES)
                                   for n, (_, words, exact) in enumerate(known)], "notice int, length int, slack int, votes int")

    def known_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                hashes, found = word_hashes(words_of(text)), []
                for size, some in wanted.items():
                    rolling = grams(hashes, size)
                    at = np.flatnonzero(some[np.searchsorted(some, rolling).clip(max=len(some) - 1)] == rolling)
                    found += [{"start": int(start), "size": size, "gram": int(rolling[start])} for start in at]
                rows.append((len(hashes), found))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "key": batch["key"], "n_words": [n for n, _ in rows], "found": [f for _, f in rows]})

    keyed = texts(docs).withColumn("key", F.xxhash64("text"))
    read = stored(keyed.mapInPandas(known_grams, "doc_id long, key long, n_words long, found array<struct<start int, size int, gram long>>")
                  .dropDuplicates(["doc_id", "key"]), "license-grams")
    votes = (read.select("doc_id", "key", F.inline("found")).join(F.broadcast(index), ["size", "gram"])
             .groupBy("doc_id", "key", "notice", (F.col("start") - F.col("place")).alias("diagonal")).agg(F.count("place").alias("n"))
             .join(F.broadcast(sizes), "notice").where("n >= least(votes, length)"))
    by_diagonal = Window.partitionBy("doc_id", "key", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > F.col("slack"), F.lit(True))
    stretches = (votes.withColumn("new", apart.cast("int")).withColumn("stretch", F.sum("new").over(by_diagonal))
                 .groupBy("doc_id", "key", "notice", "stretch")
                 .agg(F.greatest(F.min("diagonal"), F.lit(0)).alias("start"), F.max(F.col("diagonal") + F.col("length")).alias("end"))
                 .groupBy("doc_id", "key").agg(F.collect_list(F.struct("notice", "start", "end")).alias("stretches")))

    def verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["stretches"]):
                words, starts, base, labels, score = words_of(text), [], set(), set(), 0.0
                for span in spans:
                    label, notice, exact = known[span["notice"]]
                    share = shared_in_order(words[span["start"]:span["end"]], notice) / len(notice)
                    if exact and share == 1:
                        starts.append(span["start"])
                        base.add(label)
                    if share >= (1 if exact else LEAST_SHARE):
                        labels.add(label)
                    score = max(score, share)
                rows.append((len(starts), min(starts, default=None), max(starts, default=None), sorted(base), sorted(labels), score))
            out = pd.DataFrame(rows, columns=["n_base", "first_word", "last_word", "base_labels", "labels", "score"])
            yield out.astype({"first_word": "Int64", "last_word": "Int64"}).assign(doc_id=batch["doc_id"], key=batch["key"])

    # once written, the few stretches have a known size, and texts need not be moved to meet them
    quoting = keyed.join(stored(stretches, "license-stretches"), ["doc_id", "key"]).dropDuplicates(["doc_id", "key"])
    results = quoting.mapInPandas(verified, "doc_id long, key long, n_base long, first_word long, last_word long, "
                                            "base_labels array<string>, labels array<string>, score double")
    none = F.array().cast("array<string>")
    return read.join(results, ["doc_id", "key"], "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", none).alias("base_labels"), F.coalesce("labels", none).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def licenses_job(spark: SparkSession, base: str) -> DataFrame:
    """Licences of every document, labels joined by commas."""
    found = scan(documents(spark, base))
    return found.withColumns({name: F.array_join(name, ",") for name in ("base_labels", "labels")})
