"""Removal of long word sequences that occur in an earlier document, by recompression.

A few rounds replace runs of one symbol and pairs of neighbouring symbols by new symbols, starting
from words. A new symbol's name is a hash of what it stands for, so names agree over the whole
corpus without a shared dictionary. Whether two neighbours merge depends on them alone. Equal
sequences of words therefore get the same symbols inside, up to ``REACH`` words from their ends.

Every window of ``WINDOW`` words has an anchor: the start of the symbol with the smallest name well
inside the window. Equal windows have equal anchors, so only windows around anchors that several
documents share can repeat. All windows with one anchor form a block. A block that an earlier
document has too is repeated as a whole, which settles copies with one row per block. Only where one
anchor has different blocks, each of these is compared window by window, once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.corpus import documents, join_counted, stored, texts
from civitas.llm.words import word_hashes

WINDOW = 50
ROUNDS = 2
#: Words around a place that decide, after ROUNDS rounds, whether a symbol starts there, and the
#: longest symbol that is not a run.
REACH, LONGEST = 6, 4
#: Places in a window, from REACH on, that can be its anchor.
PLACES = WINDOW - 2 * REACH - LONGEST
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def symbol_starts(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and name of each symbol after all rounds. Runs are never merged any further."""
    start, name, fixed = np.arange(len(words)), words, np.zeros(len(words), bool)
    for level in range(ROUNDS):
        same = (name[1:] == name[:-1]) & ~fixed[1:] & ~fixed[:-1]
        head, tail = np.append(True, ~same), np.append(same, False)  # starts a symbol; has a copy after it
        start, fixed, name = start[head], (fixed | tail)[head], np.where(tail, mix(name + BASE), name)[head]
        left = (mix(name + np.uint64(level + 1)) >> np.uint64(63)).astype(bool)
        joins = left[:-1] & ~left[1:] & ~fixed[:-1] & ~fixed[1:]
        name = np.where(np.append(joins, False), mix(name * BASE + np.append(name[1:], name[:1])), name)
        head = np.append(True, ~joins)
        start, name, fixed = start[head], name[head], fixed[head]
    return start, name


class Hashes:
    """Hashes of any stretch of a document's words, from sums over its beginnings."""

    def __init__(self, words: np.ndarray):
        self.sums = np.zeros(len(words) + 1, np.uint64)
        power = np.cumprod(np.full(len(words), BASE, np.uint64), dtype=np.uint64)
        inverse = np.uint64(pow(int(BASE), -1, 2**64))
        self.shift = np.append(np.uint64(1), np.cumprod(np.full(len(words), inverse, np.uint64), dtype=np.uint64))
        np.cumsum(words * power, out=self.sums[1:])

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + size] - self.sums[start]) * self.shift[start] + np.asarray(size, np.uint64)).view(np.int64)


def blocks(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each anchor: its first window, the number of its windows, the name of its surroundings
    and that of the whole block."""
    start, name = symbol_starts(words)
    rank = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    rank[start] = name >> np.uint64(1)
    inside = np.lib.stride_tricks.sliding_window_view(rank[REACH : len(words) - WINDOW + REACH + PLACES], PLACES)
    anchor = np.arange(len(inside)) + inside.argmin(axis=1)  # less REACH
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    count = np.diff(first, append=len(anchor))
    hashes = Hashes(words)
    around = hashes.of(anchor[first], WINDOW - PLACES)
    whole = hashes.of(first, WINDOW - 1 + count) ^ (anchor[first] - first)
    return first, count, around, whole


def anchors(docs: DataFrame) -> DataFrame:
    """One row per document and anchor: doc_id, first, windows, anchor, block."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                words = text.encode("utf-8", "surrogatepass").split()
                if len(words) >= WINDOW:
                    first, *rest = blocks(word_hashes(words))
                    found.append((np.full(len(first), doc_id), first, *rest))
            if found:
                yield pd.DataFrame(dict(zip(("doc_id", "first", "windows", "anchor", "block"), map(np.concatenate, zip(*found)))))

    return docs.mapInPandas(find, "doc_id long, first int, windows int, anchor long, block long")


def windows_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, first, window) with the hash of each single window of the ``wanted`` blocks."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text, spans in batch.itertuples(index=False, name=None):
                hashes = Hashes(word_hashes(text.encode("utf-8", "surrogatepass").split()))
                first, count = np.asarray(spans) // WINDOW, np.asarray(spans) % WINDOW
                at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                yield pd.DataFrame({"doc_id": doc_id, "first": at, "window": hashes.of(at, WINDOW)})

    spans = wanted.groupBy("doc_id").agg(F.collect_list(F.col("first").cast("long") * WINDOW + F.col("windows")).alias("spans"))
    return docs.join(spans, "doc_id").select("doc_id", "text", "spans").mapInPandas(find, "doc_id long, first int, window long")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, first, words): stretches made of windows that also start in an earlier document."""
    every = stored(anchors(docs), "anchors")
    shared = stored(every.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("uses"),
                                                (F.min("block") < F.max("block")).alias("mixed"))
                    .where("low < high").select("anchor", "mixed", "uses"), "shared-anchors")
    candidates = stored(join_counted(every, shared, "anchor"), "candidates")
    origins = stored(candidates.groupBy("block").agg(F.min("doc_id").alias("origin"), F.count("*").alias("uses")), "blocks")
    placed = join_counted(candidates, origins, "block")
    whole = placed.where("doc_id > origin").select("doc_id", "first", (F.col("windows") + WINDOW - 1).alias("words"))
    single = stored(windows_of(docs, placed.where("doc_id = origin AND mixed")), "windows")
    earliest = stored(single.groupBy("window").agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("last"), F.count("*").alias("uses"))
                      .where("origin < last").select("window", "origin", "uses"), "shared-windows")
    found = join_counted(single, earliest, "window").where("doc_id > origin").select("doc_id", "first", F.lit(WINDOW).alias("words"))
    return whole.union(found)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every document.

    Removed is each word inside a window of 50 words that also starts in a document with a smaller
    ``doc_id``. Words are divided by ASCII white space and compared as they are; the kept ones are
    joined by single spaces. Texts of fewer than 50 words, empty and null ones lose nothing. Rows
    with the same ``doc_id`` count as one document: they are judged by the repeats of all of them."""
    docs = texts(docs)
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.col("first").cast("long") * 2 * WINDOW + F.col("words")).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, found in batch.itertuples(index=False, name=None):
                words = text.encode("utf-8", "surrogatepass").split()
                kept = words
                if found is not None:
                    first, size = np.asarray(found) // (2 * WINDOW), np.asarray(found) % (2 * WINDOW)
                    change = np.bincount(np.minimum(first, len(words)), minlength=len(words) + 1)
                    change = change - np.bincount(np.minimum(first + size, len(words)), minlength=len(words) + 1)
                    kept = [w for w, n in zip(words, np.cumsum(change).tolist()) if not n]
                out.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept_text"])

    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInPandas(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")


def substring_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    """Every document's words, removed words and a digest of what is kept."""
    return remove_repeats(documents(spark, base)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
