"""Finding benchmark items inside training documents.

The test items form a BM25 inverted index. Every passage of every document is a query. An item's
score is taken as a share of the score that the whole item would get, so one threshold fits all.
Upper bounds skip most of the work, without changing results: a passage whose words could not reach
the threshold with any item is dropped at once, and for the others only blocks of items whose best
possible score reaches it are scored (block-max WAND). Items found are then verified: the passage
must hold enough of the word triples of both the item's question and its answer. Very short items must
make up a line of the document."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.corpus import documents, stored, texts

K1, B = 1.2, 0.75
#: Share of an item's own score from which it is retrieved, and of its triples or words to be found.
LEAST_SCORE, LEAST_OVERLAP = 0.6, 0.6
#: Items of fewer words say too little within a text: they count where they make up a whole line.
SHORT = 8
#: Items in a block, and in one index; more items take several indexes, used one after another.
BLOCK, INDEX_ITEMS = 32, 50_000
#: Scores held at a time, for as many passages as that makes.
SCORES = 1_000_000
HITS = "doc_id long, item_id long, first_word long, score double, question_overlap double, answer_overlap double"


def words_of(text: str) -> list[str]:
    return text.lower().split()


def triples(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[n : n + 3]) for n in range(max(1, len(words) - 2))} if words else set()


def in_order(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of ``part`` left in the stretch of ``passage`` most like it; each word changed, missing or
    added there costs one."""
    place = np.arange(len(passage) + 1)
    edits = np.zeros(len(place), int)
    for term in part:
        now = edits + 1
        now[1:] = np.minimum(now[1:], edits[:-1] + (passage != term))
        edits = np.minimum.accumulate(now - place) + place
    return 1 - int(edits.min()) / len(part)


def entries(terms: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For all entries of ``terms`` in an array that ``start`` divides by term: which of the terms, and
    the place."""
    length = start[terms + 1] - start[terms]
    row = np.repeat(np.arange(len(terms)), length)
    return row, np.arange(len(row)) + (start[terms] - np.cumsum(length) + length)[row]


class Corpus(NamedTuple):
    """All items: their number, mean and greatest length in words, and in how many each word occurs."""

    items: int
    mean: float
    longest: int
    frequency: dict[str, int]


class Index:
    """BM25 postings of items with upper bounds by term and by block of items.

    ``corpus`` describes all items where these are only a part of them, so that an item's score does
    not depend on the part it is in."""

    def __init__(self, items: list[tuple[int, str]], corpus: Corpus | None = None):
        self.ids = [i for i, _ in items]
        self.words = [words_of(text) for _, text in items]
        self.term: dict[str, int] = {}
        counts = [Counter(self.term.setdefault(w, len(self.term)) for w in words) for words in self.words]
        terms = np.array([t for c in counts for t in c], int)
        item = np.repeat(np.arange(len(items)), [len(c) for c in counts])
        times = np.array([n for c in counts for n in c.values()], float)
        own = np.bincount(terms, minlength=len(self.term))
        length = np.array([len(w) for w in self.words], float)
        corpus = corpus or Corpus(len(items), length.mean(), int(length.max()), dict(zip(self.term, own.tolist())))
        frequency = np.array([corpus.frequency[w] for w in self.term], float)
        weight = np.log1p((corpus.items - frequency + 0.5) / (frequency + 0.5))[terms] * times * (K1 + 1)
        weight /= times + K1 * (1 - B + B * length[item] / max(1.0, corpus.mean))
        weight /= np.bincount(item, weight, len(items))[item]
        order = np.lexsort((item, terms))
        self.item, self.weight = item[order], weight[order]
        self.start = np.append(0, np.cumsum(own))
        # the most that a term adds to any item of a block, and to any item at all
        pair = terms[order] * (len(items) // BLOCK + 1) + self.item // BLOCK
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        self.block, self.block_most = self.item[first] // BLOCK, np.maximum.reduceat(self.weight, first)
        self.block_start = np.searchsorted(first, self.start)
        self.most = np.maximum.reduceat(self.weight, self.start[:-1])
        self.passage = 2 * max(64, corpus.longest)

    def retrieve(self, passage: np.ndarray, terms: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All (passage, item, score) that reach the threshold, for ``n`` passages.

        ``passage`` and ``terms`` list which passage has which terms, each once."""
        blocks = len(self.ids) // BLOCK + 1
        row, at = entries(terms, self.block_start)
        bound = np.bincount(passage[row] * blocks + self.block[at], self.block_most[at], n * blocks)
        open_blocks = bound >= LEAST_SCORE - 1e-9
        some = open_blocks.reshape(n, blocks).any(axis=1)[passage]
        passage, terms = passage[some], terms[some]
        row, at = entries(terms, self.start)
        wanted = open_blocks[passage[row] * blocks + self.item[at] // BLOCK]
        row, at = row[wanted], at[wanted]
        score = np.bincount(passage[row] * len(self.ids) + self.item[at], self.weight[at])
        found = np.flatnonzero(score >= LEAST_SCORE - 1e-9)
        return *np.divmod(found, len(self.ids)), score[found]

    def search(self, text: str) -> Iterator[tuple[int, int, float, float, float]]:
        """Verified items of a text: id, first word of the passage, score, both overlaps."""
        words = words_of(text)
        terms = np.fromiter(map(self.term.get, words, repeat(-1)), np.int64, len(words))
        step, size = self.passage // 2, len(self.term)
        passages = len(range(0, max(1, len(words) - step), step))
        # a term counts once in each half of a passage
        half, term = np.divmod(np.unique((np.arange(len(words)) // step * size + terms)[terms >= 0]), size)
        bound = np.bincount(half, self.most[term], passages + 1)
        could = np.flatnonzero(bound[:passages] + bound[1 : passages + 1] >= LEAST_SCORE - 1e-9)
        best: dict[int, tuple[int, int, float, float, float]] = {}
        together = max(1, SCORES // len(self.ids))
        for some in np.split(could, range(together, len(could), together)) if len(could) else []:
            # passage n has the terms of the halves n and n + 1
            order = np.full(passages + 2, -1)
            order[some] = np.arange(len(some))
            first, second = order[half], np.where(half > 0, order[half - 1], -1)
            own = np.unique(np.concatenate([(first * size + term)[first >= 0], (second * size + term)[second >= 0]]))
            there: dict[int, set[tuple[str, ...]]] = {}
            for n, item, score in zip(*(x.tolist() for x in self.retrieve(*np.divmod(own, size), len(some)))):
                start = int(some[n]) * step
                if n not in there:
                    there[n] = triples(words[start : start + self.passage])
                own_words = self.words[item]
                if len(own_words) < SHORT and own_words not in map(words_of, text.splitlines()):
                    continue
                middle = (len(own_words) + 1) // 2
                overlaps = []
                for part in own_words[:middle], own_words[middle:]:
                    own_triples = triples(part)
                    share = len(own_triples & there[n]) / len(own_triples) if part else 1.0
                    if share < LEAST_OVERLAP:
                        share = max(share, in_order(np.array([self.term[w] for w in part]), terms[start : start + self.passage]))
                    overlaps.append(share)
                if min(overlaps) >= LEAST_OVERLAP and (item not in best or score > best[item][2]):
                    best[item] = (self.ids[item], start, score, *overlaps)
        yield from best.values()


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that the document contains.

    ``items`` has ``item_id`` and ``text``; the first half of an item's words counts as its question,
    the second as its answer. Items without id or words are left out; empty and null texts contain
    nothing; repeated rows are searched each on its own. Words are compared in lower case."""
    rows = texts(docs)
    items = items.where("item_id IS NOT NULL AND trim(text) <> ''").select(F.col("item_id").cast("long"), "text").distinct()
    shards = -(-items.count() // INDEX_ITEMS)
    found = docs.sparkSession.createDataFrame([], HITS)
    items = items.withColumn("shard", F.pmod(F.xxhash64("item_id"), F.lit(shards)))
    total, frequency = item_statistics(items) if shards > 1 else (None, None)
    for shard in range(shards):
        part = items.where(F.col("shard") == shard).orderBy("item_id", "text").select("item_id", "text").collect()
        if part:
            corpus = None
            if shards > 1:
                own = frequency.where(F.array_contains("shards", F.lit(shard).cast("long"))).select("word", "uses")
                corpus = Corpus(*total, dict(map(tuple, own.collect())))
            found = found.union(search_index(rows, [tuple(r) for r in part], corpus))
    return found


def item_statistics(items: DataFrame) -> tuple[tuple[int, float, int], DataFrame]:
    """Number, mean and greatest length of all items, and for each word (``word``) in how many items it
    occurs (``uses``) and in which ``shards``."""
    @F.pandas_udf("array<string>")
    def split(text: pd.Series) -> pd.Series:
        return text.map(words_of)

    words = items.select("shard", split("text").alias("words"))
    total = words.agg(F.count("words"), F.avg(F.size("words")), F.max(F.size("words"))).first()
    uses = words.select("shard", F.explode(F.array_distinct("words")).alias("word")).groupBy("word")
    return tuple(total), stored(uses.agg(F.count("shard").alias("uses"), F.collect_set("shard").alias("shards")), "item_words")


def search_index(rows: DataFrame, items: list[tuple[int, str]], corpus: Corpus | None = None) -> DataFrame:
    index = rows.sparkSession.sparkContext.broadcast((items, corpus and tuple(corpus)))  # about INDEX_ITEMS items at most

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, corpus = index.value
        own = Index(items, corpus and Corpus(*corpus))
        for batch in batches:
            yield pd.DataFrame([(doc_id, *hit) for doc_id, text in zip(batch.doc_id, batch.text) for hit in own.search(text)],
                               columns=[c.split()[0] for c in HITS.split(", ")])

    return rows.mapInPandas(run, HITS)


def decontamination_job(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item found in any document, with its score and overlaps."""
    return find_items(documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))
