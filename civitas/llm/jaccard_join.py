"""Exact groups of near-duplicate documents by Jaccard similarity of word shingles.

One minus the Jaccard similarity is a metric, so distances to a pivot bound distances between
others. Pivots taken from the whole corpus would not divide it: two unrelated documents share
nothing, so nearly all distances are 1. The regions are therefore formed by shared shingles first.
Two documents that are similar enough share at least one of the rarest quarter of their shingles;
all documents with such a shingle form its region. In each region

1. the first document is the pivot, and the distance of all others to it is measured exactly;
2. members within the radius are linked. A region whose members are all linked is done;
3. other regions are joined again around further pivots. By the triangle inequality, two documents
   can only be linked if their distances to the first pivot differ by the radius at most. Short
   sketches of the sets, which never rule out a link, spare most of the other comparisons.

So no link is lost, and a region of thousands of copies costs one comparison for each."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.llm.components import components
from civitas.llm.corpus import documents, stored, texts
from civitas.llm.words import word_hashes

SHINGLE, SIMILARITY = 5, 75  # words; per cent
#: Classes of shingles that are counted, and counts that are added up together. Shingles are ordered by
#: the counts. Any order gives right results; with common shingles last, the regions stay small.
BUCKETS, PIECE = 2**20, 2**12
#: Pivots of a region in each round after the first, and members compared with a pivot by one task.
PIVOTS, TOGETHER = 1_000, 500
#: Sketches have so many numbers of 64 bits.
SKETCH = 16
#: Up to so many pairs of ids are sent to the texts; more of them are joined by exchanging the texts.
SENT = 500_000
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the shingles of a text; a shorter text is one shingle."""
    words = word_hashes(text.encode("utf-8", "surrogatepass").lower().split())  # lowers A-Z only
    if not len(words):
        return words
    size = min(SHINGLE, len(words))
    mixed = sum(words[n : len(words) - size + 1 + n] * MIX[n] for n in range(size)) + np.uint64(size)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX[1]
    return np.unique((mixed ^ (mixed >> np.uint64(29))).view(np.int64))


def similarity(a: np.ndarray, b: np.ndarray) -> tuple[bool, float]:
    """Whether two shingle sets are linked, decided in whole numbers, and their distance."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    either = len(a) + len(b) - both
    return 100 * both >= SIMILARITY * either, 1 - both / either


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """In how many documents the shingles of each of BUCKETS classes occur, over all documents.

    Every task counts its own documents in an array of fixed size; Spark adds the arrays piece by piece."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(BUCKETS, "<u4")
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, shingles(text) & (BUCKETS - 1), 1)
        pieces = counts.reshape(-1, PIECE)
        used = np.flatnonzero(pieces.any(axis=1))
        yield pd.DataFrame({"piece": used, "counts": [pieces[n].tobytes() for n in used]})

    def add(pieces: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(PIECE, "<u4")
        for counts in pieces["counts"]:
            total += np.frombuffer(counts, "<u4")
        return pd.DataFrame({"piece": pieces["piece"][:1], "counts": [total.tobytes()]})

    schema = "piece int, counts binary"
    out = np.zeros((BUCKETS // PIECE, PIECE), "<u4")
    for piece, counts in docs.select("text").mapInPandas(count, schema).groupBy("piece").applyInPandas(add, schema).collect():
        out[piece] = np.frombuffer(counts, "<u4")
    return out.ravel()


def profiles(docs: DataFrame) -> DataFrame:
    """One row per document: ``size`` of its shingle set, ``same`` (equal for equal sets), ``rarest``
    (the rarest quarter of its shingles, and one more) and ``sketch``.

    A sketch has one bit for each of 1,024 classes of shingles: whether the set has an odd number of
    them. Two sketches differ in no more bits than the sets differ in shingles."""
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs))

    @F.pandas_udf("size long, same binary, rarest array<long>, sketch array<long>")
    def profile(text: pd.Series) -> pd.DataFrame:
        def of(one: str) -> tuple[int, bytes, np.ndarray, np.ndarray]:
            own = shingles(one)
            size = len(own)
            odd = np.bincount(own & (64 * SKETCH - 1), minlength=64 * SKETCH) & 1
            same = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
            keep = size - -(-SIMILARITY * size // 100) + 1 if size else 0
            own = own[np.argsort(counts.value[own & (BUCKETS - 1)], kind="stable")]
            return size, same, own[:keep], np.packbits(odd.astype(bool)).view(np.int64)

        return pd.DataFrame([of(one) for one in text], columns=["size", "same", "rarest", "sketch"])

    return docs.select("doc_id", profile("text").alias("own")).select("doc_id", "own.*")


def measured(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``pairs`` (pivot, doc_id) with ``linked`` and ``distance``, from the whole texts.

    A pivot's pairs are dealt out over tasks of at most about TOGETHER members; each task gets the
    pivot's text first and holds one shingle set besides the current one."""
    deals = pairs.groupBy("pivot").agg(F.ceil(F.count("doc_id") / TOGETHER).alias("deals"))
    members = pairs.join(deals, "pivot").select("pivot", "doc_id", F.pmod(F.xxhash64("doc_id"), "deals").alias("deal"), F.lit(1).alias("role"))
    pivots = deals.select("pivot", F.col("pivot").alias("doc_id"), F.explode(F.sequence(F.lit(0), F.col("deals") - 1)).alias("deal"), F.lit(0).alias("role"))
    wanted = members.union(pivots)
    rows = docs.join(F.broadcast(wanted) if wanted.count() <= SENT else wanted, "doc_id").repartition("pivot", "deal").sortWithinPartitions("pivot", "deal", "role")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = None
        for batch in batches:
            out = []
            for pivot, doc_id, role, text in batch.itertuples(index=False, name=None):
                if role:
                    out.append((pivot, doc_id, *similarity(own, shingles(text))))
                else:
                    own = shingles(text)
            yield pd.DataFrame(out, columns=["pivot", "doc_id", "linked", "distance"])

    return rows.select("pivot", "doc_id", "role", "text").mapInPandas(compare, "pivot long, doc_id long, linked boolean, distance double")


def sizes_fit() -> Column:
    """Whether two sets of these sizes can be similar enough at all."""
    return F.least("size", "pivot_size") * 100 >= F.greatest("size", "pivot_size") * SIMILARITY


def sketches_fit() -> Column:
    """Whether the sketches allow that two sets are similar enough: sets with similarity s differ in
    (1 - s) / (1 + s) of the sum of their sizes."""
    differ = sum((F.bit_count(F.col("sketch")[n].bitwiseXOR(F.col("pivot_sketch")[n])) for n in range(SKETCH)), F.lit(0))
    return differ * (100 + SIMILARITY) <= (F.col("size") + F.col("pivot_size")) * (100 - SIMILARITY)


def linked_sets(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all documents of ``sets`` (profiles) that are linked with another."""
    # these rows are by far the most numerous ones, so they carry ids alone; sizes follow for the pairs
    postings = sets.select(F.explode("rarest").alias("shingle"), "doc_id")
    shared = (postings.groupBy("shingle").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
              .where("pivot < last").select("shingle", "pivot"))
    regions = stored(postings.join(shared, "shingle").where("doc_id <> pivot"), "regions")
    pairs = (regions.select("pivot", "doc_id").distinct().join(sets.select("doc_id", "size"), "doc_id")
             .join(sets.select(F.col("doc_id").alias("pivot"), F.col("size").alias("pivot_size")), "pivot").where(sizes_fit()))
    found = stored(measured(stored(pairs.select("pivot", "doc_id"), "pairs"), docs), "distances")
    links = found.where("linked").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b"))
    labels = components(links)
    # what is left: members of regions that are not all in one component
    regions = regions.join(found.select("pivot", "doc_id", "distance"), ["pivot", "doc_id"], "left").select("shingle", "doc_id", "distance")
    while True:
        placed = regions.join(labels, F.col("doc_id") == F.col("node"), "left").select(
            "shingle", "doc_id", "distance", F.coalesce("component", "doc_id").alias("component"))
        # neighbouring shingles of a shared passage have the same members: one such region is enough
        split = (placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("doc_id").alias("n"),
                                               F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("members"))
                 .where("low < high").groupBy("n", "members", "low", "high").agg(F.min("shingle").alias("shingle")))
        left = stored(placed.join(split.select("shingle"), "shingle"), "regions")
        if left.isEmpty():
            return labels
        # the largest component comes last: it needs no pivots once all others have been one
        share = left.groupBy("shingle", "component").agg(F.count("doc_id").alias("share"))
        order = F.row_number().over(Window.partitionBy("shingle").orderBy("share", "component", "doc_id"))
        pivots = left.join(share, ["shingle", "component"]).withColumn("rank", order).where(F.col("rank") <= PIVOTS)
        pivots = stored(pivots.join(sets, "doc_id").select(
            "shingle", *[F.col(c).alias(f"pivot_{c}") for c in ("doc_id", "size", "distance", "component", "sketch")]), "pivots")
        radius = 1 - SIMILARITY / 100 + 1e-9
        near = F.coalesce(F.abs(F.col("distance") - F.col("pivot_distance")) <= radius, F.lit(True))
        members = left.join(sets.select("doc_id", "size", "sketch"), "doc_id")
        pairs = (members.join(pivots, "shingle").where("component <> pivot_component").where(sizes_fit()).where(near).where(sketches_fit())
                 .select(F.least("pivot_doc_id", "doc_id").alias("pivot"), F.greatest("pivot_doc_id", "doc_id").alias("doc_id")).distinct())
        more = stored(measured(stored(pairs, "pairs"), docs).where("linked").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")), "links")
        if not more.isEmpty():
            links = links.union(more)
            labels = components(links)
        regions = left.join(pivots.select("shingle", F.col("pivot_doc_id").alias("doc_id")), ["shingle", "doc_id"], "left_anti").select(
            "shingle", "doc_id", "distance")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when their sets of five-word shingles have a Jaccard similarity of 0.75
    or more; ``component_id`` is the smallest id that links lead to, its own included. Texts without
    words are linked with nothing. Of documents with equal sets only the first is compared with
    others. Rows with the same ``doc_id`` count as one document where they are linked."""
    docs = texts(docs)
    every = stored(profiles(docs), "profiles")
    firsts = every.where("size > 0").groupBy("same").agg(F.min("doc_id").alias("first"))
    sets = every.join(firsts, "same").where("doc_id = first")
    labels = linked_sets(stored(sets.select("doc_id", "size", "rarest", "sketch"), "sets"), docs)
    return (every.select("doc_id", "size", "same").join(firsts, "same", "left").join(labels, F.col("first") == F.col("node"), "left")
            .select("doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "first", "doc_id").alias("component_id")))


def jaccard_join_job(spark: SparkSession, base: str) -> DataFrame:
    """Number of shingles and near-duplicate group of every document."""
    return near_duplicates(documents(spark, base))
