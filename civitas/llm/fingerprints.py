"""SimHash fingerprints of texts, and search for all fingerprints within a Hamming radius.

Every word votes on 128 bits with the bits of its hash and a weight that grows with its length, as
long words say more about a text than "the" or "of". A bit of the fingerprint is set when the set
bits outweigh the others. Two votes are counted in one 64-bit sum, so a document needs 64 sums,
which each task builds up before rows are exchanged."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.llm.corpus import documents, one_per_id, stored, texts

BITS = 128
HALVES = (0, 1)  # each of 64 bits, from its own hash
TWO_VOTES = (1 << 32) | 1
HEAVIEST = 12
#: Documents between two borders of the id order, and the most borders there are: under 1 MB of numbers,
#: with which a stretch of 100 TB of texts holds 1 GB.
STRETCH, MOST_STRETCHES = 500, 100_000


def votes(weight: str, term: str) -> list[Column]:
    """Sums of the weights by bit; each holds bit n in its lower half and bit n + 32 in its upper."""
    return [F.sum(F.col(weight) * F.shiftright(F.xxhash64(term, F.lit(half)), n).bitwiseAND(F.lit(TWO_VOTES))).alias(f"v{half}_{n}")
            for half in HALVES for n in range(32)]


def outcome(half: int) -> Column:
    """64 bits of the fingerprint from the votes and the sum ``total`` of all weights."""
    bits = []
    for n in range(32):
        lower, upper = F.col(f"v{half}_{n}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"v{half}_{n}", 32)
        bits += [F.when(lower * 2 > F.col("total"), F.lit(1 << n)).otherwise(F.lit(0).cast("long")),
                 F.when(upper * 2 > F.col("total"), F.shiftleft(F.lit(1).cast("long"), n + 32)).otherwise(F.lit(0).cast("long"))]
    return reduce(Column.bitwiseOR, bits)


def fingerprints(rows: DataFrame, keys: list[str], text: str = "text", keep: list[str] = ()) -> DataFrame:
    """``keys``, ``f0`` and ``f1`` (two halves of the fingerprint) for each text.

    ``keep`` names numeric columns that go along. Equal texts have equal fingerprints; a text
    without words has all bits 0; rows with equal keys count as one text."""
    words = F.explode(F.split(F.translate(text, "\t\n\r", "   "), " "))
    terms = rows.select(*keys, *keep, words.alias("term"))
    length = F.length("term")
    terms = terms.withColumn("weight", F.when(length == 0, 0).when(length <= 3, 1).otherwise(F.least(length - 2, F.lit(HEAVIEST))).cast("long"))
    counted = terms.groupBy(*keys).agg(F.sum("weight").alias("total"), *[F.max(c).alias(c) for c in keep], *votes("weight", "term"))
    return counted.select(*keys, *keep, *[outcome(half).alias(f"f{half}") for half in HALVES])


def shown(prefix: str = "f") -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(f"{prefix}{half}"), 16, "0") for half in HALVES]))


def distance(a: str, b: str) -> Column:
    """Number of bits that differ."""
    return sum(F.bit_count(F.col(f"{a}{half}").bitwiseXOR(F.col(f"{b}{half}"))) for half in HALVES)


def likeness(a: str, b: str) -> Column:
    return 1 - distance(a, b) / BITS


def within_radius(queries: DataFrame, prints: DataFrame, radius: int) -> DataFrame:
    """All pairs of distinct fingerprints (q0, q1, f0, f1) that differ in ``radius`` bits at most.

    The bits are cut into ``radius + 2`` blocks, of which at least two agree in such a pair. There is
    a table for every two blocks, with those blocks moved to the front as the key, so no pair is
    missed. Equal fingerprints are searched once; join the documents back on their fingerprint."""
    count = radius + 2
    edges = [BITS * n // count for n in range(count + 1)]

    def block(name: str, n: int) -> Column:
        parts = []
        for half in HALVES:
            low, high = max(edges[n], 64 * half), min(edges[n + 1], 64 * half + 64)
            if low < high:
                mask = (1 << (high - 64 * half)) - (1 << (low - 64 * half))
                parts.append(F.col(f"{name}{half}").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)))
        return F.struct(*parts, *[F.lit(0).cast("long")] * (2 - len(parts)))

    def tables(rows: DataFrame, name: str) -> DataFrame:
        keys = [F.struct(F.lit(n).alias("table"), F.hash(block(name, a)).alias("a"), F.hash(block(name, b)).alias("b"))
                for n, (a, b) in enumerate(combinations(range(count), 2))]
        return rows.select(f"{name}0", f"{name}1").distinct().select("*", F.explode(F.array(*keys)).alias("key"))

    asked = tables(queries.select(F.col("f0").alias("q0"), F.col("f1").alias("q1")), "q")
    return asked.join(tables(prints, "f"), "key").where(distance("q", "f") <= radius).drop("key").distinct()


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``next_id`` and ``next_text``: those of the document with the next
    smaller id; after the smallest comes the largest.

    The ids are cut into stretches that are sorted side by side. The first document of each stretch is
    also added to the end of the stretch before it."""
    count = min(MOST_STRETCHES, docs.count() // STRETCH + 1)
    ids = docs.select("doc_id", F.col("doc_id").cast("double").alias("at"))
    inner = sorted(set(ids.approxQuantile("at", [n / count for n in range(1, count)], 0.2 / count))) if count > 1 else []
    cut = Bucketizer(splits=[float("-inf"), *(inner or [0.0]), float("inf")], inputCol="at", outputCol="stretch")
    heads = cut.transform(ids).groupBy("stretch").agg(F.max("doc_id").alias("doc_id"))  # a row per stretch
    order = Window.orderBy("stretch")
    before = heads.select("doc_id", F.coalesce(F.lead("stretch").over(order), F.min("stretch").over(Window.partitionBy())).alias("also"))
    rows = cut.transform(docs.withColumn("at", F.col("doc_id").cast("double"))).join(F.broadcast(before), "doc_id", "left")
    rows = rows.select("doc_id", "text", F.posexplode(F.array_compact(F.array("stretch", "also"))).alias("added", "stretch"))
    following = Window.partitionBy("stretch").orderBy("added", F.desc("doc_id"))
    return rows.select("doc_id", "text", "added", F.lead("doc_id").over(following).alias("next_id"),
                       F.lead("text").over(following).alias("next_text")).where("added = 0").drop("added")


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the text with its second half taken from the next document.

    Shows how fingerprints follow an edit: ``near_edited`` should exceed ``near_next``, the likeness to
    the next document itself. Null texts are empty; of rows with one id the one whose text sorts last
    counts."""
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - int(floor(length(text) / 2)))"), F.substring("next_text", F.lit(1), half))
    rows = with_next(texts(one_per_id(docs))).select("doc_id", "next_id", "text", edited.alias("edited"), F.length("text").cast("long").alias("n_chars"))
    digest = F.sha2(F.col("edited").cast("binary"), 256)
    # the digest travels as four numbers, which can be aggregated without sorting
    parts = [F.conv(F.substring(digest, 1 + 16 * n, 16), 16, -10).cast("long").alias(f"d{n}") for n in range(4)]
    both = rows.select("doc_id", "next_id", "n_chars", *parts, F.posexplode(F.array("text", "edited")).alias("is_edited", "text"))
    prints = stored(fingerprints(both, ["doc_id", "is_edited"], keep=["next_id", "n_chars", "d0", "d1", "d2", "d3"]), "fingerprints")
    own = prints.where("is_edited = 0")
    edits = prints.where("is_edited = 1").select("doc_id", F.col("f0").alias("e0"), F.col("f1").alias("e1"))
    others = own.select(F.col("doc_id").alias("next_id"), F.col("f0").alias("n0"), F.col("f1").alias("n1"))
    return own.join(edits, "doc_id").join(others, "next_id").select(
        "doc_id", "n_chars", F.lower(F.concat(*[F.lpad(F.hex(f"d{n}"), 16, "0") for n in range(4)])).alias("edited_sha256"),
        shown("f").alias("fingerprint"), shown("e").alias("edited_fingerprint"),
        likeness("f", "e").alias("near_edited"), likeness("f", "n").alias("near_next"))


def fingerprints_job(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of every document and of its edited text."""
    return edited_likeness(documents(spark, base))
