"""Scan for secrets: long tokens in texts, with false positives removed by a random forest.

Any long run of letters, digits and key characters is a candidate, and a shorter one right after
"password=", "token: " or the like. Most are harmless words. The forest learns from labelled findings what sets secrets apart: the length, how often the kind of
character changes, how much of the token consists of dictionary words, whether the place it comes from
and the words before it speak of keys."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.llm.corpus import one_per_id, stored, texts
from civitas.llm.spans import find_spans

#: The look-behind for key words comes last, as it is slow and few words get that far.
CANDIDATE = (r"[A-Za-z0-9+/_-]{16}|[=:][ \"']{0,2}[A-Za-z0-9+/_-]{8}",
             r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{16,}+={0,2}"
             r"|(?<=[=: \"'])(?=[A-Za-z0-9+/_-]{8})(?<=(?i:passwd|password|secret|token|key)[\"']{0,1}[=:][ \"']{0,2})[A-Za-z0-9+/_-]{8,15}+)")
FEATURES = ("length", "changes", "digits", "dictionary", "path", "announced")
#: The forest is fitted on at most so many labelled findings of each kind, taken by a hash.
MOST_TRAINED = 10_000
#: A word that occurs so often in the corpus, as a word of its own, belongs to the dictionary.
DICTIONARY_USES = 20
KEY_WORDS = r"(?i)(passw|secret|token|key|auth|credential|bearer|login)"
KEY_PATHS = r"(?i)(\.env|config|settings|secret|credential|\.ya?ml|\.ini|\.pem)"


def dictionary(docs: DataFrame) -> DataFrame:
    """(``word``) for all lower-case words of three letters or more that the corpus uses often."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[\s.,;:!?]+")).alias("word")).where("length(word) >= 3")
    return words.groupBy("word").count().where(F.col("count") >= DICTIONARY_USES).select("word")


def candidates(docs: DataFrame) -> DataFrame:
    """doc_id, start, end, found and the columns of ``FEATURES`` for every candidate.

    ``docs`` may have a ``source`` that names the site or file, used for ``path``."""
    path = F.coalesce(F.col("source").cast("string"), F.lit("")) if "source" in docs.columns else F.lit("")
    docs = texts(docs, path.alias("place"))
    places = docs.where(F.col("place").rlike(KEY_PATHS)).select("doc_id").distinct().withColumn("path", F.lit(1.0))
    found = stored(find_spans(docs, {"secret": CANDIDATE}), "findings")
    tokens = found.select("found").distinct()
    parts = tokens.select("found", F.explode(F.split(F.lower("found"), "[^a-z]+")).alias("word")).where("length(word) >= 3")
    known = parts.join(dictionary(docs), "word").groupBy("found").agg(F.sum(F.length("word")).alias("known"))
    rows = found.join(known, "found", "left").join(places, "doc_id", "left")
    size = F.length("found")
    changes = F.length(F.regexp_replace("found", "(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])", " ")) - size
    return rows.select(
        "doc_id", "start", "end", "found", size.cast("double").alias("length"), (changes / size).alias("changes"),
        (F.length(F.regexp_replace("found", "[^0-9]", "")) / size).alias("digits"),
        (F.coalesce("known", F.lit(0)) / size).alias("dictionary"), F.coalesce("path", F.lit(0.0)).alias("path"),
        F.col("before").rlike(KEY_WORDS + r"\S*[\s=:\"']*$").cast("double").alias("announced"))


def with_vector(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)


def train(rows: DataFrame, findings: DataFrame, most: int = MOST_TRAINED) -> RandomForestClassificationModel | None:
    """A forest from ``findings`` (doc_id, start, is_secret) on ``candidates`` rows.

    None without findings of both kinds among the candidates."""
    labelled = rows.join(findings.where("is_secret IS NOT NULL").select("doc_id", "start", F.col("is_secret").cast("double").alias("label")), ["doc_id", "start"])
    order = [F.xxhash64("doc_id", "start"), "doc_id", "start"]
    chosen = stored(labelled.where("label = 1").orderBy(*order).limit(most).union(labelled.where("label = 0").orderBy(*order).limit(most)), "labelled")
    if chosen.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=20, maxDepth=5, seed=1).fit(with_vector(chosen))


def scan(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """doc_id, start, end, score of every secret found in ``docs``; start and end in characters.

    Null and empty texts have none; of rows with one id the one whose text sorts last counts. Without labelled
    findings of both kinds nothing can be told apart, and all candidates are returned with 0.5."""
    rows = stored(candidates(one_per_id(docs)), "candidates")
    forest = train(rows, findings)
    if forest is None:
        return rows.select("doc_id", "start", "end", F.lit(0.5).alias("score"))
    scored = forest.transform(with_vector(rows)).withColumn("score", vector_to_array("probability")[1])
    return scored.where("score >= 0.5").select("doc_id", "start", "end", "score")
