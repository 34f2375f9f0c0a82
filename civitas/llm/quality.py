"""Text quality by a sparse rule ensemble over text statistics.

Shallow trees fitted to labelled documents give conjunctive rules such as "few distinct words and
many symbols". A lasso-penalised logistic regression weighs the rules and drops most of them. The
rest are compiled into one Spark column expression, which scores every text."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.corpus import documents, stored, texts

STATISTICS = ("length", "upper", "digits", "symbols", "bars", "spaces", "word_length", "distinct_words",
              "same_as_last", "longest_word")
#: The model is fitted on at most so many labelled documents, taken by a hash of their id.
MOST_TRAINED = 20_000
TREES, DEPTH, PENALTY = 20, 3, 0.002


def statistics_of(text: str) -> tuple[float, ...]:
    """Numbers that describe a text, each 0 for the empty text."""
    raw = text.encode("utf-8", "replace")
    of = np.bincount(np.frombuffer(raw, np.uint8), minlength=128)
    words, size = text.split(), max(1, len(raw))
    count = max(1, len(words))
    symbols = sum(int(of[ord(c)]) for c in "!#$%&*+/<=>@[]^_{}~")
    return (float(np.log1p(len(raw))), float(of[65:91].sum()) / size, float(of[48:58].sum()) / size, symbols / size,
            float(of[124]) / size, float(of[32]) / size, len(text) / count, len(set(words)) / count,
            sum(a == b for a, b in zip(words, words[1:])) / count, float(max(map(len, words), default=0)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``row`` with all columns of ``docs``, whatever their names, and a double column ``stat_<name>`` for each
    of ``STATISTICS``."""
    names = [f"stat_{name}" for name in STATISTICS]

    @F.pandas_udf(", ".join(f"{name} double" for name in names))
    def describe(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics_of(t or "") for t in text], columns=names)

    return docs.select(F.struct("*").alias("row"), describe(F.col("text").cast("string")).alias("stats")).select("row", "stats.*")


#: A rule is a set of conditions (statistic, whether above the threshold, threshold).
Rule = frozenset[tuple[str, bool, float]]


def holds(rule: Rule) -> Column:
    """1.0 where all conditions of ``rule`` hold, else 0.0."""
    tests = [F.col(f"stat_{name}") > at if above else F.col(f"stat_{name}") <= at for name, above, at in sorted(rule)]
    return reduce(Column.__and__, tests).cast("double")


def tree_rules(description: str) -> list[Rule]:
    """Every path, whole or cut short, from the root of a described tree."""
    path, rules = [], []
    for indent, feature, sign, at in re.findall(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", description):
        path = [x for x in path if x[0] < len(indent)] + [(len(indent), (STATISTICS[int(feature)], sign == ">", float(at)))]
        rules.append(frozenset(condition for _, condition in path))
    return rules


@dataclass
class QualityModel:
    """Rules with their weights in the log-odds of a good text."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Between 0 and 1, higher for better texts; needs the ``stat_`` columns."""
        odds = sum((holds(rule) * weight for rule, weight in self.weights.items()), F.lit(self.intercept))
        return 1 / (1 + F.exp(-odds))


def fit(docs: DataFrame, labels: DataFrame, most: int = MOST_TRAINED) -> QualityModel:
    """Fit the rules on documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Rows without id or label are left out. With one kind of label only, or none, the model has no
    rule and scores everything alike: the label's side, or 0.5."""
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = stored(with_statistics(texts(docs).join(F.broadcast(chosen), "doc_id")).withColumn("label", F.col("row.label")).drop("row"), "quality-training")
    seen = {r.label for r in rows.select("label").distinct().collect()}
    if len(seen) < 2:
        return QualityModel({0.0: -4.0, 1.0: 4.0}.get(next(iter(seen), None), 0.0), {})
    inputs = VectorAssembler(inputCols=[f"stat_{name}" for name in STATISTICS], outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, subsamplingRate=0.5).fit(inputs.transform(rows))
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)}, key=sorted)
    matrix = rows.select("label", F.array(*map(holds, rules)).alias("rules"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60)
    found = lasso.fit(matrix.select("label", array_to_vector("rules").alias("features")))
    weights = {rule: float(w) for rule, w in zip(rules, found.coefficients) if abs(w) > 1e-6}
    return QualityModel(float(found.intercept), weights)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by a checksum of the id; their labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, in place of such a column; null and empty texts are scored by statistics that are all 0."""
    return with_statistics(docs.drop("score")).select("row.*", model.score().alias("score"))


def quality_job(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of them."""
    docs, labels = documents(spark, base), spark.read.parquet(f"{base}/labels.parquet")
    model = fit(docs, labels.where(~held_out()))
    return score_quality(texts(docs), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
