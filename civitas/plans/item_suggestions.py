"""Suggested classes for item texts that no rule matches, learned from those that rules classify."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.text import is_blank, match_key
from civitas.operators.extensions import classify
from civitas.session import cut_lineage, read_table

#: Added to every count of a word, so that a word new to a class does not rule it out.
SMOOTHING = 0.1


def suggest_item_classes(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct item texts, as rules compare them, with line count, class by rule and suggested class.

    The suggestion is the likeliest class by the words of the text (naive Bayes over distinct texts). What a
    text itself adds to the counts is taken out again before it is judged, so suggestions for classified
    texts show how good the others are. Words are counted per class, of which the rules have a few."""
    texts = items.where(~is_blank(F.col("item"))).groupBy(match_key(F.col("item")).alias("item")).agg(F.count("item").alias("lines"))
    texts = cut_lineage(classify(texts, rules, "item", "tp_item").select("item", "lines", "tp_item"))
    words = texts.select("item", "tp_item", F.explode(F.array_distinct(F.split("item", r"[^\p{L}\p{N}]+"))).alias("word")).where("word <> ''")
    sizes = {r["tp_item"]: r["n"] for r in texts.where("tp_item IS NOT NULL").groupBy("tp_item").agg(F.count("item").alias("n")).collect()}
    if not sizes:
        return texts.withColumn("tp_sugerido", F.lit(None).cast("int"))
    seen = words.groupBy("word").agg(*[F.count_if(F.col("tp_item") == c).alias(f"seen_{c}") for c in sizes])

    def others(count, c: int):
        """``count`` of class ``c`` without the text at hand."""
        return count - F.coalesce((F.col("tp_item") == c).cast("int"), F.lit(0))

    likely = {c: F.log((others(F.col(f"seen_{c}"), c) + SMOOTHING) / (others(F.lit(n), c) + 2 * SMOOTHING)) for c, n in sizes.items()}
    sums = words.join(seen, "word").groupBy("item").agg(*[F.sum(score).alias(f"score_{c}") for c, score in likely.items()])
    # a class without other texts cannot be suggested
    choices = [F.when(others(F.lit(n), c) > 0, F.struct((F.coalesce(f"score_{c}", F.lit(0.0)) + F.log(others(F.lit(n), c))).alias("score"), F.lit(-c).alias("order")))
               for c, n in sizes.items()]
    best = F.array_max(F.array(*choices))
    return texts.join(sums, "item", "left").select("item", "lines", "tp_item", (-best["order"]).cast("int").alias("tp_sugerido"))


def suggest_item_classes_job(spark: SparkSession, base: str) -> DataFrame:
    return suggest_item_classes(read_table(spark, base, "itens_contratos"), read_table(spark, base, "regras_classificacao"))
