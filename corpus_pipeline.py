"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept. All but the last return documents; the
last returns pieces of documents with their place in the sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm import decontaminate, jaccard_join, line_dedup, packing, quality
from civitas.llm.corpus import documents, stored, tokenizer_json
from civitas.operators.relational import first_per_key


def keep_good_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; a null text is scored as an empty one, and
    repeated rows are treated alike."""
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~quality.held_out())
    scored = quality.score_quality(docs, quality.fit(docs, labels))
    return scored.where("score >= 0.5").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Remove lines that many sites share from all documents but the first; no document is dropped."""
    return line_dedup.remove_shared_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates.

    Of rows with the same id only the one whose text sorts last is kept (so one with text, if any) and
    compared with others; rows without id all stay."""
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    if not repeated.isEmpty():
        once = first_per_key(docs.where("doc_id IS NOT NULL"), "doc_id", "text", descending=True)
        docs = stored(once.unionByName(docs.where("doc_id IS NULL")), "documents")
    others = jaccard_join.near_duplicates(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Empty and null texts contain none; repeated rows go
    together, and rows without id stay."""
    leaks = decontaminate.find_items(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of all documents, cut and placed into sequences. A null or empty text is a document of its
    end mark alone; rows without id are left out, as pieces are keyed by it."""
    return packing.pack(docs, tokenizer_json())


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = documents(spark, base).select("doc_id", "text", "lang", "source", F.col("n_chars").cast("long").alias("n_chars"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base), "pipeline")
    return docs
