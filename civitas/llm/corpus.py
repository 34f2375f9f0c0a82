"""Shared access to document tables and to intermediate tables in the shared folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.relational import first_per_key
from civitas.session import new_run_dir

#: Keys that a join treats as frequent, at most.
MOST_FREQUENT = 1000


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` and ``text`` (null: empty) of the documents that have an id, plus columns ``more``."""
    return docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *more)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    Used where a costly result is read more than once: later reads, also after an executor is
    lost, come from shared storage."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_counted(rows: DataFrame, keyed: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with ``keyed``, which has one row for each ``key`` and in ``uses`` how many of
    ``rows`` have it; ``uses`` is left out of the result.

    Rows of a key that makes up a thousandth of them or more stay where they are, and its row is sent to
    them: there are a thousand such keys at most. All others meet by a shuffle, in which no key is large.
    Both tables are read twice, so they should be stored."""
    total = rows.count()
    often = F.col("uses") * MOST_FREQUENT >= total
    frequent = F.broadcast(keyed.where(often).drop("uses"))
    others = rows.join(frequent.select(key), key, "left_anti").join(keyed.where(~often).drop("uses"), key)
    return rows.join(frequent, key).unionByName(others)


def one_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each ``doc_id``: the one whose text sorts last, so one with text if there is
    any. Rows without id are left out. Tables without repeated ids, the usual case, are only looked
    through for them."""
    docs = docs.where("doc_id IS NOT NULL")
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    return stored(first_per_key(docs, "doc_id", "text", descending=True), "documents")


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/documents.parquet")


def tokenizer_json(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR.

    The file is read where the job starts and travels to the tasks as a broadcast of a few MB, so
    executors need no copy of it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
