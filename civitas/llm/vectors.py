"""Embedding vectors that can be computed with."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def complete_vectors(df: DataFrame) -> DataFrame:
    """Rows with an id and a vector without null or non-finite entries: ``vec_id``, ``embedding`` and
    ``label``.

    Vectors of one table have one length. Should some differ, those of the most common length (the
    longer one of equally common ones) stay; empty vectors never do."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.col("label").cast("int") if "label" in df.columns else F.lit(None).cast("int")
    rows = df.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", label.alias("label"))
    size = rows.groupBy(F.size("embedding").alias("size")).count().where("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("embedding") == (size["size"] if size else 0)) if size else rows.limit(0)


def matrix(vectors: pd.Series) -> np.ndarray:
    """One row for each vector of a column."""
    return np.stack(vectors.to_numpy())


def embeddings(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/embeddings.parquet")
