"""File listings as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """One row per file below ``path`` (or only directly in it): ``path``, ``file_name``, ``length``, ``modified_at``. File contents
    are not read; empty files are left out."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select(F.col("_metadata.file_path").alias("path"), F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), "length",
                                    F.col("modificationTime").alias("modified_at"))
