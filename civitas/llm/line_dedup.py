"""Removal of lines that many sites share, such as licence notes and menus.

A line's spread is the number of distinct sites (``source``) that show it. A HyperLogLog sketch per
line estimates it in one aggregation, in bounded memory however common the line is. Lines whose
estimate lies near the threshold are counted exactly. The first document that has such a line, by
``doc_id``, keeps it, so no text is lost altogether."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.corpus import documents, stored

MIN_SITES = 5
#: Sketches have 2 to this power of buckets.
SKETCH_BITS = 10
#: Estimates are off by 1.04 / sqrt(buckets) on average; beyond four times that they are trusted.
TRUSTED = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)


def line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line`` and its ``first_doc`` for each line of (doc_id, source, line) on ``min_sites`` sites."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("source", SKETCH_BITS)).alias("sites"), F.min("doc_id").alias("first_doc"))
    low, high = min(min_sites - 1, min_sites * (1 - TRUSTED)), max(min_sites + 1, min_sites * (1 + TRUSTED))
    spread = stored(spread.where(F.col("sites") >= low), "line-spread")
    near = spread.where(F.col("sites") <= high).select("line", "first_doc")
    exact = (lines.join(near, "line").groupBy("line", "first_doc", "source").count()
             .groupBy("line", "first_doc").count().where(F.col("count") >= min_sites))
    return spread.where(F.col("sites") > high).select("line", "first_doc").union(exact.select("line", "first_doc"))


def remove_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without repeated lines of ``min_sites`` sites or more, plus ``removed_lines``.

    Lines are compared without surrounding spaces; blank lines stay. A null source is a site of its
    own. ``n_chars``, where there is one, follows the text. Texts without such lines stay as they
    are, null ones too; rows without ``doc_id`` stay untouched and count for nothing; rows with the
    same ``doc_id`` are treated alike."""
    text = F.col("text").cast("string")
    lines = stored(docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), F.explode(F.split(text, "\n")).alias("line"))
        .where(F.trim("line") != "").select("doc_id", "source", line_key(F.col("line")).alias("line")), "lines")
    repeated = (lines.join(shared_lines(lines, min_sites), "line").where(F.col("doc_id") > F.col("first_doc"))
                .groupBy("doc_id").agg(F.collect_set("line").alias("repeated")))
    # the columns of docs travel in one, so their names cannot clash with others
    rows = docs.drop("removed_lines").select(F.col("doc_id").alias("id"), F.struct("*").alias("row"))
    found = rows.join(repeated.withColumnRenamed("doc_id", "id"), "id", "left")
    every = F.split(F.col("row.text").cast("string"), "\n")
    kept = F.when(F.col("repeated").isNotNull(), F.filter(every, lambda line: ~F.array_contains("repeated", line_key(line))))
    found = found.withColumn("kept", kept)
    new = {"text": F.coalesce(F.array_join("kept", "\n"), F.col("row.text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(new["text"]).cast("long")
    columns = [new.get(c, F.col("row")[c]).alias(c) for c in docs.columns if c != "removed_lines"]
    return found.select(*columns, F.coalesce(F.size(every) - F.size("kept"), F.lit(0)).alias("removed_lines"))


def line_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that five sites or more share."""
    return remove_shared_lines(documents(spark, base))
