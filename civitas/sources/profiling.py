"""Profiling landed files: character set and delimiter of each file, read from its whole text
(a prefix would miss accented bytes or a changed layout further down).

Files are read line by line as raw bytes, so several tasks share a large file, and what each of them
counts is merged into one verdict per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DELIMITERS = (";", ",", "\t", "|")


def file_lines(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """Lines of all files below ``path`` (or only directly in it): ``path``, ``file_name`` (with its folder), ``line`` (bytes without the
    line feed), ``place``, which sorts the lines of a file in their order, and the file's ``size``."""
    reader = spark.read.option("recursiveFileLookup", recursive).option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)$", 1).alias("file_name"),
        F.col("value").cast("binary").alias("line"),
        # a task reads its part of a file from front to back
        F.struct(F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("n")).alias("place"),
        F.col("_metadata.file_size").alias("size"))


def profile_encoding(lines: DataFrame) -> DataFrame:
    """Charset per file: byte-order mark first, then pure ASCII, then valid UTF-8, else Latin-1
    (``windows-1252`` when C1 control bytes appear, as that code page prints them)."""
    text, n = F.col("line").cast("string"), F.col("place.n")
    # numbers and flags alone, part by part: these are counted in place, without sorting the lines
    parts = lines.groupBy("file_name", F.col("place.part").alias("part")).agg(
        F.min(n).alias("first"), F.min(F.when(F.hex(F.substring("line", 1, 2)).isin("FFFE", "FEFF"), n)).alias("marked"),
        F.max("size").alias("size"), F.sum(F.octet_length("line") + 1).alias("bytes"),
        F.bool_or(text.rlike(r"[^\x00-\x7F]")).alias("beyond_ascii"), F.bool_and(F.is_valid_utf8(text)).alias("utf8"),
        F.bool_or(F.decode("line", "ISO-8859-1").rlike(r"[\x{80}-\x{9F}]")).alias("controls"))
    seen = parts.groupBy("file_name").agg(
        F.min_by(F.col("first").eqNullSafe(F.col("marked")), "part").alias("utf16"),
        # the reader leaves out the three bytes of a UTF-8 mark; a missing last line feed counts one too many
        (F.max("size") - F.sum("bytes") > 1).alias("mark"),
        F.bool_or("beyond_ascii").alias("beyond_ascii"), F.bool_and("utf8").alias("utf8"), F.bool_or("controls").alias("controls"))
    encoding = (F.when(F.col("mark"), F.lit("UTF-8-SIG"))
                .when(F.col("utf16"), F.lit("UTF-16"))
                .when(~F.col("beyond_ascii"), F.lit("ascii"))
                .when(F.col("utf8"), F.lit("utf-8"))
                .when(F.col("controls"), F.lit("windows-1252"))
                .otherwise(F.lit("ISO-8859-1")))
    return seen.select("file_name", encoding.alias("encoding"))


def profile_delimiter(lines: DataFrame, candidates=DELIMITERS, default: str = ";") -> DataFrame:
    """Separator per file: the candidate whose count outside quoted fields is the same, and
    non-zero, on the most lines (the first line's count is the reference); ``default`` when no
    candidate appears. Blank lines do not count."""
    text = lines.select("file_name", "place", F.decode("line", "ISO-8859-1").alias("line")).where(~F.col("line").rlike(r"^\r?$"))
    unquoted = F.regexp_replace("line", r'"[^"]*"', "")
    per_candidate = text.select("file_name", "place", F.explode(F.array(*[
        F.struct(F.lit(i).alias("priority"), F.lit(c).alias("sep"),
                 (F.size(F.split(unquoted, "\\" + c if c in "|" else c)) - 1).alias("count"))
        for i, c in enumerate(candidates)])).alias("c")).select("file_name", "place", "c.*")
    # how many lines show each count, and the first line that does: the earliest of these is the header. A part's
    # lines are counted by numbers alone, in place and without sorting them
    parts = per_candidate.groupBy("file_name", "sep", "priority", "count", F.col("place.part").alias("part")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("place.n").alias("n"))
    groups = parts.groupBy("file_name", "sep", "priority", "count").agg(
        F.sum("lines").alias("lines"), F.min(F.struct("part", "n")).alias("first"))
    header_count = F.min_by("count", "first").over(Window.partitionBy("file_name", "sep"))
    scored = groups.withColumn("header_count", header_count).groupBy("file_name", "sep", "priority").agg(
        F.sum(F.when((F.col("count") == F.col("header_count")) & (F.col("header_count") > 0), F.col("lines"))
              .otherwise(F.lit(0))).alias("score"))
    best = scored.groupBy("file_name").agg(
        F.max_by(F.struct("sep", "score"), F.struct("score", -F.col("priority"))).alias("b"))
    return best.select("file_name", F.when(F.col("b.score") > 0, F.col("b.sep")).otherwise(F.lit(default)).alias("delimiter"))
