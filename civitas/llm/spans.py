"""Places in texts that match patterns, found with SQL functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def find_spans(docs: DataFrame, patterns: dict[str, tuple[str, str]], context: int = 40) -> DataFrame:
    """One row per match: doc_id, kind, start, end (exclusive, in characters), found, before.

    ``patterns`` maps each kind to a cheap pattern that every text with a match contains, and the
    pattern itself, a regular expression without capturing groups. Matches of one kind are the
    leftmost ones that do not overlap. ``before`` holds up to ``context`` characters between the
    match and the one before it. Each text is read from match to match: the gap and the match are
    taken together, and starts are sums of their lengths."""
    def of(kind: str, quick: str, pattern: str) -> DataFrame:
        both = F.lit(rf"(?s)\G(.*?)({pattern})")
        parts = F.arrays_zip(F.regexp_extract_all("text", both, F.lit(1)).alias("gap"), F.regexp_extract_all("text", both, F.lit(2)).alias("found"))
        rows = docs.where(F.col("text").rlike(quick)).select("doc_id", F.posexplode(parts).alias("n", "part"))
        return rows.select("doc_id", F.lit(kind).alias("kind"), "n", F.length("part.gap").cast("long").alias("gap"),
                           F.col("part.found").alias("found"), F.expr(f"right(part.gap, {context})").alias("before"))

    rows = reduce(DataFrame.union, [of(kind, *both) for kind, both in patterns.items()])
    read = F.sum(F.col("gap") + F.length("found")).over(Window.partitionBy("doc_id", "kind").orderBy("n"))
    return rows.withColumn("end", read).select("doc_id", "kind", (F.col("end") - F.length("found")).alias("start"), "end", "found", "before")
