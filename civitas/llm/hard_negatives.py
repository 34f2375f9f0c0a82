"""Hard negatives for contrastive training: rows of other labels that are nearly as close to an anchor
as its positives.

Exact search by the threshold algorithm. Rows are dealt into blocks, and every block keeps a list of its
rows for each dimension, sorted by their entry. The lists are read from their ends inwards. An anchor
profits most from large entries where its own entry is positive and from small ones where it is
negative, so its sign says which end counts. Each row met for the first time is scored in full. The
entries reached last bound the score of every row not met yet; once that bound lies strictly below
the last place of each result, an anchor is done. Anchors are searched many at a time: both ends of the
lists are read, and a step scores its new rows for all anchors in one matrix product.

Only results leave a block. They are merged by Spark, so no task holds more than one block of rows
and one block of anchors, whatever the label or the size of the table."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.llm.corpus import stored
from civitas.llm.vectors import complete_vectors, embeddings, matrix
from civitas.llm.whitening import exact_products

POSITIVES, NEGATIVES = 5, 3
#: A hard negative has at least and at most this percentage of the positive's score.
LEAST, MOST = 50, 95
#: An entry c is used as the whole number floor(SCALE * c).
SCALE = 256
#: Most rows, or anchors, that a task is given at a time on average, and fewest rows worth a block of their own.
BLOCK, SMALL_BLOCK = 32_768, 1024
#: Anchors searched together.
TOGETHER = 256
#: The first step reads this share of each list; each further step reads four times as far.
FIRST_STEP = 1 / 1024


class Block:
    """Rows with a sorted list for each dimension. ``scored`` counts the scores computed."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, entries: np.ndarray):
        self.ids, self.labels, self.entries, self.scored = ids, labels, entries, 0
        order = np.argsort(entries.T, axis=1, kind="stable")
        self.lists = np.take_along_axis(entries.T, order, axis=1)
        # how far from the nearer end of a list each row stands, at the least
        from_end = np.minimum(np.arange(len(ids)), np.arange(len(ids))[::-1])
        met = from_end.copy() + len(ids)
        for rows in order:
            met[rows] = np.minimum(met[rows], from_end)
        self.by_depth = np.argsort(met, kind="stable")
        self.depths = met[self.by_depth]

    def steps(self) -> Iterator[tuple[int, np.ndarray]]:
        """Depth read in every list, and the rows first met on the way there, until all are met."""
        read, depth = 0, max(1, int(len(self.ids) * FIRST_STEP))
        while read < len(self.ids):
            until = int(np.searchsorted(self.depths, depth))
            yield depth, self.by_depth[read:until]
            read, depth = until, 4 * depth

    def bounds(self, anchors: np.ndarray, depth: int) -> np.ndarray:
        """The most that a row not met down to ``depth`` can score with each anchor."""
        last = len(self.ids) - 1
        low, high = self.lists[:, min(depth, last)], self.lists[:, max(last - depth, 0)]
        return exact_products(np.maximum(anchors, 0), high) + exact_products(np.minimum(anchors, 0), low)

    def search(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray,
               same_label: bool, places: int) -> Iterator[tuple[int, int, int, int]]:
        """The best ``places`` rows for each anchor and each of its windows of scores (``low`` to ``high``,
        a column for each window), as (anchor's id, window, row's id, score). Ties go to the smaller id."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(ids)
        least, running = low.min(axis=1), np.arange(len(ids))

        def windows(anchor: int) -> Iterator[tuple[int, slice]]:
            falling = -found[anchor][1]
            for window in np.flatnonzero(low[anchor] <= high[anchor]):
                start = np.searchsorted(falling, -high[anchor, window])
                end = np.searchsorted(falling, -low[anchor, window], side="right")
                yield window, slice(start, min(end, start + places))

        for depth, rows in self.steps():
            scores = exact_products(anchors[running], self.entries[rows].T)
            self.scored += scores.size
            still = []
            for anchor, row_scores, bound in zip(running, scores, self.bounds(anchors[running], depth)):
                near = np.flatnonzero(row_scores >= least[anchor])
                near_rows = rows[near]
                fits = ((self.labels[near_rows] == labels[anchor]) == same_label) & (self.ids[near_rows] != ids[anchor])
                new = np.r_[found[anchor][0], near_rows[fits]]
                new_scores = np.r_[found[anchor][1], row_scores[near[fits]]]
                order = np.lexsort((self.ids[new], -new_scores))
                found[anchor] = new[order], new_scores[order]
                kept, bars = np.zeros(len(new), bool), []
                for window, best in windows(anchor):
                    kept[best] = True
                    full = best.stop - best.start == places
                    bars.append(found[anchor][1][best.stop - 1] if full else low[anchor, window])
                found[anchor] = found[anchor][0][kept], found[anchor][1][kept]
                least[anchor] = min(bars, default=0)
                if any(bound >= bar for bar in bars):
                    still.append(anchor)
            running = np.array(still, int)
            if not still:
                break
        for anchor in range(len(ids)):
            for window, best in windows(anchor):
                for row, score in zip(found[anchor][0][best], found[anchor][1][best]):
                    yield ids[anchor], window, self.ids[row], score


def one_row_per_id(part: pd.DataFrame) -> pd.DataFrame:
    """Of rows with one id the one with the smallest label, then vector."""
    if part["vec_id"].is_unique:
        return part
    return part.assign(entries=part["embedding"].map(tuple)).sort_values(["label", "entries"]).drop_duplicates("vec_id")


def search_blocks(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], same_label: bool, places: int) -> DataFrame:
    """The best ``places`` rows for each window of each anchor: anchor_id, window, row_id, score, rank.

    ``anchors`` have the columns of ``rows`` and arrays ``low`` and ``high`` with the limits of their
    windows. ``blocks`` are the numbers of blocks of rows and of anchors; each pair is one group."""
    row_blocks, anchor_blocks = blocks

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def find(row_part: pd.DataFrame, anchor_part: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(row_part) and len(anchor_part):
            def columns(part: pd.DataFrame):
                entries = np.floor(matrix(part["embedding"]).astype(float) * SCALE).astype(np.int64)
                return part["vec_id"].to_numpy(), part["label"].to_numpy(), entries

            rows, part = Block(*columns(one_row_per_id(row_part))), one_row_per_id(anchor_part)
            for start in range(0, len(part), TOGETHER):
                some = part.iloc[start:start + TOGETHER]
                found += rows.search(*columns(some), matrix(some["low"]).copy(), matrix(some["high"]), same_label, places)
        return pd.DataFrame(found, columns=["anchor_id", "window", "row_id", "score"], dtype="int64")

    left = rows.select("*", block(row_blocks).alias("row_block"), every(anchor_blocks).alias("anchor_block"))
    # both sides come from one table, so the anchors' columns get an identity of their own
    right = anchors.select(*[F.col(c).alias(c) for c in anchors.columns], block(anchor_blocks).alias("anchor_block"), every(row_blocks).alias("row_block"))
    found = (left.groupBy("row_block", "anchor_block").cogroup(right.groupBy("row_block", "anchor_block"))
             .applyInPandas(find, "anchor_id long, window int, row_id long, score long"))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)


def mine(df: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives of the anchors: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    An anchor's positives are the 5 best other rows of its label. For each of them, the up to 3 best
    rows of other labels follow that score 50 to 95 percent as high; ranks start at 1. Scores are
    inner products of the vectors as whole numbers; ties go to the smaller id. Rows without id or
    label, and vectors that are null or have null or non-finite entries, take no part. Of rows with
    one id only one takes part, that with the smallest label, then vector. Without anchors, or rows
    to compare with, there are no results."""
    rows = complete_vectors(df).where("label IS NOT NULL")
    anchors = rows.where(is_anchor)
    sizes = rows.agg(F.count("vec_id"), F.count_if(is_anchor)).first()
    spread = min(df.sparkSession.sparkContext.defaultParallelism, math.ceil(sizes[0] / SMALL_BLOCK))
    blocks = max(math.ceil(sizes[0] / BLOCK), spread, 1), max(math.ceil(sizes[1] / BLOCK), 1)
    anything = [F.array(F.lit(limit).cast("long")).alias(name) for name, limit in (("low", -(2**62)), ("high", 2**62))]
    positives = stored(search_blocks(rows, anchors.select("*", *anything), blocks, True, POSITIVES)
                       .select("anchor_id", "rank", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # LEAST * positive <= 100 * negative <= MOST * positive, in whole numbers
    windows = (positives.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "positive_score"))).alias("w"))
               .select(F.col("anchor_id").alias("vec_id"), F.transform("w", lambda w: F.ceil(w["positive_score"] * LEAST / 100)).alias("low"),
                       F.transform("w", lambda w: F.floor(w["positive_score"] * MOST / 100)).alias("high")))
    # anchors with few positives have fewer windows than others; windows from 1 to 0 hold nothing
    fill = [F.concat(F.col(name), F.array_repeat(F.lit(value).cast("long"), POSITIVES - F.size(name))).alias(name) for name, value in (("low", 1), ("high", 0))]
    windows = windows.select("vec_id", *fill)
    nearest = search_blocks(rows, anchors.join(windows, "vec_id"), blocks, False, NEGATIVES)
    negatives = nearest.select("anchor_id", (F.col("window") + 1).alias("place"), "rank", F.col("row_id").alias("negative_id"),
                               F.col("score").alias("negative_score"))
    return (negatives.join(positives.withColumnRenamed("rank", "place"), ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def hard_negatives_job(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives of every fiftieth row. The label of every seventh row is moved on by one, so that
    rows of one label do not all lie together."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine(embeddings(spark, base).withColumn("label", moved), F.col("vec_id") % 50 == 0)
