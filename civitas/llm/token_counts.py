"""Exact token counts of every prefix of a text, for truncation and budget questions.

``prefix_counts`` stores with each document how every character changes the token count. From that
table the count of any prefix, and the longest prefix within a budget, are sums; nothing is encoded
again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from civitas.llm.bpe import PrefixCounter
from civitas.llm.corpus import documents, texts, tokenizer_json

#: Documents whose tables a task sends on together.
AT_ONCE = 500


def prefix_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_chars``, ``n_tokens`` and ``changes`` of each document.

    ``changes`` holds one signed byte per character: the tokens of the prefix that ends there, less
    those of the prefix before. ``tokenizer`` is the content of a byte-level BPE definition. Strings
    of special tokens in a text count as those tokens. An empty or null text has no tokens; repeated
    rows are counted each on its own; other columns are ignored."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PrefixCounter(definition.value)
        for batch in batches:
            for at in range(0, len(batch), AT_ONCE):
                rows = batch[at : at + AT_ONCE]
                changes = [counter.prefixes(text) for text in rows.text]
                yield pd.DataFrame({
                    "doc_id": rows.doc_id,
                    "n_bytes": [len(t.encode()) for t in rows.text],
                    "n_chars": [len(c) for c in changes],
                    "n_tokens": [int(np.frombuffer(c, "i1").sum(dtype=np.int64)) for c in changes],
                    "changes": changes,
                })

    return texts(docs).mapInPandas(count, "doc_id long, n_bytes long, n_chars long, n_tokens long, changes binary")


@F.pandas_udf(LongType())
def tokens_before(changes: pd.Series, chars: pd.Series) -> pd.Series:
    """Tokens of the first ``chars`` characters."""
    return pd.Series([int(np.frombuffer(c, "i1")[:n].sum(dtype=np.int64)) for c, n in zip(changes, chars)])


@F.pandas_udf(LongType())
def chars_within(changes: pd.Series, budget: pd.Series) -> pd.Series:
    """Length in characters of the longest prefix of at most ``budget`` tokens."""
    out = []
    for c, most in zip(changes, budget):
        fits = np.flatnonzero(np.frombuffer(c, "i1").cumsum(dtype=np.int64) <= most)
        out.append(int(fits[-1]) + 1 if len(fits) else 0)
    return pd.Series(out)


def token_counts_job(spark: SparkSession, base: str, limit: int = 512, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    counts = prefix_counts(documents(spark, base), tokenizer_json(tokenizers))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
