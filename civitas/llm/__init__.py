"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions of DataFrames plus the ``*_job(spark, base)`` wrapper
that applies it to the ``documents`` table. Rows without a ``doc_id`` are left out everywhere,
because results are keyed by it; a null text counts as the empty text.
"""
