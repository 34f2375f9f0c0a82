"""civitas: Spark jobs that turn raw public-sector extracts into clean, analysis-ready tables.

Layout:

- ``functions``  Column -> Column helpers (Brazilian numbers and dates, text folding, code lists, hashes).
- ``operators``  DataFrame -> DataFrame building blocks (lookups, first-per-key, gap-free ids,
  pivots, quality checks, incremental loads, rule classification).
- ``sources``    Readers for delimited, fixed-width, spreadsheet, archive and feature-JSON inputs.
- ``sinks``      Writers: delimited export, per-group files, versioned replace / append / insert-missing.
- ``plans``      The jobs of each domain (procurement, health registry, fuel stations, price surveys,
  crime statistics, birth-registration surveys), each a function of DataFrames.
- ``streaming``  Structured Streaming ingest that handles each arriving record once.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside tasks (pandas UDFs, per-file readers) travel with the
# task by value, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
