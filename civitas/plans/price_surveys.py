"""Fuel price surveys: published price series filtered to the state and products, appended by week.

Three datasets: the station price history (delimited text, decimal comma), the weekly survey by
city and the weekly distribution prices (spreadsheets with the header a few rows down).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.functions.dates import parse_dmy
from civitas.functions.text import normalize_label
from civitas.operators.incremental import rows_after_mark
from civitas.operators.relational import filter_allowed
from civitas.sinks import tables as sink

# Filters of each dataset: state and products kept (as published).
FILTERS = {
    "station_history": {"estado_sigla": ["RJ"], "produto": ["GASOLINA", "ETANOL"]},
    "weekly_city": {"estado": ["RIO DE JANEIRO"], "produto": ["GASOLINA COMUM", "ETANOL HIDRATADO"]},
    "distribution": {"estado": ["RIO DE JANEIRO"], "produto": ["GASOLINA C COMUM", "ETANOL HIDRATADO COMUM"]},
}
# Date column that orders each dataset's weeks.
WEEK_COLUMNS = {"station_history": "data_da_coleta", "weekly_city": "data_inicial", "distribution": "data_inicial"}


def _as_date(c):
    """Dates in either day-first text or ISO ``yyyy-mm-dd`` text."""
    return F.coalesce(parse_dmy(c), F.try_to_date(c, "yyyy-MM-dd"))


def filtered(df: DataFrame, dataset: str, filters: dict = FILTERS) -> DataFrame:
    """Rows of the dataset's state and products, compared after accent and case folding."""
    allowed = {c: [v.upper() for v in vals] for c, vals in filters[dataset].items()}
    keyed = df
    for c in allowed:
        keyed = keyed.withColumn(f"_{c}", normalize_label(F.col(c)))
    out = filter_allowed(keyed, {f"_{c}": v for c, v in allowed.items()})
    return out.drop(*[f"_{c}" for c in allowed])


def load_price_surveys(datasets: dict, stored: dict | None = None, filters: dict = FILTERS) -> dict:
    """New rows of each dataset: filtered by state and product, and only weeks after the latest
    week already stored for that dataset. Week columns are parsed to dates; other values stay text."""
    stored = stored or {}
    out = {}
    for name, df in datasets.items():
        week = WEEK_COLUMNS[name]
        rows = filtered(df, name, filters).withColumn(week, _as_date(F.col(week)))
        out[name] = rows_after_mark(rows, week, stored=stored.get(name))
    return out


def add_price_surveys(datasets: dict, target: str, run_ts: dt.datetime, filters: dict = FILTERS) -> DataFrame:
    """Append the new weeks of every dataset to its table below ``target``, in one commit.

    The latest week stored of a dataset is its mark; datasets need not be equally far. Returns the
    number of stored rows per dataset and week."""
    from civitas.plans.procurement import new_load_id

    spark = next(iter(datasets.values())).sparkSession
    stored = {name: sink.read_together(spark, target, name) for name in datasets}
    sink.publish_together(load_price_surveys(datasets, stored, filters), target, new_load_id(run_ts))
    weeks = [sink.read_together(spark, target, name).groupBy(F.col(WEEK_COLUMNS[name]).alias("week")).count()
             .select(F.lit(name).alias("dataset"), "week", F.col("count").alias("rows")) for name in datasets]
    return reduce(DataFrame.union, weeks)
