"""Crime statistics: police district x quarter totals per offence group.

Inputs: ``delitos`` (count per district, offence and quarter, count as dirty text) and
``grupos_delito`` (many-to-many map of offences to groups).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.numbers import coerce_count
from civitas.operators.relational import pivot_sum, regroup
from civitas.session import new_run_dir, read_table
from civitas.sinks import tables as sink

def counted_facts(facts: DataFrame) -> DataFrame:
    return facts.select("cisp", "typefield", F.col("typefield_tirmestre_ano").alias("trimestre"),
                        coerce_count(F.col("delito")).alias("n"))


def quarter_list(facts: DataFrame) -> list[str]:
    """All quarter labels present, in time order (``T<q>_<yyyy>``); four for each year."""
    labels = facts.select(F.col("typefield_tirmestre_ano").alias("q")).distinct().collect()

    def key(label):
        q, _, year = label.partition("_")
        return (year, q, label)
    return sorted((r["q"] for r in labels if r["q"] is not None), key=key)


def offence_matrix(facts: DataFrame, groups: DataFrame, quarters: list[str] | None = None) -> DataFrame:
    """Wide matrix: one row per (group, district) with facts of the group, one column per quarter
    of the shared list, zero-filled. A fact counts in every group that maps its offence."""
    quarters = quarters or quarter_list(facts)
    grouped = regroup(counted_facts(facts), groups, "typefield", "delito_simples", "delito_agregado")
    return pivot_sum(grouped, ["delito_agregado", "cisp"], "trimestre", "n", quarters)


def crime_matrix(facts: DataFrame, groups: DataFrame, quarters: list[str] | None = None) -> DataFrame:
    """Long form of :func:`offence_matrix`: (group, district, quarter, total) with zeros."""
    quarters = quarters or quarter_list(facts)
    wide = offence_matrix(facts, groups, quarters)
    long = wide.unpivot(["delito_agregado", "cisp"], quarters, "trimestre", "total")
    return long.select("delito_agregado", "cisp", "trimestre", F.col("total").cast("bigint"))


def write_group_matrices(facts: DataFrame, groups: DataFrame, path: str, quarters: list[str] | None = None) -> None:
    """One semicolon-delimited file per offence group: districts as rows, quarters as columns."""
    sink.write_per_group(offence_matrix(facts, groups, quarters), "delito_agregado", path)


def offence_quarter_totals(facts: DataFrame) -> DataFrame:
    """Total count, fact rows and distinct districts per offence and quarter."""
    return counted_facts(facts).groupBy("typefield", "trimestre").agg(
        F.sum("n").cast("bigint").alias("total"), F.count(F.lit(1)).alias("fact_rows"),
        F.countDistinct("cisp").alias("districts"))


def crime_matrix_job(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    facts, groups = read_table(spark, base, "delitos"), read_table(spark, base, "grupos_delito")
    quarters = quarter_list(facts)
    if not quarters:  # no facts, no matrix
        return facts.select(F.lit("").alias("delito_agregado"), "cisp", F.lit("").alias("trimestre"),
                            F.lit(0).cast("bigint").alias("total")).limit(0)
    write_group_matrices(facts, groups, output or new_run_dir(spark, "crime_matrix"), quarters)
    return crime_matrix(facts, groups, quarters)


def offence_quarter_totals_job(spark: SparkSession, base: str) -> DataFrame:
    return offence_quarter_totals(read_table(spark, base, "delitos"))
