"""Decoders for the other monthly registry files (agreements, waste collection, installations,
services and staff). Each takes the file's rows and its code-list files as DataFrames, read for
example with ``civitas.sources.delimited.read_delimited(spark, path, sep=";")`` and lower-case
column names; rows of other states are dropped by the facility code prefix (the state's code).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.functions.codes import INSTALLATION_SETTINGS, INSTALLATION_SUBTYPES, map_values
from civitas.functions.text import replace_text
from civitas.operators.relational import filter_prefix, lookup

STATE_PREFIX = "33"


def _as_long(df: DataFrame, *cols) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("string").try_cast("bigint") for c in cols})


def facility_agreements(rows: DataFrame, care_types: DataFrame, payers: DataFrame) -> DataFrame:
    """Care type and payer agreement per facility of the state."""
    df = _as_long(filter_prefix(rows, "co_unidade", STATE_PREFIX), "co_atendimento_prestado", "co_convenio")
    df = lookup(df, _as_long(care_types, "co_atendimento_prestado"), "co_atendimento_prestado", ["ds_atendimento_prestado"])
    df = lookup(df, _as_long(payers, "co_convenio"), "co_convenio", ["ds_convenio"])
    return df.select("co_unidade", "co_atendimento_prestado", "ds_atendimento_prestado", "co_convenio", "ds_convenio")


def facility_waste(rows: DataFrame, waste_types: DataFrame) -> DataFrame:
    """Selective waste-collection types per facility of the state."""
    df = _as_long(filter_prefix(rows, "co_unidade", STATE_PREFIX), "co_coleta_rejeito")
    df = lookup(df, _as_long(waste_types, "co_coleta_rejeito"), "co_coleta_rejeito", ["ds_coleta_rejeito"])
    return df.select("co_unidade", "co_coleta_rejeito", "ds_coleta_rejeito")


def facility_installations(rows: DataFrame, installations: DataFrame, public_flag: DataFrame) -> DataFrame:
    """Rooms per facility of the state with type, subtype, setting and the public flag of the
    facility (``tp_sus`` from beds and equipment, ``Não`` when the facility has none)."""
    df = _as_long(filter_prefix(rows, "co_unidade", STATE_PREFIX), "co_instalacao", "qt_instalacao", "nu_leitos")
    dim = _as_long(installations, "co_instalacao", "co_subtipo_instalacao", "tp_instalacao")
    df = lookup(df, dim, "co_instalacao", ["ds_instalacao", "co_subtipo_instalacao", "tp_instalacao"])
    flag = public_flag.groupBy("co_unidade").agg(F.max(F.col("tp_sus") == "Sim").alias("_pub"))
    df = df.join(flag, "co_unidade", "left")
    return df.select(
        "co_unidade", "co_subtipo_instalacao",
        map_values(F.col("co_subtipo_instalacao"), INSTALLATION_SUBTYPES).alias("ds_subtipo_instalacao"),
        "tp_instalacao", map_values(F.col("tp_instalacao"), INSTALLATION_SETTINGS).alias("ds_tp_instalacao"),
        "co_instalacao", "ds_instalacao", "qt_instalacao", "nu_leitos",
        F.when(F.col("_pub"), F.lit("Sim")).otherwise(F.lit("Não")).alias("tp_sus"))


# Own / outsourced characteristic of a service (TP_CARACTERISTICA) spelled out.
SERVICE_CHARACTERISTIC_RULES = [("^1$", "PROPRIO", True), ("^2$", "TERCEIRIZADO", True)]
YES_NO_RULES = [("^S$", "SIM", True), ("^N$", "NAO", True)]


def facility_services(rows: DataFrame, services: DataFrame, classifications: DataFrame) -> DataFrame:
    """Specialised services per facility of the state with service and classification names; the
    classification is looked up by (service, classification), both codes, so equal classification
    codes of different services never mix. Flags are spelled out and upper-cased."""
    df = _as_long(filter_prefix(rows, "co_unidade", STATE_PREFIX), "co_servico", "co_classificacao")
    df = lookup(df, _as_long(services, "co_servico_especializado"), "co_servico", ["ds_servico_especializado"],
                dim_on="co_servico_especializado")
    cls = _as_long(classifications, "co_servico_especializado", "co_classificacao_servico")
    df = lookup(df, cls, ["co_servico", "co_classificacao"], ["ds_classificacao_servico"],
                dim_on=["co_servico_especializado", "co_classificacao_servico"])
    flags = ["co_ambulatorial", "co_ambulatorial_sus", "co_hospitalar", "co_hospitalar_sus"]
    return df.select(
        "co_unidade", "co_servico", F.upper("ds_servico_especializado").alias("ds_servico_especializado"),
        "co_classificacao", F.upper("ds_classificacao_servico").alias("ds_classificacao_servico"),
        F.upper(replace_text(F.col("tp_caracteristica"), SERVICE_CHARACTERISTIC_RULES)).alias("tp_caracteristica"),
        "co_cnpjcpf", *[F.upper(replace_text(F.upper(F.col(c)), YES_NO_RULES)).alias(c) for c in flags])
