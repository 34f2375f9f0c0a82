"""Health teams, specialised services and emergency dispatch centres of the state, decoded.

Each job keeps one output row per delivered row or list entry; a code without a match gives a null
description and never drops or repeats a row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.codes import map_values
from civitas.functions.dates import parse_dmy
from civitas.session import read_table

STATE_CODE = "33"
POPULATIONS = ["quilomb", "assent", "geral", "escola", "pronasci", "indigena", "ribeirinha", "situacao_rua",
               "priv_liberdade", "conflito_lei", "adol_conf_lei"]
PROVIDERS = {"1": "PRÓPRIO", "2": "TERCEIRIZADO", "3": "PRÓPRIO E TERCEIRIZADO"}


def described(df: DataFrame, lists: DataFrame, name: str, code: Column, out: str) -> DataFrame:
    """``df`` with column ``out``: the description of ``code`` in the code list ``name``."""
    entries = lists.where(F.col("tabela") == name).groupBy(F.col("codigo").alias("_code")).agg(F.min("descricao").alias(out))
    return df.join(entries, code == F.col("_code"), "left").drop("_code")


def spelled(name: str, values: dict[str, str]) -> Column:
    """Column ``name`` with its codes spelled out; other values stay."""
    return F.coalesce(map_values(F.col(name), values), F.col(name)).alias(name)


def facility_teams(teams: DataFrame, lists: DataFrame) -> DataFrame:
    """Teams in cities of the state with type, populations served and why and how they were shut."""
    df = teams.where(F.col("co_municipio").cast("string").startswith(STATE_CODE))
    df = described(df, lists, "tipo_equipe", F.col("tp_equipe"), "ds_equipe")
    df = described(df, lists, "motivo_desativacao", F.col("cd_motivo_desativ"), "ds_motivo_desativ")
    return df.select(
        "co_unidade", "competencia", "co_municipio", "co_area", "co_equipe", "seq_equipe", "ds_equipe", "no_referencia",
        *[spelled(f"tp_pop_assist_{p}", {"1": "Sim", "2": "Não"}) for p in POPULATIONS],
        parse_dmy(F.col("dt_ativacao")).alias("dt_ativacao"), parse_dmy(F.col("dt_desativacao")).alias("dt_desativacao"),
        F.when(F.col("cd_motivo_desativ").isNull(), "ATIVA").otherwise(F.col("ds_motivo_desativ")).alias("ds_motivo_desativ"),
        map_values(F.col("cd_tp_desativ").cast("int"), {1: "TEMPORARIA", 2: "DEFINITIVA"}, on_null="ATIVA").alias("ds_tp_desativ"),
        "co_prof_sus_preceptor")


def facility_services(complements: DataFrame, lists: DataFrame) -> DataFrame:
    """One row per listed service of the state's facilities, with service and class described.

    Each service numbers its own classes, so a class is looked up by both codes."""
    df = complements.where(F.col("co_unidade").startswith(STATE_CODE)).select("co_unidade", "competencia", F.inline("servicos"))
    df = described(df, lists, "tbServicoEspecializado", F.col("co_servico"), "ds_servico_especializado")
    df = described(df, lists, "tbClassificacaoServico", F.concat("co_servico", "co_classificacao"), "ds_classificacao_servico")
    return df.select(
        "co_unidade", "competencia", "co_servico", "ds_servico_especializado", "co_classificacao", "ds_classificacao_servico",
        spelled("tp_caracteristica", PROVIDERS), "co_cnpjcpf",
        *[spelled(c, {"1": "SIM", "2": "NÃO"}) for c in ("co_ambulatorial", "co_ambulatorial_sus", "co_hospitalar", "co_hospitalar_sus")])


def dispatch_centres(complements: DataFrame, lists: DataFrame, domains: DataFrame) -> DataFrame:
    """Dispatch centres of the state with a one-line address, telephone and fax.

    Missing parts of the address are empty, and its separators stay."""
    df = complements.where(F.col("co_seq_central").isNotNull() & F.col("co_unidade").startswith(STATE_CODE))
    df = described(df, lists, "tipo_logradouro", F.col("co_tipo_logradouro"), "_type")
    df = described(df, domains, "municipios", F.col("co_municipio_end"), "_city")
    number = F.when(~F.col("nu_numero").isin("SN", "S/N"), F.col("nu_numero"))
    parts = [F.coalesce(c, F.lit("")) for c in (F.col("_type"), F.col("no_logradouro"), number, F.col("no_bairro"), F.col("_city"), F.col("co_cep"))]

    def phone(area: str, own: str) -> Column:
        return F.when(F.coalesce(area, own).isNotNull(), F.concat_ws("", area, own)).alias(own)

    return df.select(
        "co_unidade", "competencia", "co_seq_central", "no_central", "co_subtipo_central",
        F.format_string("%s %s, %s - %s, %s - RJ, %s", *parts).alias("endereco"), "no_complemento", "co_municipio_end",
        phone("nu_ddd_tel", "nu_telefone"), phone("nu_ddd_fax", "nu_fax"), "no_url", "no_e_mail",
        parse_dmy(F.col("dt_ativacao")).alias("dt_ativacao"), parse_dmy(F.col("dt_desativacao")).alias("dt_desativacao"))


def facility_teams_job(spark: SparkSession, base: str) -> DataFrame:
    return facility_teams(read_table(spark, base, "equipes_saude"), read_table(spark, base, "listas_cnes"))


def facility_services_job(spark: SparkSession, base: str) -> DataFrame:
    return facility_services(read_table(spark, base, "complementos_estab"), read_table(spark, base, "listas_cnes"))


def dispatch_centres_job(spark: SparkSession, base: str) -> DataFrame:
    return dispatch_centres(*(read_table(spark, base, t) for t in ("complementos_estab", "listas_cnes", "dominios_cnes")))
