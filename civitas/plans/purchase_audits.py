"""Audits of purchases: awards that may have been split to avoid bidding, and a profile per supplier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions.dates import dmy_is_bad, parse_dmy
from civitas.functions.hashing import row_digest
from civitas.functions.numbers import parse_amount
from civitas.functions.text import digits_only, is_blank
from civitas.plans.contract_values import ESTIMATE, MONEY
from civitas.plans.procurement import CONTRACT_DATES, failed_quality_checks
from civitas.session import read_table

#: Direct awards up to this value need no bidding; days between purchases of one run at most.
LIMIT, DAYS = 50_000, 30
WITHOUT_BIDDING = ("DISPENSA", "INEXIGIBILIDADE")


def folded(name: str) -> Column:
    """A text without outer spaces, in upper case; null if nothing is left."""
    return F.nullif(F.upper(F.trim(name)), F.lit(""))


def distinct_lines(stage: DataFrame, **columns: Column) -> DataFrame:
    """The given ``columns`` of the contract lines that have a tax id (``cpf_cnpj``, digits only), and how
    many ``copies`` of a line were delivered; lines that differ only in id and extraction time are copies."""
    content = [F.col(c) for c in stage.columns if c not in ("id", "dt_extracao")]
    values = F.struct(F.nullif(digits_only(F.col("cpfcnpj")), F.lit("")).alias("cpf_cnpj"), *[c.alias(name) for name, c in columns.items()])
    lines = stage.select(row_digest(content).alias("digest"), values.alias("line")).where("line.cpf_cnpj IS NOT NULL")
    return lines.groupBy("digest").agg(F.min("line").alias("line"), F.count("digest").alias("copies")).select("line.*", "copies")


def split_purchases(stage: DataFrame) -> DataFrame:
    """Runs of small direct awards by one agency to one supplier that together exceed the limit.

    Lines of one contract are one purchase. A purchase at most 30 days after the one before continues
    its run. The lines are added up to purchases before these are put in order."""
    readable = [~dmy_is_bad(F.col(c)) for c in CONTRACT_DATES]
    direct = stage.where((folded("tipo_de_aquisicao") == "DISPENSA") & ~is_blank(F.col("unidade")) & readable[0] & readable[1] & readable[2])
    lines = distinct_lines(direct, contratacao=F.col("contratacao"), orgao=folded("unidade"), day=parse_dmy(F.col("data_contratacao")),
                           value=parse_amount(F.col(ESTIMATE))).where("day IS NOT NULL")
    parties = ["orgao", "cpf_cnpj"]
    purchases = (lines.groupBy("contratacao", *parties).agg(F.min("day").alias("day"), F.sum("value").alias("value"))
                 .where((F.col("value") > 0) & (F.col("value") <= LIMIT)))
    by_day = Window.partitionBy(*parties).orderBy("day", "contratacao")
    starts = F.coalesce(F.date_diff("day", F.lag("day").over(by_day)) > DAYS, F.lit(True))
    runs = purchases.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(by_day)).groupBy(*parties, "run").agg(
        F.min("day").alias("dt_primeira"), F.max("day").alias("dt_ultima"), F.count("day").alias("purchases"), F.sum("value").cast(MONEY).alias("vl_total"))
    return runs.where(F.col("vl_total") > LIMIT).drop("run")


def supplier_audit_profile(stage: DataFrame) -> DataFrame:
    """One row per supplier: contracts, agencies, money paid and its part without bidding, copied and faulty
    lines, and suspected split purchases. Copies of a line count once, except in ``duplicate_lines``."""
    lines = distinct_lines(stage, name=F.when(~is_blank(F.col("fornecedor")), F.col("fornecedor")), contratacao=F.col("contratacao"), agency=folded("unidade"),
                           paid=parse_amount(F.col("valor_total_pago_r")), direct=F.coalesce(folded("tipo_de_aquisicao").isin(*WITHOUT_BIDDING), F.lit(False)),
                           faulty=F.size(failed_quality_checks()) > 0)
    profile = lines.groupBy("cpf_cnpj").agg(
        F.min("name").alias("fornecedor"), F.countDistinct("contratacao").alias("contracts"), F.countDistinct("agency").alias("agencies"),
        F.sum("paid").cast(MONEY).alias("vl_pago"), F.coalesce(F.sum(F.when(F.col("direct"), F.col("paid"))), F.lit(0)).cast(MONEY).alias("vl_sem_licitacao"),
        F.sum(F.col("copies") - 1).alias("duplicate_lines"), F.count_if("faulty").alias("failed_lines"))
    split = split_purchases(stage).groupBy("cpf_cnpj").agg(F.count("orgao").alias("split_runs"), F.sum("vl_total").alias("vl_split"))
    return profile.join(split, "cpf_cnpj", "left").withColumns({
        "split_runs": F.coalesce("split_runs", F.lit(0)), "vl_split": F.coalesce("vl_split", F.lit(0)).cast(MONEY)})


def split_purchases_job(spark: SparkSession, base: str) -> DataFrame:
    return split_purchases(read_table(spark, base, "contratos"))


def supplier_audit_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return supplier_audit_profile(read_table(spark, base, "contratos"))
