"""What contracts were estimated at, next to what their items add up to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.numbers import parse_amount
from civitas.operators.extensions import classify
from civitas.plans.procurement import clean_items
from civitas.session import read_table

ESTIMATE = "valor_total_contratovalor_estimado_para_contratacao_r"
MONEY = "decimal(30,4)"
CLASSES = {"vl_produtos": 1, "vl_servicos": 2, "vl_despesas": 3, "vl_sem_classe": None}


def contract_item_values(contracts: DataFrame, items: DataFrame, rules: DataFrame) -> DataFrame:
    """Each contract's estimate, and the value of its items in all and by class.

    Lines of both tables are summed up in one aggregation, so a contract needs only one of them. Item
    lines with unreadable quantities are only counted. Without contract lines there is no estimate."""
    typed = clean_items(items)
    value = F.col("qtd") * F.col("vl_unit") + F.col("qtd_aditiv_supr") * F.col("vl_unit_aditiv_supr")
    lines = classify(typed.rows.select("contratacao", "item", value.cast(MONEY).alias("value")), rules, "item", "tp_item")
    parts = (contracts.select("contratacao", parse_amount(F.col(ESTIMATE)).cast(MONEY).alias("estimate"))
             .unionByName(lines.select("contratacao", "value", F.col("tp_item").cast("int").alias("tp_item"), F.lit(True).alias("kept")), allowMissingColumns=True)
             .unionByName(typed.rejects.select("contratacao", F.lit(False).alias("kept")), allowMissingColumns=True))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("value"))), F.lit(0)).cast(MONEY)

    sums = parts.groupBy("contratacao").agg(
        F.sum("estimate").cast(MONEY).alias("vl_estimado"), total(F.col("kept")).alias("vl_itens"),
        *[total(F.col("kept") & F.col("tp_item").eqNullSafe(F.lit(number))).alias(name) for name, number in CLASSES.items()],
        F.count_if("kept").alias("item_lines"), F.count_if(~F.col("kept")).alias("rejected_lines"))
    return sums.select("contratacao", "vl_estimado", "vl_itens", *CLASSES, (F.col("vl_itens") - F.col("vl_estimado")).cast(MONEY).alias("diferenca"),
                       "item_lines", "rejected_lines")


def contract_item_values_job(spark: SparkSession, base: str) -> DataFrame:
    return contract_item_values(*(read_table(spark, base, t) for t in ("contratos", "itens_contratos", "regras_classificacao")))
