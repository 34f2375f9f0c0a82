"""State procurement: typed contracts and items, contract summary, item classes, gates and alerts.

Inputs are the stage tables of the procurement export (text as delivered):

- ``contratos``: one row per contract x agency x supplier line.
- ``itens_contratos``: one row per item line of a contract.
- ``regras_classificacao``: ranked item-classification rules.

Every function takes and returns DataFrames; ``*_job(spark, base)`` functions read the stage tables
from folder ``base`` and are what a scheduler runs.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections import namedtuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.functions.dates import dmy_is_bad, month_start, parse_dmy
from civitas.functions.hashing import row_checksum, row_digest, table_fingerprint
from civitas.functions.numbers import (MONEY, finite_ratio, parse_amount, parse_decimal,
                                       parse_quantity, quantity_status)
from civitas.functions.text import blank_to_null, digits_only, is_blank, normalize_text
from civitas.operators.extensions import classify, score_with_profile
from civitas.operators.incremental import append_unseen, detect_changes, with_checksum
from civitas.operators.quality import failed_checks
from civitas.operators.relational import extract_dimension
from civitas.session import cut_lineage, new_run_dir, read_table
from civitas.sinks import tables as sink

Cleaned = namedtuple("Cleaned", ["rows", "rejects"])

# Stage column -> typed column of the contract lines.
CONTRACT_COLUMNS = {
    "id": "id",
    "contratacao": "contratacao",
    "status_contratacao": "status",
    "data_contratacao": "dt_contratacao",
    "unidade": "orgao",
    "processo": "processo",
    "objeto": "objeto",
    "tipo_de_aquisicao": "tipo_aquisicao",
    "criterio_de_julgamento": "criterio_julgamento",
    "data_inicio_vigencia": "dt_inicio",
    "data_fim_vigencia": "dt_fim",
    "fornecedor": "fornecedor",
    "cpfcnpj": "cpf_cnpj",
    "valor_total_contratovalor_estimado_para_contratacao_r": "vl_estimado",
    "valor_total_empenhado_r": "vl_empenhado",
    "valor_total_liquidado_r": "vl_executado",
    "valor_total_pago_r": "vl_pago",
    "dt_extracao": "dt_extracao",
}
CONTRACT_DATES = ("data_contratacao", "data_inicio_vigencia", "data_fim_vigencia")
CONTRACT_AMOUNTS = ("valor_total_contratovalor_estimado_para_contratacao_r", "valor_total_empenhado_r",
                    "valor_total_liquidado_r", "valor_total_pago_r")

ITEM_COLUMNS = {
    "id": "id",
    "contratacao": "contratacao",
    "id_item": "id_item",
    "item": "item",
    "qtde_original": "qtd",
    "vl_unitoriginal": "vl_unit",
    "total_aditivadasuprimida": "qtd_aditiv_supr",
    "vl_unitaditivadosuprimido": "vl_unit_aditiv_supr",
    "dt_extracao": "dt_extracao",
}
ITEM_QUANTITIES = ("qtde_original", "total_aditivadasuprimida")
ITEM_PRICES = ("vl_unitoriginal", "vl_unitaditivadosuprimido")

SUMMARY_COLUMNS = [
    "contratacao", "orgao", "fornecedor", "count_contratacao", "count_orgao", "count_fornecedor",
    "vl_estimado_soma", "vl_empenhado_soma", "vl_executado_soma", "vl_pago_soma",
    "perc_vl_pago_vl_executado", "perc_vl_executado_vl_empenhado", "perc_vl_empenhado_vl_estimado",
    "perc_vl_pago_vl_estimado",
]


def new_load_id(run_ts: dt.datetime) -> str:
    """Load ids sort by run time, then by the time they were made."""
    return f"{run_ts:%Y%m%d%H%M%S%f}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


# ---------------------------------------------------------------- typing


def _typed_contract_columns(stage: DataFrame):
    out = []
    for src, dst in CONTRACT_COLUMNS.items():
        c = F.col(src)
        if src in CONTRACT_DATES:
            c = parse_dmy(c)
        elif src in CONTRACT_AMOUNTS:
            c = parse_amount(c)
        elif src == "dt_extracao":
            c = c.cast("timestamp")
        elif src != "id":
            c = blank_to_null(c)
        out.append(c.alias(dst))
    return out


def clean_contracts(stage: DataFrame) -> Cleaned:
    """Typed contract lines and the lines whose dates cannot be parsed.

    Text: null, empty or blank becomes null, else kept as delivered. Dates are day-first
    ``d/m/yyyy``; a present date that does not parse (other shapes, impossible days) sends the
    line to the rejects with the failing columns as reasons. Amounts: null-like text (blank,
    ``-``, ``NaN``) is 0, else Brazilian decimals. Repeated lines stay. Adds ``checksumid`` (over the
    typed values) and ``un_objeto`` (accent- and punctuation-free object text)."""
    checks = [(f"bad_{c}", dmy_is_bad(F.col(c))) for c in CONTRACT_DATES]
    tagged = stage.withColumn("_reasons", failed_checks(checks))
    typed_cols = _typed_contract_columns(stage)
    typed = tagged.where(F.size("_reasons") == 0).select(*typed_cols)
    value_cols = [F.col(c) for c in CONTRACT_COLUMNS.values() if c not in ("id", "dt_extracao")]
    typed = typed.withColumn("checksumid", row_checksum(value_cols)) \
                 .withColumn("un_objeto", normalize_text(F.col("objeto")))
    rejects = tagged.where(F.size("_reasons") > 0).withColumnRenamed("_reasons", "reasons")
    return Cleaned(typed, rejects)


def clean_items(stage: DataFrame) -> Cleaned:
    """Typed contract item lines and the lines whose quantities cannot be read.

    Quantities: null, blank or ``-`` are 0; comma is the decimal point; text with more than one dot
    or that is not a number is rejected; the value is rounded half to even. Unit prices are
    Brazilian decimals with null-like text as 0. Adds ``checksumid`` and ``un_item``."""
    checks = [(f"{c}_{kind}", quantity_status(F.col(c)) == kind)
              for c in ITEM_QUANTITIES for kind in ("more_than_one_dot", "not_a_number")]
    tagged = stage.withColumn("_reasons", failed_checks(checks))
    cols = []
    for src, dst in ITEM_COLUMNS.items():
        c = F.col(src)
        if src in ITEM_QUANTITIES:
            c = parse_quantity(c)
        elif src in ITEM_PRICES:
            c = parse_amount(c)
        elif src == "dt_extracao":
            c = c.cast("timestamp")
        elif src != "id":
            c = blank_to_null(c)
        cols.append(c.alias(dst))
    typed = tagged.where(F.size("_reasons") == 0).select(*cols)
    value_cols = [F.col(c) for c in ITEM_COLUMNS.values() if c not in ("id", "dt_extracao")]
    typed = typed.withColumn("checksumid", row_checksum(value_cols)) \
                 .withColumn("un_item", normalize_text(F.col("item")))
    rejects = tagged.where(F.size("_reasons") > 0).withColumnRenamed("_reasons", "reasons")
    return Cleaned(typed, rejects)


CONTRACT_OUT = list(CONTRACT_COLUMNS.values())
ITEM_OUT = list(ITEM_COLUMNS.values())


# ---------------------------------------------------------------- summary


def _summary_lines(stage: DataFrame) -> DataFrame:
    return stage.select(
        "contratacao",
        blank_to_null(F.col("unidade")).alias("orgao"),
        blank_to_null(F.col("fornecedor")).alias("fornecedor"),
        *[parse_amount(F.col(src)).alias(dst) for src, dst in zip(
            CONTRACT_AMOUNTS, ("vl_estimado", "vl_empenhado", "vl_executado", "vl_pago"))])


def contract_summary(stage: DataFrame) -> DataFrame:
    """Per contract, agency and supplier: line counts, amount sums and spending percentages.

    Grain: for each contract, every pair of its distinct agencies and distinct suppliers (a null
    agency or supplier stands in when a contract has none), even pairs never on one line. Sums and
    ``count_contratacao`` cover the whole contract and repeat on each of its rows, so the table
    must not be summed across rows. ``perc_a_b = 100 * sum(a) / sum(b)``; x/0 is -1 and 0/0 is 0.

    Plan: one scan and one grouping-sets aggregation computes the per-contract totals, the
    per-(contract, agency) and the per-(contract, supplier) counts together, combined map-side
    (a hot contract shrinks to its distinct agencies and suppliers before the shuffle), and is
    checkpointed. The pairs come from equi-joins of that small aggregate on the contract: nothing
    gathers a contract's agencies or suppliers into one value, and join buffers spill when a
    contract has many."""
    lines = _summary_lines(stage)
    amounts = ["vl_estimado", "vl_empenhado", "vl_executado", "vl_pago"]
    levels = lines.groupingSets([["contratacao"], ["contratacao", "orgao"], ["contratacao", "fornecedor"]],
                                "contratacao", "orgao", "fornecedor").agg(
        F.grouping_id().alias("_level"), F.count(F.lit(1)).alias("n"),
        *[F.sum(a).cast(MONEY).alias(f"{a}_soma") for a in amounts])
    # the aggregate feeds five branches that prune different columns; materialised once in the
    # checkpoint folder, the raw lines are scanned and shuffled a single time
    levels = cut_lineage(levels)
    # grouping_id bits: orgao = 2, fornecedor = 1 (set when the column is aggregated away)
    level = F.col("_level")
    totals = levels.where(level == 3).select(
        "contratacao", F.col("n").alias("count_contratacao"), *[f"{a}_soma" for a in amounts])

    def members(bits: int, column: str, count: str) -> DataFrame:
        # the contract's non-null values with their line counts, or one null member counting 0
        present = levels.where((level == bits) & F.col(column).isNotNull()) \
            .select("contratacao", column, F.col("n").alias(count))
        missing = totals.select("contratacao").join(present.select("contratacao"), "contratacao", "left_anti") \
            .select("contratacao", F.lit(None).cast("string").alias(column), F.lit(0).cast("bigint").alias(count))
        return present.unionByName(missing)

    out = totals.join(members(1, "orgao", "count_orgao"), "contratacao") \
        .join(members(2, "fornecedor", "count_fornecedor"), "contratacao")
    pct = {
        "perc_vl_pago_vl_executado": ("vl_pago_soma", "vl_executado_soma"),
        "perc_vl_executado_vl_empenhado": ("vl_executado_soma", "vl_empenhado_soma"),
        "perc_vl_empenhado_vl_estimado": ("vl_empenhado_soma", "vl_estimado_soma"),
        "perc_vl_pago_vl_estimado": ("vl_pago_soma", "vl_estimado_soma"),
    }
    return out.select(
        "contratacao", "orgao", "fornecedor",
        F.col("count_contratacao").cast("bigint").alias("count_contratacao"),
        F.col("count_orgao").cast("bigint").alias("count_orgao"),
        F.col("count_fornecedor").cast("bigint").alias("count_fornecedor"),
        *[F.col(f"{a}_soma") for a in amounts],
        *[finite_ratio(F.col(n), F.col(d), 100.0).alias(name) for name, (n, d) in pct.items()])


# ---------------------------------------------------------------- items


def items_per_contract(contracts: DataFrame, items: DataFrame) -> DataFrame:
    """Each contract line paired with each item line of its contract (exact ``contratacao``).

    ``itens_por_contrato`` is the number of joined rows with the same (contract, item code); it is
    computed from two aggregates (contract lines per contract x item lines per contract and item)
    rather than a window over the joined rows, so a hot contract never sits whole in one task.
    Contracts without items and items of absent contracts give no row."""
    c = contracts.select(F.col("id").alias("contract_id"), "contratacao")
    i = items.select(F.col("id").alias("item_line_id"), "contratacao", "id_item")
    per_contract = c.groupBy("contratacao").agg(F.count(F.lit(1)).alias("_lines"))
    per_item = i.groupBy("contratacao", "id_item").agg(F.count(F.lit(1)).alias("_items"))
    counts = per_item.join(per_contract, "contratacao", "inner") \
        .select("contratacao", "id_item", (F.col("_lines") * F.col("_items")).alias("itens_por_contrato"))
    keyed = i.join(counts, ["contratacao", "id_item"], "inner")
    pairs = keyed.join(c, "contratacao", "inner")
    return pairs.select(
        "contract_id", "item_line_id", "contratacao", "id_item",
        F.col("itens_por_contrato").cast("bigint").alias("itens_por_contrato"),
        F.concat_ws("-", F.col("contratacao"), F.col("id_item")).alias("contrato_iditem"))


def classify_items(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Class (1 product, 2 service, 3 expense) of each item line from the first matching usable
    rule: authorised, non-blank term, smallest ``ordem`` then ``id``; matching compares the item
    text and the term without accents, in lower case, trimmed, by containment."""
    out = classify(items.select("id", "contratacao", "id_item", "item"), rules, "item", "tp_item")
    return out.select("id", "contratacao", "id_item", F.col("tp_item").cast("int"))


def items_to_classify(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct item texts (exact, non-blank) that no usable rule matches, with their line count.
    Texts are aggregated first, so each distinct text is classified once."""
    texts = (items.where(~is_blank(F.col("item"))).groupBy("item")
             .agg(F.count(F.lit(1)).alias("lines")))
    classified = classify(texts, rules, "item", "_tp")
    return classified.where(F.col("_tp").isNull()).select("item", F.col("lines").cast("bigint"))


def normalize_item_text(items: DataFrame) -> DataFrame:
    """Each distinct non-null item text with its accent- and punctuation-free form ``un_item``."""
    return items.select("item").where(F.col("item").isNotNull()).distinct() \
        .select("item", normalize_text(F.col("item")).alias("un_item"))


def item_unit_price_stats(items: DataFrame) -> DataFrame:
    """Unit-price spread per item code: lines, distinct contracts, min, max, mean and population
    standard deviation of the priced lines (null-like or zero prices left out)."""
    priced = items.select("id_item", "contratacao", parse_decimal(F.col("vl_unitoriginal")).alias("p")) \
        .where(F.col("p").isNotNull() & (F.col("p") != 0)) \
        .withColumn("p", F.col("p").cast("double"))
    return priced.groupBy("id_item").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("contratacao").alias("contracts"),
        F.min("p").alias("min_price"), F.max("p").alias("max_price"),
        F.avg("p").alias("mean_price"), F.stddev_pop("p").alias("stddev_price"))


# ---------------------------------------------------------------- contract reports


def supplier_dimension(stage: DataFrame) -> DataFrame:
    """One supplier name per tax id (digits of ``cpfcnpj``): the smallest usable name in binary
    order, and how many distinct usable names the key carries."""
    keyed = stage.select(digits_only(F.col("cpfcnpj")).alias("cpf_cnpj"), F.col("fornecedor")) \
        .where(F.col("cpf_cnpj").isNotNull() & (F.col("cpf_cnpj") != "") & ~is_blank(F.col("fornecedor")))
    return keyed.groupBy("cpf_cnpj").agg(F.min("fornecedor").alias("fornecedor"),
                                         F.countDistinct("fornecedor").alias("names"))


QUALITY_CHECKS = ("bad_date", "missing_date", "end_before_start", "paid_over_executed",
                  "executed_over_committed", "missing_supplier")


def failed_quality_checks() -> Column:
    """Names of the validity checks that a staged contract line fails, in order."""
    start, end = parse_dmy(F.col("data_inicio_vigencia")), parse_dmy(F.col("data_fim_vigencia"))
    paid, executed = parse_amount(F.col("valor_total_pago_r")), parse_amount(F.col("valor_total_liquidado_r"))
    committed = parse_amount(F.col("valor_total_empenhado_r"))
    checks = [
        ("bad_date", dmy_is_bad(F.col("data_contratacao")) | dmy_is_bad(F.col("data_inicio_vigencia"))
         | dmy_is_bad(F.col("data_fim_vigencia"))),
        ("missing_date", is_blank(F.col("data_contratacao"))),
        ("end_before_start", start.isNotNull() & end.isNotNull() & (end < start)),
        ("paid_over_executed", paid > executed),
        ("executed_over_committed", executed > committed),
        ("missing_supplier", is_blank(F.col("fornecedor"))),
    ]
    return failed_checks(checks)


def contract_quality_checks(stage: DataFrame) -> DataFrame:
    """Contract lines failing at least one validity check, with the failed check names in order:
    bad_date, missing_date, end_before_start, paid_over_executed, executed_over_committed,
    missing_supplier."""
    return stage.select("id", "contratacao", failed_quality_checks().alias("failed")).where(F.size("failed") > 0)


def duplicate_contract_lines(stage: DataFrame) -> DataFrame:
    """Groups of two or more lines with equal content (all columns but ``id`` and ``dt_extracao``,
    nulls equal): smallest id, group size and all ids ascending. Lines are grouped by a SHA-256
    digest of an unambiguous encoding of their content, so only 32 bytes per line shuffle."""
    content = [F.col(c) for c in stage.columns if c not in ("id", "dt_extracao")]
    keyed = stage.select("id", row_digest(content).alias("_digest"))
    groups = keyed.groupBy("_digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
                                          F.array_sort(F.collect_list("id")).alias("ids"))
    return groups.where(F.col("copies") >= 2).select("first_id", "copies", "ids")


def top_suppliers_per_agency(stage: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` suppliers with the largest total paid amount per agency (agency and supplier
    trimmed and upper-cased; ties by supplier text). The rank filter is pushed below the shuffle
    by Spark's window group limit, so each task keeps only its local top ``k``."""
    lines = stage.where(~is_blank(F.col("unidade")) & ~is_blank(F.col("fornecedor"))).select(
        F.upper(F.trim("unidade")).alias("orgao"), F.upper(F.trim("fornecedor")).alias("fornecedor"),
        parse_amount(F.col("valor_total_pago_r")).alias("vl_pago"))
    per_pair = lines.groupBy("orgao", "fornecedor").agg(
        F.sum("vl_pago").cast(MONEY).alias("vl_pago"), F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("orgao").orderBy(F.col("vl_pago").desc(), F.col("fornecedor").asc())
    ranked = per_pair.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("orgao", F.col("rank").cast("int"), "fornecedor", "vl_pago", "lines")


def agency_monthly_spend(stage: DataFrame) -> DataFrame:
    """Committed, executed and paid amounts per agency (trimmed, upper case) and contract month."""
    d = parse_dmy(F.col("data_contratacao"))
    lines = stage.where(d.isNotNull() & ~is_blank(F.col("unidade"))).select(
        F.upper(F.trim("unidade")).alias("orgao"), month_start(d).alias("month"), "contratacao",
        parse_amount(F.col("valor_total_empenhado_r")).alias("vl_empenhado"),
        parse_amount(F.col("valor_total_liquidado_r")).alias("vl_executado"),
        parse_amount(F.col("valor_total_pago_r")).alias("vl_pago"))
    return lines.groupBy("orgao", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("contratacao").alias("contracts"),
        *[F.sum(c).cast(MONEY).alias(c) for c in ("vl_empenhado", "vl_executado", "vl_pago")])


# ---------------------------------------------------------------- gates

LEDGER_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("checked_at", T.TimestampType()),
])


def row_count_status(tables: dict) -> DataFrame:
    """Row count and latest ``dt_extracao`` of each monitored table, one aggregation per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"), F.max("dt_extracao").cast("timestamp").alias("max_extracao"))
             .select(F.lit(name).alias("table_name"), "row_count", "max_extracao") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def change_check(tables: dict, ledger: DataFrame | None, checked_at: dt.datetime):
    """Hourly gate: (status per table with ``row_count_changed``, ledger rows to append).
    No earlier entry means changed; any change means the whole refresh must run."""
    status = detect_changes(row_count_status(tables), ledger, "table_name", "row_count", "row_count_changed")
    status = status.select("table_name", "row_count", "max_extracao", "row_count_changed")
    entries = status.select("table_name", "row_count", F.lit(checked_at).cast("timestamp").alias("checked_at"),
                            "row_count_changed")
    return status, entries


def fingerprint_check(tables: dict, ledger: DataFrame | None, checked_at: dt.datetime):
    """Daily gate: an order-free digest per table compared with its last recorded digest.
    Returns (status with ``checksumid_changed``, ledger rows to append)."""
    parts = [table_fingerprint(df).select(F.lit(name).alias("table_name"), "row_count", "checksumid")
             for name, df in tables.items()]
    current = parts[0]
    for p in parts[1:]:
        current = current.unionByName(p)
    status = detect_changes(current, ledger, "table_name", "checksumid", "checksumid_changed")
    entries = status.withColumn("checked_at", F.lit(checked_at).cast("timestamp"))
    return status, entries


# ---------------------------------------------------------------- other extracts


PURCHASE_COLUMNS = {
    "unidade": "orgao", "id_processo": "id_processo", "processo": "processo", "objeto": "objeto",
    "afastamento": "afastamento", "enquadramento_legal": "enquadr_legal",
    "data_de_aprovacao": "dt_aprovacao", "valor_do_processo_r": "vl_processo",
    "fornecedor_vencedor": "fornecedor", "id_item": "id_item", "item": "item", "qtd": "qtd",
    "unidade_de_medida": "unid", "vl_unitario_r": "vl_unitario",
}


def clean_direct_purchases(stage: DataFrame) -> Cleaned:
    """Typed direct-purchase lines: approval date, whole quantity, process value and unit price,
    accent-free ``un_objeto``, ``un_item`` and ``un_unid``, and a row checksum. Lines with an
    unreadable date or quantity go to the rejects."""
    checks = [("bad_data_de_aprovacao", dmy_is_bad(F.col("data_de_aprovacao"))),
              ("bad_qtd", quantity_status(F.col("qtd")).isNotNull())]
    tagged = stage.withColumn("_reasons", failed_checks(checks))
    cols = []
    for src, dst in PURCHASE_COLUMNS.items():
        c = F.col(src)
        if src == "data_de_aprovacao":
            c = parse_dmy(c)
        elif src in ("valor_do_processo_r", "vl_unitario_r"):
            c = parse_amount(c)
        elif src == "qtd":
            c = parse_quantity(c)
        else:
            c = blank_to_null(c)
        cols.append(c.alias(dst))
    extra = [c for c in ("id", "dt_extracao") if c in stage.columns]
    typed = tagged.where(F.size("_reasons") == 0).select(*extra, *cols)
    typed = (typed.withColumn("checksumid", row_checksum([F.col(c) for c in PURCHASE_COLUMNS.values()]))
             .withColumn("un_objeto", normalize_text(F.col("objeto")))
             .withColumn("un_item", normalize_text(F.col("item")))
             .withColumn("un_unid", normalize_text(F.col("unid"))))
    return Cleaned(typed, tagged.where(F.size("_reasons") > 0).withColumnRenamed("_reasons", "reasons"))


CATALOGUE_IDS = ("id_tipo", "id_familia", "id_classe", "id_artigo", "id_item")
CATALOGUE_TEXTS = ("familia", "classe", "artigo", "descricao_item")


def build_catalogue(stage: DataFrame) -> dict:
    """Typed item catalogue and its dimensions.

    Five integer ids (null or unreadable -> 0, comma decimals rounded half to even), four
    normalized texts, a row checksum, and the family, class and article dimensions (one label per
    id, the smallest)."""
    cols = [F.coalesce(parse_quantity(F.col(c)), F.lit(0)).cast("bigint").alias(c) for c in CATALOGUE_IDS]
    cols += [normalize_text(F.col(c)).alias(c) for c in CATALOGUE_TEXTS]
    typed = stage.select(*cols)
    typed = typed.withColumn("checksumid", row_checksum([F.col(c) for c in CATALOGUE_IDS + CATALOGUE_TEXTS]))
    return {
        "catalogo": typed,
        "familia": extract_dimension(typed, "id_familia", "familia"),
        "classe": extract_dimension(typed, "id_classe", "classe"),
        "artigo": extract_dimension(typed, "id_artigo", "artigo"),
    }


ALERT_EXCLUDE = ("id", "checksumid", "dt_ult_atualiz", "dt_carga")


def merge_alerts(alerts: DataFrame, evaluations: DataFrame, history: DataFrame | None,
                 evaluation_history: DataFrame | None, run_ts: dt.datetime) -> dict:
    """New rows for the current alerts, the alert history and the evaluations.

    Alerts and evaluations are hashed over their content (audit and id columns excluded); both
    alert tables receive the alerts whose hash the history did not hold before this run, the
    evaluation table the evaluations it did not hold."""
    def hashed(df):
        return df if df is None or "checksumid" in df.columns else with_checksum(df, ALERT_EXCLUDE)

    new_alerts = append_unseen(alerts, hashed(history), exclude=ALERT_EXCLUDE)
    new_evals = append_unseen(evaluations, hashed(evaluation_history), exclude=ALERT_EXCLUDE)
    ts = F.lit(run_ts).cast("timestamp")
    return {
        "alertas": new_alerts.withColumn("dt_ult_atualiz", ts),
        "alertas_hist": new_alerts.withColumn("dt_ult_atualiz", ts),
        "avaliacoes": new_evals.withColumn("dt_ult_atualiz", ts),
    }


def add_alerts(alerts: DataFrame, evaluations: DataFrame, target: str, run_ts: dt.datetime) -> DataFrame:
    """Add unseen alerts to the tables ``alertas`` and ``alertas_hist`` below ``target`` and unseen
    evaluations to ``avaliacoes``, in one commit. Returns the alert history."""
    spark, load_id = alerts.sparkSession, new_load_id(run_ts)
    history, evaluated = (sink.read_together(spark, target, name) for name in ("alertas_hist", "avaliacoes"))
    merged = merge_alerts(alerts, evaluations, history, evaluated, run_ts)
    # both alert tables get the same rows, so these are worked out once
    merged["alertas"] = merged["alertas_hist"] = cut_lineage(merged["alertas"])
    sink.publish_together(merged, target, load_id)
    return sink.read_together(spark, target, "alertas_hist")


def alert_due(last_run: dt.datetime | None, now: dt.datetime, min_days: int = 15) -> bool:
    """Price alerts are scored at most every ``min_days`` days."""
    return last_run is None or (now - last_run) >= dt.timedelta(days=min_days)


ALERT_SCHEMA = T.StructType([
    T.StructField("id_item", T.StringType()),
    T.StructField("item_line_id", T.LongType()),
    T.StructField("contratacao", T.StringType()),
    T.StructField("vl_unit", T.DoubleType()),
    T.StructField("alerta", T.StringType()),
    T.StructField("mensagem", T.StringType()),
])

# Rank accuracy of the per-item price quantiles: the sketch keeps about this many values per item
# code and partition, whatever the number of lines, so a hot item code never grows a task's state.
PRICE_QUANTILE_ACCURACY = 10_000


def priced_item_lines(items: DataFrame) -> DataFrame:
    """Item lines with a positive unit price, as the price models see them."""
    return items.select("id_item", F.col("id").alias("item_line_id"), "contratacao",
                        parse_decimal(F.col("vl_unitoriginal")).cast("double").alias("vl_unit")) \
        .where(F.col("vl_unit").isNotNull() & (F.col("vl_unit") > 0))


def item_price_profile(priced: DataFrame) -> DataFrame:
    """Price history of each item code: line count, median and median absolute deviation.

    Two partial aggregations (quantile sketches merge before the shuffle), so no item code is
    ever gathered whole in one task."""
    median = priced.groupBy("id_item").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.percentile_approx("vl_unit", 0.5, PRICE_QUANTILE_ACCURACY).alias("median"))
    spread = priced.join(median.select("id_item", "median"), "id_item") \
        .groupBy("id_item").agg(F.percentile_approx(F.abs(F.col("vl_unit") - F.col("median")), 0.5,
                                                    PRICE_QUANTILE_ACCURACY).alias("mad"))
    return median.join(spread, "id_item")


def score_item_prices(items: DataFrame, scorer=None, schema: T.StructType = ALERT_SCHEMA,
                      threshold: float = 3.5) -> DataFrame:
    """Alerts for item lines priced out of line with their item code's history.

    Default model: a line is flagged when its unit price lies more than ``threshold`` scaled
    median absolute deviations (MAD x 1.4826) above its item code's median; with no spread
    (MAD 0) a price above twice a positive median is flagged. It runs as column expressions.

    ``scorer`` replaces the model: a pandas function from a batch of lines (``id_item``,
    ``item_line_id``, ``contratacao``, ``vl_unit``, ``n_lines``, ``median``, ``mad``) to the
    alert rows of ``schema``. It runs per Arrow batch (``mapInPandas``) over lines that already
    carry their item's profile, so a hot item code is spread over many tasks."""
    priced = priced_item_lines(items)
    profile = item_price_profile(priced)
    if scorer is not None:
        return score_with_profile(priced, "id_item", profile, scorer, schema)
    lines = priced.join(profile, "id_item")
    scaled = F.col("mad") * F.lit(1.4826)
    flagged = F.when(scaled > 0, (F.col("vl_unit") - F.col("median")) / scaled > F.lit(threshold)) \
        .otherwise((F.col("median") > 0) & (F.col("vl_unit") > F.col("median") * 2))
    message = F.format_string("unit price %.4f vs median %.4f", F.col("vl_unit"), F.col("median"))
    return lines.where(flagged).select(
        "id_item", "item_line_id", "contratacao", "vl_unit",
        F.lit("preco_acima_da_mediana").alias("alerta"), message.alias("mensagem"))


def score_prices_when_due(items: DataFrame, ledger_target: str, now: dt.datetime, scorer=None,
                          min_days: int = 15) -> DataFrame:
    """Score item prices at most every ``min_days`` days, and store the alerts.

    Below ``ledger_target``, ``execucoes`` holds the time of each scoring run and ``alertas`` the alerts;
    both appear in one commit, so a failed run is repeated. When the last run is recent, no alerts are
    produced."""
    spark = items.sparkSession
    runs = sink.read_together(spark, ledger_target, "execucoes")
    last = runs.agg(F.max("scored_at")).first()[0] if runs is not None else None
    if not alert_due(last, now, min_days):
        return spark.createDataFrame([], ALERT_SCHEMA)
    load_id = new_load_id(now)
    sink.publish_together({"alertas": score_item_prices(items, scorer),
                           "execucoes": spark.createDataFrame([(now,)], "scored_at timestamp")}, ledger_target, load_id)
    return sink.read_together(spark, ledger_target, "alertas", load_id)


# ---------------------------------------------------------------- refresh


def procurement_refresh(contracts: DataFrame, items: DataFrame, rules: DataFrame, target: str,
                        run_ts: dt.datetime) -> DataFrame:
    """Daily refresh: type contracts and items, build items per contract, item classes, the
    unclassified list and the contract summary, and publish each as a whole new load of its
    table below ``target``, stamped with ``dt_ult_atualiz``. A table built from an empty input
    keeps its previous load. The tables are independent, so their writes run as concurrent Spark
    jobs. Returns the published contract summary."""
    load_id = new_load_id(run_ts)
    has_contracts = not contracts.isEmpty()
    has_items = not items.isEmpty()
    tables = {}
    if has_contracts:
        c = clean_contracts(contracts)
        summary = contract_summary(contracts)
        tables[f"{target}/contratos"] = c.rows
        tables[f"{target}/contratos_rejeitados"] = c.rejects
        tables[f"{target}/contratos_agregados"] = summary.withColumn(
            "checksumid", row_checksum([F.col(x) for x in SUMMARY_COLUMNS]))
    if has_items:
        i = clean_items(items)
        tables[f"{target}/itens_contratos"] = i.rows
        tables[f"{target}/itens_rejeitados"] = i.rejects
    if has_items and not rules.isEmpty():
        tables[f"{target}/itens_tipos"] = classify_items(items, rules)
        tables[f"{target}/itens_a_classificar"] = items_to_classify(items, rules)
    if has_contracts and has_items:
        tables[f"{target}/compras_itens_por_contrato"] = items_per_contract(contracts, items)
    sink.publish_tables({path: sink.stamp(df, run_ts) for path, df in tables.items()}, load_id)
    spark = contracts.sparkSession
    published = sink.read_current(spark, f"{target}/contratos_agregados")
    if published is None:
        return contract_summary(contracts).limit(0)
    return published.select(*SUMMARY_COLUMNS)


# ---------------------------------------------------------------- jobs (spark, base folder)


def _stage(spark: SparkSession, base: str):
    return (read_table(spark, base, "contratos"), read_table(spark, base, "itens_contratos"),
            read_table(spark, base, "regras_classificacao"))


def contract_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return contract_summary(read_table(spark, base, "contratos"))


def publish_cleaned(cleaned: Cleaned, target: str, table: str, run_ts: dt.datetime) -> DataFrame:
    """Publish typed rows as ``<target>/<table>`` and the quarantined lines (with their reasons) as
    ``<target>/<table>_rejeitados``, both stamped with the run time; returns the published rows."""
    sink.publish_tables({f"{target}/{table}": sink.stamp(cleaned.rows, run_ts),
                         f"{target}/{table}_rejeitados": sink.stamp(cleaned.rejects, run_ts)}, new_load_id(run_ts))
    return sink.read_current(cleaned.rows.sparkSession, f"{target}/{table}")


def clean_contracts_job(spark: SparkSession, base: str, target: str | None = None,
                        run_ts: dt.datetime | None = None) -> DataFrame:
    """Type the contract lines, publish them (with checksum and accent-free ``objeto``) and their
    quarantined lines below ``target``; returns the published typed lines."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    target = target or new_run_dir(spark, "clean_contracts")
    cleaned = clean_contracts(read_table(spark, base, "contratos"))
    return publish_cleaned(cleaned, target, "contratos", run_ts).select(*CONTRACT_OUT)


def clean_contract_items_job(spark: SparkSession, base: str, target: str | None = None,
                             run_ts: dt.datetime | None = None) -> DataFrame:
    """Type the item lines, publish them (with checksum and accent-free ``item``) and their
    quarantined lines below ``target``; returns the published typed lines."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    target = target or new_run_dir(spark, "clean_contract_items")
    cleaned = clean_items(read_table(spark, base, "itens_contratos"))
    return publish_cleaned(cleaned, target, "itens_contratos", run_ts).select(*ITEM_OUT)


def items_per_contract_job(spark: SparkSession, base: str) -> DataFrame:
    return items_per_contract(read_table(spark, base, "contratos"), read_table(spark, base, "itens_contratos"))


def classify_items_job(spark: SparkSession, base: str, target: str | None = None,
                       run_ts: dt.datetime | None = None) -> DataFrame:
    """Publish the class of every item line and refresh the list of item texts still without a
    class, both below ``target``; returns the published classes."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    target = target or new_run_dir(spark, "item_classes")
    items, rules = read_table(spark, base, "itens_contratos"), read_table(spark, base, "regras_classificacao")
    sink.publish_tables({f"{target}/itens_tipos": sink.stamp(classify_items(items, rules), run_ts),
                         f"{target}/itens_a_classificar": sink.stamp(items_to_classify(items, rules), run_ts)},
                        new_load_id(run_ts))
    return sink.read_current(spark, f"{target}/itens_tipos").select("id", "contratacao", "id_item", "tp_item")


def items_to_classify_job(spark: SparkSession, base: str) -> DataFrame:
    return items_to_classify(read_table(spark, base, "itens_contratos"),
                             read_table(spark, base, "regras_classificacao"))


def normalize_item_text_job(spark: SparkSession, base: str) -> DataFrame:
    return normalize_item_text(read_table(spark, base, "itens_contratos"))


def item_unit_price_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return item_unit_price_stats(read_table(spark, base, "itens_contratos"))


def supplier_dimension_job(spark: SparkSession, base: str) -> DataFrame:
    return supplier_dimension(read_table(spark, base, "contratos"))


def contract_quality_checks_job(spark: SparkSession, base: str) -> DataFrame:
    return contract_quality_checks(read_table(spark, base, "contratos"))


def duplicate_contract_lines_job(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_contract_lines(read_table(spark, base, "contratos"))


def top_suppliers_per_agency_job(spark: SparkSession, base: str) -> DataFrame:
    return top_suppliers_per_agency(read_table(spark, base, "contratos"))


def agency_monthly_spend_job(spark: SparkSession, base: str) -> DataFrame:
    return agency_monthly_spend(read_table(spark, base, "contratos"))


def change_check_job(spark: SparkSession, base: str, ledger_target: str | None = None,
                     checked_at: dt.datetime | None = None) -> DataFrame:
    """Row-count gate over the two source tables; appends its entries to ``ledger_target``
    (a fresh ledger when not given, so the first check always reports a change)."""
    checked_at = checked_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    ledger_target = ledger_target or new_run_dir(spark, "row_count_ledger")
    ledger = sink.read_all(spark, ledger_target)
    tables = {"contratos": read_table(spark, base, "contratos"),
              "itens_contratos": read_table(spark, base, "itens_contratos")}
    status, entries = change_check(tables, ledger, checked_at)
    sink.append_table(entries, ledger_target, new_load_id(checked_at))
    return status


def fingerprint_check_job(spark: SparkSession, base: str, ledger_target: str | None = None,
                          checked_at: dt.datetime | None = None) -> DataFrame:
    """Checksum gate over the two source tables; appends its entries to ``ledger_target``."""
    checked_at = checked_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    ledger_target = ledger_target or new_run_dir(spark, "checksum_ledger")
    ledger = sink.read_all(spark, ledger_target)
    tables = {"contratos": read_table(spark, base, "contratos"),
              "itens_contratos": read_table(spark, base, "itens_contratos")}
    status, entries = fingerprint_check(tables, ledger, checked_at)
    sink.append_table(entries, ledger_target, new_load_id(checked_at))
    return status


def procurement_refresh_job(spark: SparkSession, base: str, target: str | None = None,
                            run_ts: dt.datetime | None = None) -> DataFrame:
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    contracts, items, rules = _stage(spark, base)
    return procurement_refresh(contracts, items, rules, target or new_run_dir(spark, "procurement"), run_ts)


def price_alert_scoring_job(spark: SparkSession, base: str, ledger_target: str | None = None,
                            now: dt.datetime | None = None) -> DataFrame:
    """Price alerts of the item lines, when the last scoring run recorded in ``ledger_target``
    (a fresh ledger when not given) is at least 15 days old."""
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    ledger_target = ledger_target or new_run_dir(spark, "price_alert_runs")
    return score_prices_when_due(read_table(spark, base, "itens_contratos"), ledger_target, now)


# ---------------------------------------------------------------- staging


def stage_extracts(spark: SparkSession, files: dict, extracted_at: dt.datetime, encoding: str = "ISO-8859-1",
                   sep: str = ";", defaults: dict | None = None) -> dict:
    """Stage tables from the downloaded delimited extracts: ``files`` maps a stage table name to
    a file or folder. Headers are normalized (``Valor Total Pago (R$)`` -> ``valor_total_pago_r``),
    every value stays text with ``-`` and blanks as null, ``defaults`` fill nulls per column,
    a gap-free ``id`` is added in file order, and ``dt_extracao`` is the extraction time unless
    the extract carries its own."""
    from civitas.operators.relational import with_sequence
    from civitas.sources.delimited import read_delimited

    out = {}
    for name, path in files.items():
        df = read_delimited(spark, path, sep=sep, encoding=encoding, with_file_name=True)
        if defaults:
            df = df.fillna({k: v for k, v in defaults.items() if k in df.columns})
        if "dt_extracao" not in df.columns:
            df = df.withColumn("dt_extracao", F.lit(extracted_at).cast("timestamp"))
        else:
            df = df.withColumn("dt_extracao", F.coalesce(F.to_timestamp("dt_extracao"),
                                                         F.lit(extracted_at).cast("timestamp")))
        df = df.withColumn("_order", F.monotonically_increasing_id())
        df = with_sequence(df, ["_file_name", "_order"], "id", start=1).drop("_order", "_file_name")
        out[name] = df.select("id", *[c for c in df.columns if c != "id"])
    return out


def load_extracts(spark: SparkSession, files: dict, extracted_at: dt.datetime, target: str, **options) -> dict:
    """Store the staged extracts as one load below ``target``; returns its tables as stored."""
    load_id = new_load_id(extracted_at)
    sink.publish_together(stage_extracts(spark, files, extracted_at, **options), target, load_id)
    return {name: sink.read_together(spark, target, name, load_id) for name in files}


def load_catalogue(stage: DataFrame, target: str, run_ts: dt.datetime) -> dict:
    """Store the item catalogue and its family, class and article dimensions as one load below
    ``target``; returns the four tables as stored."""
    load_id, tables = new_load_id(run_ts), build_catalogue(stage)
    sink.publish_together(tables, target, load_id)
    return {name: sink.read_together(stage.sparkSession, target, name, load_id) for name in tables}
