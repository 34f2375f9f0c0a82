"""Job behaviour: small fixtures, brute-force checks for queries without reference SQL,
reruns, empty inputs and streaming restarts."""

import datetime as dt
import math
import os
import unicodedata

import duckdb
from pyspark.sql import functions as F

from civitas.functions.text import PUNCTUATION
from civitas.plans import fuel, health, procurement, surveys
from civitas.sinks import tables as sink
from civitas.streaming import ingest

RUN = dt.datetime(2024, 1, 15, 13, 30)

CONTRACT_COLS = ("id bigint, contratacao string, status_contratacao string, data_contratacao string, unidade string, "
                 "processo string, objeto string, tipo_de_aquisicao string, criterio_de_julgamento string, "
                 "data_inicio_vigencia string, data_fim_vigencia string, fornecedor string, cpfcnpj string, "
                 "valor_total_contratovalor_estimado_para_contratacao_r string, valor_total_empenhado_r string, "
                 "valor_total_liquidado_r string, valor_total_pago_r string, dt_extracao timestamp")


def contract(i, c, agency, supplier, est="100,00", emp="50,00", liq="25,00", paid="0"):
    return (i, c, "Vigente", "1/2/2021", agency, "P", "obj", "Dispensa", "Menor", "1/2/2021", "1/3/2021", supplier,
            "00.000.001/0001-07", est, emp, liq, paid, RUN)


def test_summary_grain_is_every_agency_supplier_pair(spark):
    df = spark.createDataFrame([contract(1, "A", "O1", "F1"), contract(2, "A", "O2", "F2"),
                                contract(3, "B", None, " ")], CONTRACT_COLS)
    rows = procurement.contract_summary(df).collect()
    a = [r for r in rows if r.contratacao == "A"]
    assert sorted((r.orgao, r.fornecedor, r.count_orgao, r.count_fornecedor) for r in a) == [
        ("O1", "F1", 1, 1), ("O1", "F2", 1, 1), ("O2", "F1", 1, 1), ("O2", "F2", 1, 1)]
    assert all(r.count_contratacao == 2 and float(r.vl_estimado_soma) == 200.0 for r in a)
    assert all(r.perc_vl_pago_vl_executado == 0.0 and r.perc_vl_executado_vl_empenhado == 50.0 for r in a)
    b = [r for r in rows if r.contratacao == "B"]
    assert [(r.orgao, r.fornecedor, r.count_orgao, r.count_fornecedor) for r in b] == [(None, None, 0, 0)]


def test_items_per_contract_counts(spark):
    contracts = spark.createDataFrame([contract(1, "A", "O", "F"), contract(2, "B", "O", "F"),
                                       contract(3, "C", "O", "F"), contract(4, "C", "O", "F")], CONTRACT_COLS)
    items = spark.createDataFrame([(10, "A", "1"), (11, "A", "1"), (12, "A", "2"), (13, "Z", "1"), (14, "C", "1"),
                                   (15, "C", "1")], "id bigint, contratacao string, id_item string")
    out = procurement.items_per_contract(contracts, items).collect()
    a = sorted((r.item_line_id, r.itens_por_contrato) for r in out if r.contratacao == "A")
    assert a == [(10, 2), (11, 2), (12, 1)]
    assert not [r for r in out if r.contratacao in ("B", "Z")]
    assert {r.itens_por_contrato for r in out if r.contratacao == "C"} == {4} and len([r for r in out if r.contratacao == "C"]) == 4


def test_classification_rank_ties_and_skips(spark):
    rules = spark.createDataFrame([(1, 10, "r", 2, "servico", "A"), (2, 10, "r", 3, "servico de", "A"),
                                   (3, 5, "r", 1, "caneta", None), (4, 1, "r", 1, " ", "A")],
                                  "id bigint, ordem int, descricao string, tp_item int, termo string, cod_autorizacao string")
    items = spark.createDataFrame([(1, "C", "1", "  SERVIÇO DE LIMPEZA"), (2, "C", "2", "Caneta azul"), (3, "C", "3", None)],
                                  "id bigint, contratacao string, id_item string, item string")
    got = {r.id: r.tp_item for r in procurement.classify_items(items, rules).collect()}
    assert got == {1: 2, 2: None, 3: None}


def test_normalize_item_text_matches_python(spark, sf001):
    items = spark.read.parquet(f"{sf001}/itens_contratos.parquet")
    got = {r.item: r.un_item for r in procurement.normalize_item_text(items).collect()}

    def reference(text):
        kept = "".join(ch for ch in text if ch not in PUNCTUATION)
        return "".join(ch for ch in unicodedata.normalize("NFKD", kept) if ord(ch) < 128).strip(" ")
    assert got and all(v == reference(k) for k, v in got.items())


def test_approx_distinct_within_five_percent(spark, sf001):
    est = {(r.month, r.produto): r.stations_estimate for r in fuel.approx_stations_per_product_month_job(spark, sf001).collect()}
    exact = fuel.typed_prices(spark.read.parquet(f"{sf001}/precos_postos.parquet"))
    raw = spark.read.parquet(f"{sf001}/precos_postos.parquet")
    from civitas.functions.dates import parse_yyyymmdd
    from civitas.functions.text import normalize_label
    truth = raw.select("num_cnpj", F.trunc(parse_yyyymmdd(F.col("dat_coleta")), "month").alias("m"),
                       normalize_label(F.col("nom_produto")).alias("p")).where("m is not null") \
        .groupBy("m", "p").agg(F.countDistinct("num_cnpj").alias("n")).collect()
    assert exact.count() > 0 and len(truth) == len(est)
    for r in truth:
        assert abs(est[(r.m, r.p)] - r.n) <= 0.05 * r.n


def test_approx_quantiles_rank_error(spark, sf001):
    got = {(r.month, r.produto): (r.p50, r.p90) for r in fuel.approx_price_quantiles_job(spark, sf001).collect()}
    sales = fuel.valid_sales(spark.read.parquet(f"{sf001}/precos_postos.parquet")) \
        .select(F.trunc("dat_coleta", "month").alias("m"), "produto", F.col("val_coleta").cast("double").alias("v"))
    groups = sales.groupBy("m", "produto").agg(F.sort_array(F.collect_list("v")).alias("vs")).collect()
    for g in groups:
        vs, n = g.vs, len(g.vs)
        for q, value in zip((0.5, 0.9), got[(g.m, g.produto)]):
            lo = sum(1 for v in vs if v < value)
            hi = sum(1 for v in vs if v <= value)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_latest_version_per_feature(spark, odd_dir):
    got = {r.globalid: r.data_resp for r in surveys.survey_latest_version_job(spark, odd_dir).collect()}
    truth = dict(duckdb.sql(f"SELECT globalid, max(data_resp) FROM '{odd_dir}/respostas_pesquisa.parquet' GROUP BY 1").fetchall())
    assert got == truth


def test_outbox_rejection_goes_to_blind_copy_only(spark):
    responses = spark.createDataFrame(
        [(7, "{G}", "cart", "000123", "Fulana", 1609459200000, None, None, "3", "", "-1", None, None, None, None, None)],
        "objectid bigint, globalid string, tp_form string, cod_estab string, respondente string, data_resp bigint, "
        "x double, y double, resp_01 string, resp_02 string, resp_03 string, resp_04 string, resp_05 string, "
        "resp_06 string, resp_07 string, resp_08 string")
    questions = spark.createDataFrame([("cart", f"resp_{i:02d}", i, f"Q{i}", "responsavel") for i in range(1, 9)],
                                      "tp_estalec string, cod_pergunta string, ordem_pergunta int, desc_pergunta string, send_to string")
    # made-up contact addresses for the test
    directory = spark.createDataFrame([("cart", 123, "u", "responsavel", "a@x.example", True),
                                       ("cart", 999999, None, "copia", "cc@x.example", True),
                                       ("cart", 0, None, "copia", "bcc@x.example", True)],
                                      "tipo string, codigo bigint, unidade string, destinatario string, email string, fl_ativo boolean")
    msg = surveys.build_outbox(responses, questions, directory, None).first()
    assert msg.kind == "rejeicao" and msg.to == [] and msg.cc == []
    assert msg.bcc == ["bcc@x.example"]
    assert "<b>Q2</b>: Sem Resposta" in msg.body_html
    sent = surveys.ledger_entries(surveys.build_outbox(responses, questions, directory, None))
    assert surveys.build_outbox(responses, questions, directory, sent).count() == 0


def test_refresh_keeps_tables_on_empty_input_and_reruns_stably(spark, sf0001, tmp_path):
    target = str(tmp_path / "published")
    c, i, r = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("contratos", "itens_contratos", "regras_classificacao"))
    first = sorted(map(tuple, procurement.procurement_refresh(c, i, r, target, RUN).collect()), key=str)
    again = sorted(map(tuple, procurement.procurement_refresh(c, i, r, target, RUN + dt.timedelta(days=1)).collect()), key=str)
    assert first == again
    empty = procurement.procurement_refresh(c.limit(0), i.limit(0), r, target, RUN + dt.timedelta(days=2))
    assert sorted(map(tuple, empty.collect()), key=str) == first
    assert sink.read_current(spark, f"{target}/itens_contratos").count() == procurement.clean_items(i).rows.count()


def test_health_load_rerun_and_manifest(spark, sf0001, tmp_path):
    target = str(tmp_path / "health")
    tables = {t: spark.read.parquet(f"{sf0001}/{t}.parquet") for t in health.TABLE_FILES}
    dominios = spark.read.parquet(f"{sf0001}/dominios_cnes.parquet")
    one = health.health_registry_load(tables, dominios, target, RUN)
    two = health.health_registry_load(tables, dominios, target, RUN + dt.timedelta(hours=1))
    assert one["facilities"].count() == two["facilities"].count() == health.health_facilities(tables["estabelecimentos"], dominios).count()
    # a period without bed rows is skipped and reported, the others still load
    missing = sorted(r[0] for r in tables["leitos_estab"].select("competencia").distinct().collect())[0]
    partial = dict(tables, leitos_estab=tables["leitos_estab"].where(F.col("competencia") != missing))
    res = health.health_registry_load(partial, dominios, str(tmp_path / "health2"), RUN)
    assert [r.period for r in res["skipped"].collect()] == [missing]
    assert res["facilities"].where(F.col("competencia") == missing).count() == 0


def test_fuel_load_rerun_adds_nothing(spark, sf0001, tmp_path):
    target = str(tmp_path / "fuel")
    raw, prices = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("postos_cadastro", "precos_postos"))
    fuel.fuel_station_load(raw, prices, target, RUN)
    n_prices = sink.read_all(spark, f"{target}/precos").count()
    fuel.fuel_station_load(raw, prices, target, RUN + dt.timedelta(days=7))
    assert sink.read_all(spark, f"{target}/precos").count() == n_prices
    assert n_prices == fuel.station_prices(prices, raw)[0].count()


def test_product_lines_are_stored_once_per_file_and_failures_logged(spark, tmp_path):
    # made-up stations and lines: one product delivered in two files, an unknown station, a line without station
    register = f"{'1' * 14}{' ' * 1216}RJ"
    line = lambda seq, cnpj: f"{seq:010d}{cnpj:14}{'7':10}GASOLINA"
    first, second = "produto_posto_20240107.txt", "produto_posto_20240114.txt"
    data = [(first, line(1, "1" * 14)), (first, line(1, "1" * 14)), (second, line(1, "1" * 14)),
            (second, line(2, "2" * 14)), (second, line(3, "")), (second, None)]
    base = str(tmp_path / "in")
    spark.createDataFrame([("posto_dados_cadastrais_20240107.txt", register)], "arquivo string, linha string") \
        .write.parquet(f"{base}/postos_cadastro.parquet")
    spark.createDataFrame(data, "arquivo string, linha string").write.parquet(f"{base}/produtos_postos.parquet")
    spark.createDataFrame([], ", ".join(f"{c} {'long' if c == 'seq_preco_posto' else 'string'}" for c in fuel.PRICE_OUT)) \
        .write.parquet(f"{base}/precos_postos.parquet")
    for job in (fuel.station_products_job, fuel.fuel_station_load_job):
        target = str(tmp_path / job.__name__)
        for days in (0, 7):  # the second run adds nothing
            job(spark, base, target, RUN + dt.timedelta(days=days))
        stored = sink.read_all(spark, f"{target}/produtos").orderBy("arquivo").collect()
        assert [(r.arquivo, r.dt_carga, r.dt_inicio_periodo, r.dt_fim_periodo) for r in stored] == [
            (first, RUN, dt.date(2024, 1, 1), dt.date(2024, 1, 7)), (second, RUN, dt.date(2024, 1, 8), dt.date(2024, 1, 14))]
        failed = sink.read_all(spark, f"{target}/produtos_rejeitados").collect()
        assert sorted((r.seq_produto_posto or "", r.reason) for r in failed) == [
            ("", "unparsed_line"), ("0000000002", "unknown_station"), ("0000000003", "unparsed_line")]
    assert fuel.station_products_job(spark, base).count() == 2


def test_item_stream_restart_neither_loses_nor_double_counts(spark, sf001, tmp_path):
    source = tmp_path / "arrivals"
    items = spark.read.parquet(f"{sf001}/itens_contratos.parquet")
    early = items.where(F.col("dt_extracao") < F.lit(dt.datetime(2021, 7, 1)))
    late = items.where(F.col("dt_extracao") >= F.lit(dt.datetime(2021, 7, 1)))
    early.coalesce(1).write.parquet(str(source / "part1"))
    work = str(tmp_path / "work")
    schema = items.schema
    ingest.item_lines_stream(spark, str(source / "part1"), None, schema, work)
    # the second extract arrives in the same folder; a restart picks up only the new file
    late.coalesce(1).write.mode("append").parquet(str(source / "part1"))
    result = ingest.item_lines_stream(spark, str(source / "part1"), None, schema, work)
    truth = items.groupBy("contratacao").agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("id_item").alias("items"))
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, truth.collect()))
    # replaying a committed batch writes nothing
    assert not ingest.write_batch_once(items.limit(1), f"{work}/partials", 0)


def test_price_stream_inserts_each_key_once(spark, sf0001, tmp_path):
    prices = spark.read.parquet(f"{sf0001}/precos_postos.parquet")
    source = tmp_path / "prices"
    prices.coalesce(1).write.parquet(str(source))
    prices.coalesce(1).write.mode("append").parquet(str(source))  # the same records delivered twice
    out = ingest.price_stream_dedup(spark, str(source), None, prices.schema, str(tmp_path / "w"))
    assert out.count() == prices.select("seq_preco_posto").distinct().count()


def test_cleaning_jobs_publish_rows_and_quarantine(spark, sf0001, tmp_path):
    from civitas.plans.procurement import clean_contract_items_job, clean_contracts_job

    target = str(tmp_path / "procurement")
    rows = clean_contracts_job(spark, sf0001, target, RUN)
    table = spark.read.parquet(f"{sf0001}/contratos.parquet")
    rejects = sink.read_current(spark, f"{target}/contratos_rejeitados")
    assert rows.count() + rejects.count() == table.count()
    assert rows.join(rejects, "id").count() == 0
    published = sink.read_current(spark, f"{target}/contratos")
    assert {"checksumid", "un_objeto", "dt_ult_atualiz"} <= set(published.columns)
    items = clean_contract_items_job(spark, sf0001, target, RUN)
    item_rejects = sink.read_current(spark, f"{target}/itens_contratos_rejeitados")
    assert items.count() + item_rejects.count() == spark.read.parquet(f"{sf0001}/itens_contratos.parquet").count()
    assert item_rejects.where(F.size("reasons") == 0).count() == 0


def test_classify_job_refreshes_the_unclassified_list(spark, sf0001, tmp_path):
    target = str(tmp_path / "classes")
    classes = procurement.classify_items_job(spark, sf0001, target, RUN)
    assert classes.count() == spark.read.parquet(f"{sf0001}/itens_contratos.parquet").count()
    pending = sink.read_current(spark, f"{target}/itens_a_classificar")
    unclassified = {r.item for r in procurement.items_to_classify(
        spark.read.parquet(f"{sf0001}/itens_contratos.parquet"),
        spark.read.parquet(f"{sf0001}/regras_classificacao.parquet")).collect()}
    assert {r.item for r in pending.collect()} == unclassified


def test_station_prices_job_logs_unknown_stations(spark, sf0001, tmp_path):
    log = str(tmp_path / "rejects")
    accepted = fuel.station_prices_job(spark, sf0001, log, RUN)
    logged = sink.read_all(spark, log)
    # repeated records (same record number) are kept once
    records = spark.read.parquet(f"{sf0001}/precos_postos.parquet").select("seq_preco_posto").distinct()
    assert accepted.count() + logged.count() == records.count()
    assert logged.where(F.col("reason") != "unknown_station").count() == 0


def test_presence_changes_match_brute_force(spark):
    # made-up snapshots: gaps, a repeated row, a facility seen only in the first period
    rows = [("A", "202001"), ("A", "202001"), ("B", "202001"), ("A", "202002"), ("C", "202002"),
            ("C", "202004"), ("A", "202004"), ("D", "202004")]
    df = spark.createDataFrame(rows, "co_unidade string, competencia string")
    got = {(r.co_unidade, r.competencia, r.change) for r in health.facility_presence_changes(df).collect()}
    periods = sorted({p for _, p in rows})
    present = {p: {u for u, q in rows if q == p} for p in periods}
    want = set()
    for prev, now in zip(periods, periods[1:]):
        want |= {(u, now, "appeared") for u in present[now] - present[prev]}
        want |= {(u, now, "disappeared") for u in present[prev] - present[now]}
    assert got == want
    assert ("B", "202002", "disappeared") in got and not any(p == "202001" for _, p, _ in got)


def test_public_flag_matches_brute_force(spark):
    # made-up facilities, beds and equipment: null and zero public counts, lower-case flags,
    # public rows of a facility missing from the registry
    facilities = spark.createDataFrame([("F1", "202001"), ("F1", "202001"), ("F2", "202001"), ("F3", "202001"),
                                        ("F4", "202002")], "co_unidade string, competencia string")
    beds = spark.createDataFrame([("F1", "202001", 0), ("F2", "202001", None), ("F2", "202001", 3),
                                  ("F9", "202001", 5)], "co_unidade string, competencia string, qt_sus bigint")
    equipment = spark.createDataFrame([("F3", "202001", "s"), ("F4", "202002", "N"), ("F4", "202002", None)],
                                      "co_unidade string, competencia string, tp_sus string")
    got = {(r.co_unidade, r.competencia): r.tp_sus for r in
           health.facility_public_flag(facilities, beds, equipment).collect()}
    assert got == {("F1", "202001"): "Não", ("F2", "202001"): "Sim", ("F3", "202001"): "Sim",
                   ("F4", "202002"): "Não"}
