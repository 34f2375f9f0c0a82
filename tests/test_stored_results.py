"""What jobs store, read back: complete after a stop on the way, and nothing twice after a second run."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from civitas.plans import fuel, health, health_network, price_surveys, procurement, surveys
from civitas.sinks import tables as sink
from civitas.streaming import ingest

BASE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
FIRST, SECOND = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)


def outbox_inputs(spark):
    """Responses as stored; questions and contacts made up for the test."""
    responses = spark.read.parquet(f"{BASE}/respostas_pesquisa.parquet")
    forms = responses.select(F.col("tp_form").alias("tp_estalec")).distinct()
    questions = forms.select("tp_estalec", F.lit("resp_01").alias("cod_pergunta"), F.lit(1).alias("ordem_pergunta"),
                             F.lit("Pergunta").alias("desc_pergunta"), F.lit("gestor").alias("send_to"))
    contacts = responses.where("cod_estab IS NOT NULL").select(
        F.col("tp_form").alias("tipo"), F.col("cod_estab").try_cast("long").alias("codigo"), F.lit("gestor").alias("destinatario"),
        F.lit("a@example.org").alias("email"), F.lit(True).alias("fl_ativo")).distinct()
    return responses, questions, contacts


def test_outbox_sends_each_message_once(spark, tmp_path, monkeypatch):
    responses, questions, contacts = outbox_inputs(spark)
    expected = surveys.build_outbox(responses, questions, contacts, None).count()
    assert expected > 0
    target, write_all = str(tmp_path / "outbox"), sink.run_writes

    def stop_between(writes, parallel=4):
        write_all(writes[:1])
        raise RuntimeError("executor lost")

    monkeypatch.setattr(sink, "run_writes", stop_between)
    with pytest.raises(RuntimeError):
        surveys.fill_outbox(responses, questions, contacts, target, FIRST)
    monkeypatch.setattr(sink, "run_writes", write_all)
    assert sink.read_together(spark, target, "mensagens") is None
    some = responses.where("tp_form = 'cart'")
    sent = surveys.fill_outbox(some, questions, contacts, target, FIRST).count()
    more = surveys.fill_outbox(responses, questions, contacts, target, SECOND).count()
    assert sent > 0 and sent + more == expected
    assert surveys.fill_outbox(responses, questions, contacts, target, SECOND).count() == 0
    messages, ledger = (sink.read_together(spark, target, name) for name in ("mensagens", "enviados"))
    assert messages.count() == ledger.select("id_survey", "tp_survey").distinct().count() == expected


def test_city_network_computes_changed_months_only(spark, tmp_path):
    tables = {name: spark.read.parquet(f"{BASE}/{name}.parquet") for name in health_network.MONTHLY}
    domains = spark.read.parquet(f"{BASE}/dominios_cnes.parquet")
    target = str(tmp_path / "network")
    first = {tuple(r) for r in health_network.refresh_city_network(tables, domains, target, FIRST).collect()}
    assert first == {tuple(r) for r in health_network.city_network(tables, domains).collect()}

    def months_by_load():
        return [sink.list_dirs(spark, f"{target}/rede/load_id={x}", "competencia=") for x in sink.committed_loads(spark, f"{target}/rede")]

    health_network.refresh_city_network(tables, domains, target, SECOND)
    assert len(months_by_load()) == 1
    # one month is delivered again with more public beds
    beds = tables["leitos_estab"]
    tables["leitos_estab"] = beds.withColumn("qt_sus", F.when(F.col("competencia") == "202103", F.col("qt_sus") + 1).otherwise(F.col("qt_sus")))
    second = {tuple(r) for r in health_network.refresh_city_network(tables, domains, target, SECOND).collect()}
    assert months_by_load()[1:] == [["competencia=202103"]]
    assert second == {tuple(r) for r in health_network.city_network(tables, domains).collect()}
    assert {r[0] for r in first ^ second} == {"202103"}


def test_facilities_keep_their_numbers(spark, tmp_path):
    tables = {name: spark.read.parquet(f"{BASE}/{name}.parquet") for name in health.TABLE_FILES}
    domains, target = spark.read.parquet(f"{BASE}/dominios_cnes.parquet"), str(tmp_path / "registry")

    def load(months, run_ts):
        health.health_registry_load({name: df.where(months) for name, df in tables.items()}, domains, target, run_ts)
        copy = sink.read_current(spark, f"{target}/estabelecimentos_copia").collect()
        assert sorted(r["id"] for r in copy) == list(range(len(copy)))
        return {(r["co_unidade"], r["competencia"]): r["id"] for r in copy}

    first = load("competencia < '202103'", FIRST)
    again = load("competencia = '202003'", SECOND)
    later = load("competencia >= '202103'", SECOND)
    assert first == again and first.items() < later.items()
    assert len(later) == tables["estabelecimentos"].where("co_estado_gestor = 33").select("co_unidade", "competencia").distinct().count()
    assert sink.read_all(spark, f"{target}/periodos").where("complete").select("period").distinct().count() == 24


def test_price_stream_keeps_keys_across_restarts(spark, tmp_path):
    prices = spark.read.parquet(f"{BASE}/precos_postos.parquet")
    arrived, work = str(tmp_path / "arrived"), str(tmp_path / "work")
    for share in (2, 3, 1):
        prices.where(F.col("seq_preco_posto") % share == 0).coalesce(1).write.mode("append").parquet(arrived)
        out = ingest.price_stream_dedup(spark, arrived, None, prices.schema, work)
        assert out.count() == out.select("seq_preco_posto").distinct().count()
    assert {tuple(r) for r in out.collect()} == {tuple(r) for r in prices.distinct().collect()}


def test_alerts_are_added_once(spark, tmp_path):
    # made-up alerts for the test
    alerts = spark.createDataFrame([("A", 1, "high"), ("B", 2, "high"), ("B", 2, "high")], "id_item string, item_line_id long, alerta string")
    marks, target = alerts.select("item_line_id", F.lit("open").alias("avaliacao")), str(tmp_path / "alerts")
    assert procurement.add_alerts(alerts.where("id_item = 'A'"), marks.limit(1), target, FIRST).count() == 1
    for _ in range(2):
        assert sorted(r.id_item for r in procurement.add_alerts(alerts, marks, target, SECOND).collect()) == ["A", "B"]
    found = {name: sorted(r.item_line_id for r in sink.read_together(spark, target, name).collect()) for name in ("alertas", "alertas_hist", "avaliacoes")}
    assert found == {"alertas": [1, 2], "alertas_hist": [1, 2], "avaliacoes": [1, 2]}


def test_catalogue_and_dimensions_are_stored(spark, tmp_path):
    # made-up catalogue lines for the test
    rows = [("1", "10", "100", "1000", "7", "Móveis", "Cadeira", "Cadeira fixa", "Azul"), ("1", "10", "101", "1001,5", "8", "moveis ", "Mesa", "Mesa", None)]
    stage = spark.createDataFrame(rows, "id_tipo string, id_familia string, id_classe string, id_artigo string, id_item string, "
                                        "familia string, classe string, artigo string, descricao_item string")
    found = procurement.load_catalogue(stage, str(tmp_path / "catalogue"), FIRST)
    assert sorted((r.id_item, r.id_artigo) for r in found["catalogo"].collect()) == [(7, 1000), (8, 1002)]
    assert [r.id_familia for r in found["familia"].collect()] == [10]
    assert sorted(r.id_classe for r in found["classe"].collect()) == [100, 101]
    assert sorted(r.id_artigo for r in found["artigo"].collect()) == [1000, 1002]


def test_archive_manifest_grows_by_new_archives(spark, tmp_path):
    # made-up covering message for the test
    messages = spark.createDataFrame([("m1", "a@example.org", "Prezados,\r\nperíodo de 01/01/2021 à 07/01/2021.\r\nEquipe", FIRST)],
                                     "message_id string, sender string, body string, received_at timestamp")
    archives, target = spark.createDataFrame([("x.zip", "m1"), ("y.zip", "m1"), ("z.zip", "m2")], "arquivo string, message_id string"), str(tmp_path / "manifest")
    assert fuel.add_archive_periods(messages, archives.limit(1), "A@example.org", target, FIRST).count() == 1
    for _ in range(2):
        found = fuel.add_archive_periods(messages, archives, "A@example.org", target, SECOND).collect()
        assert sorted((r.arquivo, str(r.data_inicial), str(r.data_final)) for r in found) == [
            ("x.zip", "2021-01-01", "2021-01-07"), ("y.zip", "2021-01-01", "2021-01-07")]


def test_price_surveys_add_new_weeks_of_each_dataset(spark, tmp_path):
    # made-up survey rows for the test
    def weeks(*dates):
        return spark.createDataFrame([(d, "Rio de Janeiro", "Gasolina Comum") for d in dates] + [("01/01/2020", "SÃO PAULO", "GASOLINA COMUM")],
                                     "data_inicial string, estado string, produto string")

    distribution = weeks("05/01/2020").withColumn("produto", F.lit("GASOLINA C COMUM"))
    target = str(tmp_path / "surveys")
    price_surveys.add_price_surveys({"weekly_city": weeks("05/01/2020"), "distribution": distribution}, target, FIRST)
    found = price_surveys.add_price_surveys({"weekly_city": weeks("05/01/2020", "2020-01-12", "12/01/2020"), "distribution": distribution}, target, SECOND)
    assert sorted((r.dataset, str(r.week), r.rows) for r in found.collect()) == [
        ("distribution", "2020-01-05", 1), ("weekly_city", "2020-01-05", 1), ("weekly_city", "2020-01-12", 2)]
