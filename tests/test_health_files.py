"""Decoders of the other registry files, on small rows built here."""

from civitas.plans import health_files as hf


def test_agreements_and_waste(spark):
    rows = spark.createDataFrame([("3300100000001", "1", "2"), ("3500100000001", "1", "2"), ("3300100000002", "9", None)],
                                 "co_unidade string, co_atendimento_prestado string, co_convenio string")
    care = spark.createDataFrame([("1", "AMBULATORIAL")], "co_atendimento_prestado string, ds_atendimento_prestado string")
    payers = spark.createDataFrame([("2", "SUS"), ("2", "SUS")], "co_convenio string, ds_convenio string")
    out = sorted(tuple(r) for r in hf.facility_agreements(rows, care, payers).collect())
    assert out == [("3300100000001", 1, "AMBULATORIAL", 2, "SUS"), ("3300100000002", 9, None, None, None)]
    waste = spark.createDataFrame([("3300100000001", "3")], "co_unidade string, co_coleta_rejeito string")
    kinds = spark.createDataFrame([("3", "RECICLAVEIS")], "co_coleta_rejeito string, ds_coleta_rejeito string")
    assert [tuple(r) for r in hf.facility_waste(waste, kinds).collect()] == [("3300100000001", 3, "RECICLAVEIS")]


def test_installations_with_public_flag(spark):
    rows = spark.createDataFrame([("3300100000001", "10", "2", "4"), ("3300100000002", "11", "1", "0")],
                                 "co_unidade string, co_instalacao string, qt_instalacao string, nu_leitos string")
    dim = spark.createDataFrame([("10", "1", "SALA CIRURGICA", "2"), ("11", "99", "SALA X", "0")],
                                "co_instalacao string, co_subtipo_instalacao string, ds_instalacao string, tp_instalacao string")
    flag = spark.createDataFrame([("3300100000001", "202101", "Não"), ("3300100000001", "202102", "Sim")],
                                 "co_unidade string, competencia string, tp_sus string")
    out = {r.co_unidade: (r.ds_subtipo_instalacao, r.ds_tp_instalacao, r.tp_sus)
           for r in hf.facility_installations(rows, dim, flag).collect()}
    assert out == {"3300100000001": ("CENTRO CIRURGICO", "HOSPITALAR", "Sim"),
                   "3300100000002": ("SEM CLASSIFICAÇÃO", "URGENCIA/EMERGENCIA", "Não")}


def test_services_use_both_codes(spark):
    rows = spark.createDataFrame([("3300100000001", "100", "1", "1", "x", "S", "n", "S", None)],
                                 "co_unidade string, co_servico string, co_classificacao string, tp_caracteristica string, "
                                 "co_cnpjcpf string, co_ambulatorial string, co_ambulatorial_sus string, co_hospitalar string, "
                                 "co_hospitalar_sus string")
    services = spark.createDataFrame([("100", "Diagnóstico"), ("200", "Outro")], "co_servico_especializado string, ds_servico_especializado string")
    classes = spark.createDataFrame([("1", "100", "Classe certa"), ("1", "200", "Classe errada")],
                                    "co_classificacao_servico string, co_servico_especializado string, ds_classificacao_servico string")
    r = hf.facility_services(rows, services, classes).first()
    assert (r.ds_servico_especializado, r.ds_classificacao_servico, r.tp_caracteristica) == ("DIAGNÓSTICO", "CLASSE CERTA", "PROPRIO")
    assert (r.co_ambulatorial, r.co_ambulatorial_sus, r.co_hospitalar, r.co_hospitalar_sus) == ("SIM", "NAO", "SIM", None)
