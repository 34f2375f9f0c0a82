"""Teams, services, dispatch centres and station versions, on whole tables and small rows built here."""

import os

from civitas.plans import fuel, health_teams

BASE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_teams_keep_every_row_of_the_state(spark):
    rows = spark.read.parquet(f"{BASE}/equipes_saude.parquet").where("cast(co_municipio AS string) LIKE '33%'")
    found = health_teams.facility_teams_job(spark, BASE)
    assert found.count() == rows.count() > 0
    assert found.where("ds_tp_desativ = 'ATIVA'").count() == rows.where("cd_tp_desativ IS NULL").count()
    assert found.where("ds_equipe IS NOT NULL").count() > 0


def test_services_keep_every_entry(spark):
    rows = spark.read.parquet(f"{BASE}/complementos_estab.parquet").where("co_unidade LIKE '33%'").selectExpr("inline(servicos)")
    found = health_teams.facility_services_job(spark, BASE)
    assert found.count() == rows.count() > 0
    assert found.where("ds_classificacao_servico IS NOT NULL").count() > 0


def test_dispatch_centre_with_missing_parts(spark):
    row = {"co_unidade": "3300100000001", "competencia": "202101", "co_seq_central": 1, "co_tipo_logradouro": "081", "no_logradouro": "LUMA",
           "nu_numero": "S/N", "no_bairro": "CENTRO", "co_municipio_end": 330010, "nu_ddd_tel": "21", "nu_telefone": None, "dt_ativacao": "31/02/2020"}
    table = spark.read.parquet(f"{BASE}/complementos_estab.parquet").schema
    rows = spark.createDataFrame([tuple(row.get(f.name) for f in table)], table)
    lists = spark.createDataFrame([("tipo_logradouro", "081", "RUA")], "tabela string, codigo string, descricao string")
    cities = spark.createDataFrame([("municipios", 330010, "ANGRA")], "tabela string, codigo long, descricao string")
    found = health_teams.dispatch_centres(rows, lists, cities).first()
    assert (found.endereco, found.nu_telefone, found.nu_fax, found.dt_ativacao) == ("RUA LUMA,  - CENTRO, ANGRA - RJ, ", "21", None, None)
    assert health_teams.dispatch_centres_job(spark, BASE).count() > 0


def test_station_versions(spark):
    def line(name, brand):
        values = {"num_cnpj": "1" * 14, "nom_razao_social": name, "sig_uf": "RJ", "nom_bandeira": brand}
        return "".join(values.get(f, "").ljust(width) for f, width in fuel.REGISTER_LAYOUT).rstrip()

    weeks = [("20200101", "A", ""), ("20200108", "A", ""), ("20200115", "B", ""), ("20200122", "A", "X"), ("20200122", "Z", "X")]
    raw = spark.createDataFrame([(f"posto_dados_cadastrais_{day}.txt", line(name, brand)) for day, name, brand in weeks], "arquivo string, linha string")
    found = [(r.versao, str(r.valid_from), r.valid_to and str(r.valid_to), r.nom_razao_social, r.nom_bandeira)
             for r in fuel.station_register_history(raw).orderBy("versao").collect()]
    assert found == [(1, "2020-01-01", "2020-01-15", "A", None), (2, "2020-01-15", "2020-01-22", "B", None), (3, "2020-01-22", None, "A", "X")]
