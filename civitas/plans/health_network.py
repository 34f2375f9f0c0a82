"""The state's health network: types of its facilities, people who work there, and each city's share.

Inputs are the monthly registry tables described in :mod:`civitas.plans.health`, the health teams with
their lists of members (``equipes_saude``) and the code lists with text codes (``listas_cnes``)."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.plans.health import STATE_CODE, facility_public_flag
from civitas.plans.health_teams import STATE_CODE as STATE_PREFIX
from civitas.plans.health_teams import described
from civitas.session import cut_lineage, new_run_dir, read_table
from civitas.sinks import tables as sink

MONTHLY = ["estabelecimentos", "leitos_estab", "equipamentos_estab", "equipes_saude"]


def facility_subtypes(facilities: DataFrame, complements: DataFrame, domains: DataFrame, lists: DataFrame) -> DataFrame:
    """Type and subtype of each facility and month, from the newest snapshot until then that knows the type.

    Snapshots and months of a facility are read in one ordered pass, which carries the last known pair
    forward; a subtype never comes from another snapshot than its type."""
    pair = F.struct(F.col("competencia").alias("snapshot"), F.col("co_tipo_unidade").cast("long").alias("co_tipo_unidade"),
                    F.col("co_sub_tipo_unidade").alias("co_sub_tipo_unidade"))
    known = complements.where("co_tipo_unidade IS NOT NULL").select("co_unidade", "competencia", pair.alias("pair"), F.lit(True).alias("snapshot_row"))
    months = facilities.where(F.col("co_estado_gestor") == STATE_CODE).select(
        "co_unidade", "competencia", F.lit(None).cast(known.schema["pair"].dataType).alias("pair"), F.lit(False).alias("snapshot_row"))
    # a month's own snapshot comes before the month
    until_now = Window.partitionBy("co_unidade").orderBy("competencia", F.desc("snapshot_row"), "pair")
    rows = known.union(months).withColumn("pair", F.last("pair", ignorenulls=True).over(until_now)).where("NOT snapshot_row")
    rows = described(rows.select("co_unidade", "competencia", "pair.*"), domains, "tbTipoUnidade", F.col("co_tipo_unidade"), "ds_tipo_unidade")
    subtypes = lists.where("tabela = 'tbSubTipo'").groupBy(F.col("codigo_pai").alias("co_tipo_unidade"), F.col("codigo").alias("co_sub_tipo_unidade")) \
        .agg(F.min("descricao").alias("ds_sub_tipo_unidade"))
    return rows.join(subtypes, ["co_tipo_unidade", "co_sub_tipo_unidade"], "left").select(
        "co_unidade", "competencia", "snapshot", "co_tipo_unidade", "ds_tipo_unidade", "co_sub_tipo_unidade", "ds_sub_tipo_unidade")


def team_members(teams: DataFrame) -> DataFrame:
    """One row per listed member of the teams in the state's cities, with the team's keys."""
    return teams.where(F.col("co_municipio").cast("string").startswith(STATE_PREFIX)).select(
        "co_municipio", "co_unidade", "competencia", "co_area", "seq_equipe", F.inline("membros"))


def facility_staff(teams: DataFrame, lists: DataFrame) -> DataFrame:
    """Team members with name, occupation and employment link; codes without a match give null."""
    df = team_members(teams)
    for name, code, out in [("profissionais", "co_profissional_sus", "no_profissional"),
                            ("tbAtividadeProfissional", "co_cbo", "ds_atividade_profissional"),
                            ("vinculo", "ind_vinculacao", "ds_vinculo"), ("cargo", "ind_vinculacao", "ds_cargo"),
                            ("contrato", "ind_vinculacao", "ds_contrato")]:
        df = described(df, lists, name, F.col(code), out)
    return df.select("co_municipio", "co_unidade", "competencia", "co_area", "seq_equipe", "co_profissional_sus", "no_profissional", "co_cbo",
                     "ds_atividade_profissional", "ds_vinculo", "ds_cargo", "ds_contrato", "ind_vinculacao", "tp_sus_nao_sus")


def concurrent_staff(teams: DataFrame, lists: DataFrame) -> DataFrame:
    """People listed at two facilities or more in one month, with distinct facilities, cities, teams and
    employment links. Repeated entries are dropped first; the counts are exact."""
    entries = team_members(teams).where("co_profissional_sus IS NOT NULL").select(
        "competencia", "co_profissional_sus", "co_unidade", "co_municipio", "co_area", "seq_equipe", "ind_vinculacao").distinct()
    people = entries.groupBy("competencia", "co_profissional_sus").agg(
        F.countDistinct("co_unidade").alias("facilities"), F.countDistinct("co_municipio").alias("cities"),
        F.countDistinct(F.struct("co_municipio", "co_area", "seq_equipe")).alias("teams"), F.countDistinct("ind_vinculacao").alias("links")).where("facilities >= 2")
    return described(people, lists, "profissionais", F.col("co_profissional_sus"), "no_profissional").select(
        "competencia", "co_profissional_sus", "no_profissional", "facilities", "cities", "teams", "links")


def staff_history(teams: DataFrame, lists: DataFrame) -> DataFrame:
    """Unbroken stays of people at facilities, with the occupations they had there.

    A stay lasts as long as the person is listed in every month that the teams were delivered for."""
    months = teams.select("competencia").distinct()
    # one row for each month: numbering them in one task is bounded
    months = months.withColumn("month", F.row_number().over(Window.orderBy("competencia")))
    listed = (team_members(teams).where("co_profissional_sus <> ''")
              .groupBy("co_profissional_sus", "co_unidade", "competencia").agg(F.collect_set("co_cbo").alias("occupations")))
    at_facility = Window.partitionBy("co_profissional_sus", "co_unidade").orderBy("month")
    # within a stay, months and rows advance together
    stays = listed.join(months, "competencia").withColumn("stay", F.col("month") - F.row_number().over(at_facility))
    stays = stays.groupBy("co_profissional_sus", "co_unidade", "stay").agg(
        F.min("competencia").alias("first_month"), F.max("competencia").alias("last_month"), F.count("month").alias("months"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("occupations")))).alias("occupations"))
    return described(stays, lists, "profissionais", F.col("co_profissional_sus"), "no_profissional").select(
        "co_profissional_sus", "no_profissional", "co_unidade", "first_month", "last_month", "months", "occupations")


# ---------------------------------------------------------------- health network by city


def city_network(tables: dict, domains: DataFrame) -> DataFrame:
    """Per month and city: facilities, public ones, public beds, active teams and their members.

    Beds and teams belong to their facility's city. A person in several teams of a city counts once."""
    key = ["co_unidade", "competencia"]
    facilities = tables["estabelecimentos"]
    counted = (facilities.where(F.col("co_estado_gestor") == STATE_CODE).where("co_municipio_gestor IS NOT NULL")
               .select(*key, "co_municipio_gestor").distinct())
    public = facility_public_flag(facilities, tables["leitos_estab"], tables["equipamentos_estab"]).where("tp_sus = 'Sim'").select(*key, F.lit(1).alias("public"))
    beds = tables["leitos_estab"].distinct().groupBy(*key).agg(F.sum("qt_sus").alias("qt_sus"))
    active = tables["equipes_saude"].where("cd_tp_desativ IS NULL")
    teams = active.groupBy(*key).agg(F.count("seq_equipe").alias("teams"))
    city = ["competencia", "co_municipio_gestor"]
    members = (active.select(*key, F.explode("membros.co_profissional_sus").alias("person")).join(counted, key)
               .groupBy(*city).agg(F.countDistinct("person").alias("members")))
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for c, name in (("public", "public_facilities"), ("qt_sus", "qt_sus"), ("teams", "teams"))]
    rows = reduce(lambda a, b: a.join(b, key, "left"), [counted, public, beds, teams]).groupBy(*city).agg(F.count("co_unidade").alias("facilities"), *sums)
    rows = rows.join(members, city, "left").fillna(0, ["members"])
    return described(rows, domains, "municipios", F.col("co_municipio_gestor"), "nm_municipio").select(
        *city, "nm_municipio", "facilities", "public_facilities", "qt_sus", "teams", "members")


def month_digests(tables: dict, domains: DataFrame) -> DataFrame:
    """``competencia`` and ``digest`` of all rows of the month, whatever their order; city names count
    for every month."""
    def digest(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("rows"))

    cities = digest(domains.where("tabela = 'municipios'")).first()
    parts = reduce(DataFrame.union, [digest(df, "competencia").withColumn("table", F.lit(name)) for name, df in tables.items()])
    content = F.to_json(F.array_sort(F.collect_list(F.struct("table", "n", "rows"))))
    return parts.groupBy("competencia").agg(F.sha2(F.concat(content, F.lit(str(tuple(cities)))), 256).alias("digest"))


def refresh_city_network(tables: dict, domains: DataFrame, target: str, run_ts: dt.datetime) -> DataFrame:
    """Bring the table ``rede`` below ``target`` up to date and return it.

    Only months whose inputs changed since the last run are computed and written again. Their digests
    are stored after the rows, so a run that stops on the way is made up for by the next one."""
    from civitas.plans.procurement import new_load_id

    spark, load_id = domains.sparkSession, new_load_id(run_ts)
    digests = cut_lineage(month_digests(tables, domains))
    stored = sink.read_current(spark, f"{target}/meses")
    changed = digests if stored is None else digests.join(stored, ["competencia", "digest"], "left_anti")
    if not changed.isEmpty():
        some = {name: df.join(changed, "competencia", "left_semi") for name, df in tables.items()}
        sink.replace_partitions(cut_lineage(city_network(some, domains)), f"{target}/rede", "competencia", load_id)
        sink.replace_table(digests, f"{target}/meses", load_id)
    rows, columns = sink.read_current_partitions(spark, f"{target}/rede", "competencia"), city_network(tables, domains).columns
    if rows is None:
        return city_network(tables, domains).limit(0)
    present = tables["estabelecimentos"].where(F.col("co_estado_gestor") == STATE_CODE).where("co_municipio_gestor IS NOT NULL")
    return rows.join(present.select("competencia").distinct(), "competencia", "left_semi").select(*columns)


# ---------------------------------------------------------------- jobs (spark, base folder)


def facility_subtypes_job(spark: SparkSession, base: str) -> DataFrame:
    return facility_subtypes(*(read_table(spark, base, t) for t in ("estabelecimentos", "complementos_estab", "dominios_cnes", "listas_cnes")))


def facility_staff_job(spark: SparkSession, base: str) -> DataFrame:
    return facility_staff(read_table(spark, base, "equipes_saude"), read_table(spark, base, "listas_cnes"))


def concurrent_staff_job(spark: SparkSession, base: str) -> DataFrame:
    return concurrent_staff(read_table(spark, base, "equipes_saude"), read_table(spark, base, "listas_cnes"))


def staff_history_job(spark: SparkSession, base: str) -> DataFrame:
    return staff_history(read_table(spark, base, "equipes_saude"), read_table(spark, base, "listas_cnes"))


def city_health_network_job(spark: SparkSession, base: str, target: str | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return refresh_city_network({t: read_table(spark, base, t) for t in MONTHLY}, read_table(spark, base, "dominios_cnes"),
                                target or new_run_dir(spark, "city_health_network"), run_ts)
