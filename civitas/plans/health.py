"""National health-facility registry, cut down to the state and decoded.

Inputs are monthly snapshots keyed by ``competencia`` (``yyyyMM``):

- ``estabelecimentos``: one row per facility and month.
- ``leitos_estab`` / ``equipamentos_estab``: beds and equipment per facility and month.
- ``dominios_cnes``: the registry's code lists, ``(tabela, codigo) -> (codigo_tipo, descricao)``.

Code lists are small dimensions: their size is checked once and they are broadcast; the fact
tables are never shuffled for a lookup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions.codes import BED_TYPES, CLIENTELE, NOT_INFORMED, SHIFTS, map_values
from civitas.functions.geo import make_point, point_wkt
from civitas.functions.numbers import parse_coordinate
from civitas.functions.text import join_present, normalize_label
from civitas.operators.extensions import geocode
from civitas.operators.quality import check_manifest
from civitas.operators.relational import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS, bounded_rows, first_per_key, maybe_broadcast, with_sequence
from civitas.session import cut_lineage, new_run_dir, read_table
from civitas.sinks import tables as sink

STATE_CODE = 33
STATE_ABBREVIATION = "RJ"

# The 30 files every monthly archive of the registry must contain.
REQUIRED_FILES = (
    "rlEstabCentralReg", "rlEstabColetaSelRejeito", "rlEstabComplementar", "rlEstabEquipamento",
    "rlEstabEquipeProf", "rlEstabInstFisiAssist", "rlEstabServClass", "rlEstabSubTipo",
    "rlEstabAtendPrestConv", "tbAtividade", "tbAtividadeEnsino", "tbAtividadeProfissional",
    "tbClassificacaoServico", "tbColetaSeletivaRejeito", "tbConvenio", "tbDadosProfissionalSus",
    "tbEquipamento", "tbEquipe", "tbEstabAtivSecundaria", "tbEstabelecimento", "tbGrupoAtividade",
    "tbInstalFisicaParaAssist", "tbLeito", "tbNaturezaJuridica", "tbServicoEspecializado",
    "tbSubTipo", "tbTipoEquipamento", "tbTipoEstabelecimento", "tbTipoUnidade",
    "tbAtendimentoPrestado",
)
# Registry file behind each snapshot table of this library.
TABLE_FILES = {
    "estabelecimentos": "tbEstabelecimento",
    "leitos_estab": "rlEstabComplementar",
    "equipamentos_estab": "rlEstabEquipamento",
}

FACILITY_COLUMNS = [
    "co_unidade", "competencia", "co_cnes", "cnpj_cpf", "no_razao_social", "no_fantasia", "endereco",
    "co_municipio_gestor", "nm_municipio", "ds_clientela", "ds_turno_atendimento", "ds_tipo_unidade",
    "ds_natureza_jur", "ds_atividade_principal",
]


class CodeLists:
    """Access to the registry's code lists with one size check for all of them."""

    def __init__(self, dominios: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                 max_bytes: int = BROADCAST_MAX_BYTES):
        self.df = dominios
        self.small = bounded_rows(dominios, max_rows, max_bytes)

    def table(self, name: str, key: str = "codigo", with_type: bool = False) -> DataFrame:
        cols = [F.col("codigo").alias(key)]
        if with_type:
            cols.append(F.col("codigo_tipo"))
        cols.append(F.col("descricao"))
        rows = self.df.where(F.col("tabela") == name).select(*cols)
        # (tabela, codigo) rows are copies when repeated; keep one per key
        keys = [key, "codigo_tipo"] if with_type else [key]
        rows = rows.dropDuplicates(keys)
        return F.broadcast(rows) if self.small else rows

    def label(self, df: DataFrame, name: str, on: str, out: str, upper: bool = False) -> DataFrame:
        dim = self.table(name, key="_code")
        value = F.upper(F.col("descricao")) if upper else F.col("descricao")
        dim = dim.select("_code", value.alias(out))
        return df.join(dim, df[on] == dim["_code"], "left").drop("_code")


def format_address(street, number, district, city, postcode, state: str = STATE_ABBREVIATION):
    """``street, number - district, city - RJ, postcode`` with ``, S/N -`` shortened to `` -``."""
    parts = [F.coalesce(c, F.lit("")) for c in (street, number, district, city, postcode)]
    text = F.concat(parts[0], F.lit(", "), parts[1], F.lit(" - "), parts[2], F.lit(", "), parts[3],
                    F.lit(f" - {state}, "), parts[4])
    return F.replace(text, F.lit(", S/N -"), F.lit(" -"))


def health_facilities(facilities: DataFrame, dominios: DataFrame) -> DataFrame:
    """Decoded facility rows of the state (``co_estado_gestor = 33``) per monthly snapshot."""
    codes = CodeLists(dominios)
    state = facilities.where(F.col("co_estado_gestor") == STATE_CODE)
    df = codes.label(state, "municipios", "co_municipio_gestor", "nm_municipio")
    df = codes.label(df, "tbTipoUnidade", "co_tipo_unidade", "ds_tipo_unidade", upper=True)
    df = codes.label(df, "tbNaturezaJuridica", "co_natureza_jur", "ds_natureza_jur", upper=True)
    df = codes.label(df, "tbAtividade", "co_atividade_principal", "ds_atividade_principal", upper=True)
    return df.select(
        "co_unidade", "competencia", "co_cnes",
        join_present([F.col("nu_cnpj_mantenedora"), F.col("nu_cpf"), F.col("nu_cnpj")]).alias("cnpj_cpf"),
        "no_razao_social", "no_fantasia",
        format_address(F.col("no_logradouro"), F.col("nu_endereco"), F.col("no_bairro"),
                       F.col("nm_municipio"), F.col("co_cep")).alias("endereco"),
        "co_municipio_gestor", "nm_municipio",
        map_values(F.col("co_clientela"), CLIENTELE, NOT_INFORMED, NOT_INFORMED).alias("ds_clientela"),
        map_values(F.col("co_turno_atendimento"), SHIFTS, NOT_INFORMED, NOT_INFORMED).alias("ds_turno_atendimento"),
        "ds_tipo_unidade", "ds_natureza_jur", "ds_atividade_principal")


def facility_beds(beds: DataFrame, dominios: DataFrame) -> DataFrame:
    """Bed rows with bed name, bed type and type label; counts as delivered."""
    codes = CodeLists(dominios)
    dim = codes.table("tbLeito", key="_code", with_type=True) \
        .select("_code", F.col("descricao").alias("ds_leito"), F.col("codigo_tipo").alias("tp_leito"))
    df = beds.join(dim, beds["co_leito"] == dim["_code"], "left").drop("_code")
    return df.select("co_unidade", "competencia", "co_leito", "ds_leito", "co_tipo_leito", "tp_leito",
                     map_values(F.col("tp_leito"), BED_TYPES).alias("ds_tipo_leito"), "qt_exist", "qt_sus")


def facility_equipment(equipment: DataFrame, dominios: DataFrame) -> DataFrame:
    """Equipment rows with equipment name (by code and type) and type name."""
    codes = CodeLists(dominios)
    eq = codes.table("tbEquipamento", key="_code", with_type=True) \
        .select("_code", F.col("codigo_tipo").alias("_type"), F.col("descricao").alias("ds_equipamento"))
    df = equipment.join(eq, (equipment["co_equipamento"] == eq["_code"])
                        & (equipment["co_tipo_equipamento"] == eq["_type"]), "left").drop("_code", "_type")
    df = codes.label(df, "tbTipoEquipamento", "co_tipo_equipamento", "ds_tipo_equipamento")
    return df.select("co_unidade", "competencia", "co_equipamento", "ds_equipamento", "co_tipo_equipamento",
                     "ds_tipo_equipamento", "qt_existente", "qt_uso", "tp_sus")


def public_rows(beds: DataFrame, equipment: DataFrame) -> DataFrame:
    """(co_unidade, competencia) of every public bed row (``qt_sus`` not null and not 0) and
    public equipment row (``tp_sus`` = ``S`` in any case), repeats kept. A null count never makes
    a facility public."""
    b = beds.where(F.col("qt_sus").isNotNull() & (F.col("qt_sus") != 0)).select("co_unidade", "competencia")
    e = equipment.where(F.upper(F.col("tp_sus")) == "S").select("co_unidade", "competencia")
    return b.unionByName(e)


def facility_public_flag(facilities: DataFrame, beds: DataFrame, equipment: DataFrame) -> DataFrame:
    """``tp_sus`` = ``Sim`` or ``Não`` for each facility snapshot.

    Snapshot rows and public bed/equipment rows are marked and reduced in one aggregation per
    (facility, period), combined map-side: one shuffle, and facilities absent from the
    registry drop out."""
    keys = ["co_unidade", "competencia"]
    marks = facilities.select(*keys, F.lit(True).alias("_in"), F.lit(False).alias("_pub")).unionByName(
        public_rows(beds, equipment).select(*keys, F.lit(False).alias("_in"), F.lit(True).alias("_pub")))
    flags = marks.groupBy(*keys).agg(F.max("_in").alias("_in"), F.max("_pub").alias("_pub")).where(F.col("_in"))
    return flags.select(*keys, F.when(F.col("_pub"), F.lit("Sim")).otherwise(F.lit("Não")).alias("tp_sus"))


def kept_periods(as_of: dt.date) -> list[str]:
    """Snapshot months kept for history as of ``as_of``: 1-5, 6, 12, 18, 24 and 30 months back,
    and December of each of the three previous years; never the current month."""
    def back(k):
        months = as_of.year * 12 + (as_of.month - 1) - k
        return f"{months // 12:04d}{months % 12 + 1:02d}"
    current = back(0)
    kept = {back(k) for k in (1, 2, 3, 4, 5, 6, 12, 18, 24, 30)}
    kept |= {f"{as_of.year - y:04d}12" for y in (1, 2, 3)}
    kept.discard(current)
    return sorted(kept)


def select_snapshots(facilities: DataFrame, as_of: dt.date) -> DataFrame:
    """Kept periods present in the registry with their number of distinct facilities. The period
    list is a literal ``IN`` filter, so a table partitioned by period prunes the rest."""
    kept = facilities.where(F.col("competencia").isin(kept_periods(as_of)))
    return kept.groupBy("competencia").agg(F.countDistinct("co_unidade").alias("facilities"))


def facility_last_known_location(facilities: DataFrame) -> DataFrame:
    """Latest snapshot with both coordinates readable, per facility, and its coordinates."""
    located = facilities.select("co_unidade", "competencia",
                                parse_coordinate(F.col("nu_latitude")).alias("latitude"),
                                parse_coordinate(F.col("nu_longitude")).alias("longitude")) \
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
               & ~F.isnan("latitude") & ~F.isnan("longitude"))
    return first_per_key(located, ["co_unidade"], ["competencia", "latitude", "longitude"], descending=True)


def facility_presence_changes(facilities: DataFrame) -> DataFrame:
    """Facilities appearing in or dropping out of the registry between consecutive snapshots.

    Every snapshot row marks its facility as present in its own period and as present before
    in the next period; one aggregation per (facility, period), combined map-side, then tells
    'appeared' (present, not before; never for the first period) from 'disappeared' (before, not
    present). The period list, one row per month, is the only other input."""
    periods = facilities.select("competencia").distinct()
    # one row per month: ordering the period list in one task is bounded
    ordered = periods.select("competencia", F.lead("competencia").over(Window.orderBy("competencia")).alias("_next"),
                             F.lag("competencia").over(Window.orderBy("competencia")).isNull().alias("_first"))
    marks = facilities.select("co_unidade", "competencia").join(maybe_broadcast(ordered), "competencia")
    events = marks.select("co_unidade", F.explode(F.array(
        F.struct(F.col("competencia").alias("p"), F.lit(True).alias("now"), F.lit(False).alias("before"),
                 F.col("_first").alias("first")),
        F.struct(F.col("_next").alias("p"), F.lit(False).alias("now"), F.lit(True).alias("before"),
                 F.lit(False).alias("first")))).alias("e"))
    flags = events.select("co_unidade", "e.*").where(F.col("p").isNotNull()) \
        .groupBy("co_unidade", F.col("p").alias("competencia")) \
        .agg(F.max("now").alias("now"), F.max("before").alias("before"), F.max("first").alias("first"))
    change = F.when(F.col("now") & ~F.col("before") & ~F.col("first"), F.lit("appeared")) \
        .when(F.col("before") & ~F.col("now"), F.lit("disappeared"))
    return flags.select("co_unidade", "competencia", change.alias("change")).where(F.col("change").isNotNull())


def beds_by_city(beds: DataFrame, facilities: DataFrame, dominios: DataFrame) -> DataFrame:
    """Existing and public beds per month and city for facilities of the state; exact repeated bed
    rows count once."""
    codes = CodeLists(dominios)
    state = facilities.where(F.col("co_estado_gestor") == STATE_CODE) \
        .select("co_unidade", "competencia", "co_municipio_gestor").distinct()
    unique_beds = beds.distinct()
    joined = unique_beds.join(state, ["co_unidade", "competencia"], "inner")
    agg = joined.groupBy("competencia", "co_municipio_gestor").agg(
        F.sum("qt_exist").cast("bigint").alias("qt_exist"),
        F.sum(F.coalesce("qt_sus", F.lit(0))).cast("bigint").alias("qt_sus"),
        F.countDistinct("co_unidade").alias("facilities"))
    agg = codes.label(agg, "municipios", "co_municipio_gestor", "nm_municipio")
    return agg.select("competencia", "co_municipio_gestor", "nm_municipio", "qt_exist", "qt_sus", "facilities")


def facility_counts_by_type(facilities: DataFrame, dominios: DataFrame) -> DataFrame:
    """State facilities per month and facility type, with the type label."""
    codes = CodeLists(dominios)
    state = facilities.where(F.col("co_estado_gestor") == STATE_CODE)
    agg = state.groupBy("competencia", "co_tipo_unidade").agg(F.countDistinct("co_unidade").alias("facilities"))
    agg = codes.label(agg, "tbTipoUnidade", "co_tipo_unidade", "ds_tipo_unidade")
    return agg.select("competencia", "co_tipo_unidade", "ds_tipo_unidade", "facilities")


def number_facility_rows(facilities: DataFrame) -> DataFrame:
    """Gap-free id from 0 in (competencia, co_unidade) order, without a single-task sort."""
    rows = facilities.select("co_unidade", "competencia")
    return with_sequence(rows, ["competencia", "co_unidade"], "id").select("id", "co_unidade", "competencia")


def snapshot_manifest(tables: dict) -> DataFrame:
    """File manifest of the monthly archives as the snapshot tables show it: one row per period
    and registry file that delivered rows for that period."""
    parts = [df.select(F.col("competencia").alias("period")).distinct()
             .select("period", F.concat(F.lit(TABLE_FILES[name]), F.col("period"), F.lit(".csv")).alias("file_name"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_period_manifest(files: DataFrame, required=REQUIRED_FILES):
    """(kept files, per-period status) of a monthly archive manifest; see :func:`check_manifest`."""
    return check_manifest(files, list(required), "period", "file_name")


def locate_public_facilities(decoded: DataFrame, public_flag: DataFrame, located: DataFrame | None,
                             resolver: DataFrame) -> DataFrame:
    """Points for public facilities not yet located: latest address per facility, resolved
    through ``resolver`` (address -> latitude, longitude, location_type, endereco_geocoder,
    status); failures drop out."""
    public = public_flag.where(F.col("tp_sus") == "Sim").select("co_unidade", "competencia")
    candidates = decoded.join(public, ["co_unidade", "competencia"], "left_semi") \
        .select("co_unidade", "competencia", "co_cnes", "endereco")
    latest = first_per_key(candidates, ["co_unidade"], ["competencia", "co_cnes", "endereco"], descending=True)
    if located is not None:
        latest = latest.join(located.select("co_unidade").distinct(), "co_unidade", "left_anti")
    latest = latest.withColumn("_address_key", normalize_label(F.col("endereco")))
    res = resolver.withColumn("address", normalize_label(F.col("address")))
    points = geocode(latest, "_address_key", res)
    point = make_point(F.col("longitude"), F.col("latitude"))
    return points.select("co_unidade", "co_cnes", "endereco", "latitude", "longitude", "location_type",
                         "endereco_geocoder", point_wkt(point).alias("geom"))


def registry_resolver(facilities: DataFrame, dominios: DataFrame) -> DataFrame:
    """An address resolver built from the registry's own coordinates: for each address, the
    coordinates of its latest located snapshot. Addresses without coordinates stay unresolved."""
    decoded = health_facilities(facilities, dominios)
    coords = facilities.select("co_unidade", "competencia",
                               parse_coordinate(F.col("nu_latitude")).alias("latitude"),
                               parse_coordinate(F.col("nu_longitude")).alias("longitude"))
    joined = decoded.select("co_unidade", "competencia", F.col("endereco").alias("address")) \
        .join(coords, ["co_unidade", "competencia"])
    joined = joined.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    best = first_per_key(joined.select("address", "competencia", "latitude", "longitude"), ["address"],
                         ["competencia", "latitude", "longitude"], descending=True)
    return best.select("address", "latitude", "longitude", F.lit("REGISTRY").alias("location_type"),
                       F.col("address").alias("endereco_geocoder"), F.lit("OK").alias("status"))


def numbered_copy(facilities: DataFrame, ids_target: str, load_id: str) -> DataFrame:
    """All facility rows with a lasting ``id``.

    The number given to a facility and month is stored below ``ids_target`` and kept when the month is
    loaded again; new ones take the next free numbers, in order, so numbers have no gaps. Only rows
    that a later load no longer delivers leave their number unused."""
    key, spark = ["competencia", "co_unidade"], facilities.sparkSession
    rows, stored = facilities.dropDuplicates(key), sink.read_all(spark, ids_target)
    new, start = rows.select(*key), 0
    if stored is not None:
        new, start = new.join(stored, key, "left_anti"), stored.agg(F.coalesce(F.max("id") + 1, F.lit(0))).first()[0]
    sink.append_table(with_sequence(new, key, "id", start=start), ids_target, load_id)
    return rows.join(sink.read_all(spark, ids_target).withColumn("competencia", F.col("competencia").cast("string")), key)


def health_registry_load(tables: dict, dominios: DataFrame, target: str, run_ts: dt.datetime,
                         required=tuple(TABLE_FILES.values())) -> dict:
    """Monthly load: check each period's manifest, then publish decoded facilities, beds,
    equipment and the public flag with one partition per period (a period replaces only its
    own partition), a second copy of all stored facilities with a lasting, gap-free id, the status
    of each period, and the public facilities still without a location. Periods missing a required
    file are skipped; their status says which."""
    from civitas.plans.procurement import new_load_id

    load_id = new_load_id(run_ts)
    _, status = check_period_manifest(snapshot_manifest(tables), required)
    status = cut_lineage(status)
    complete = status.where("complete").select(F.col("period").alias("competencia"))
    fac = tables["estabelecimentos"].join(complete, "competencia", "left_semi")
    beds = tables["leitos_estab"].join(complete, "competencia", "left_semi")
    equipment = tables["equipamentos_estab"].join(complete, "competencia", "left_semi")
    ts = F.lit(run_ts).cast("timestamp")
    decoded = health_facilities(fac, dominios)
    outputs = {
        "estabelecimentos": decoded,
        "leitos": facility_beds(beds, dominios),
        "equipamentos": facility_equipment(equipment, dominios),
        "estabelecimentos_sus": facility_public_flag(fac, beds, equipment),
    }
    spark = decoded.sparkSession
    sink.run_writes([(lambda df=df, name=name: sink.replace_partitions(
        df.withColumn("dt_carga", ts), f"{target}/{name}", "competencia", load_id)) for name, df in outputs.items()])
    # the later steps read what this load wrote instead of decoding the snapshots again
    written = sink.read_load(spark, f"{target}/estabelecimentos", load_id)
    flags = sink.read_load(spark, f"{target}/estabelecimentos_sus", load_id)
    if written is not None:
        decoded = written.select(*decoded.columns)
        flags = flags.select(*outputs["estabelecimentos_sus"].columns)
    else:
        flags = outputs["estabelecimentos_sus"]
    current = sink.read_current_partitions(spark, f"{target}/estabelecimentos", "competencia")
    if current is not None:
        sink.replace_table(numbered_copy(current, f"{target}/numeracao", load_id), f"{target}/estabelecimentos_copia", load_id)
    sink.append_table(status.withColumn("dt_carga", ts), f"{target}/periodos", load_id)
    public = flags.where(F.col("tp_sus") == "Sim")
    located = sink.read_all(spark, f"{target}/localizacoes")
    pending = decoded.join(public, ["co_unidade", "competencia"], "left_semi").select("co_unidade").distinct()
    if located is not None:
        pending = pending.join(located.select("co_unidade"), "co_unidade", "left_anti")
    sink.replace_table(pending, f"{target}/a_localizar", load_id, skip_empty=False)
    skipped = status.where(~F.col("complete"))
    return {"status": status, "skipped": skipped,
            "facilities": sink.read_current_partitions(spark, f"{target}/estabelecimentos",
                                                       "competencia")}


# ---------------------------------------------------------------- jobs (spark, base folder)


def _tables(spark: SparkSession, base: str) -> dict:
    return {name: read_table(spark, base, name) for name in TABLE_FILES}


def health_facilities_job(spark: SparkSession, base: str) -> DataFrame:
    return health_facilities(read_table(spark, base, "estabelecimentos"), read_table(spark, base, "dominios_cnes"))


def facility_beds_job(spark: SparkSession, base: str) -> DataFrame:
    return facility_beds(read_table(spark, base, "leitos_estab"), read_table(spark, base, "dominios_cnes"))


def facility_equipment_job(spark: SparkSession, base: str) -> DataFrame:
    return facility_equipment(read_table(spark, base, "equipamentos_estab"), read_table(spark, base, "dominios_cnes"))


def facility_public_flag_job(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return facility_public_flag(t["estabelecimentos"], t["leitos_estab"], t["equipamentos_estab"])


def select_snapshots_job(spark: SparkSession, base: str, as_of: dt.date = dt.date(2021, 12, 15)) -> DataFrame:
    return select_snapshots(read_table(spark, base, "estabelecimentos"), as_of)


def facility_last_known_location_job(spark: SparkSession, base: str) -> DataFrame:
    return facility_last_known_location(read_table(spark, base, "estabelecimentos"))


def facility_presence_changes_job(spark: SparkSession, base: str) -> DataFrame:
    return facility_presence_changes(read_table(spark, base, "estabelecimentos"))


def beds_by_city_job(spark: SparkSession, base: str) -> DataFrame:
    return beds_by_city(read_table(spark, base, "leitos_estab"), read_table(spark, base, "estabelecimentos"),
                        read_table(spark, base, "dominios_cnes"))


def facility_counts_by_type_job(spark: SparkSession, base: str) -> DataFrame:
    return facility_counts_by_type(read_table(spark, base, "estabelecimentos"), read_table(spark, base, "dominios_cnes"))


def number_facility_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return number_facility_rows(read_table(spark, base, "estabelecimentos"))


def check_period_manifest_job(spark: SparkSession, base: str, target: str | None = None,
                              run_ts: dt.datetime | None = None) -> DataFrame:
    """Status of each period. It is stored below ``target`` together with the required files kept."""
    from civitas.plans.procurement import new_load_id

    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    target, load_id = target or new_run_dir(spark, "period_manifest"), new_load_id(run_ts)
    kept, status = check_period_manifest(snapshot_manifest(_tables(spark, base)))
    sink.publish_together({"arquivos": kept, "periodos": status}, target, load_id)
    return sink.read_together(spark, target, "periodos", load_id)


def facility_geocoding_job(spark: SparkSession, base: str, target: str | None = None,
                           run_ts: dt.datetime | None = None) -> DataFrame:
    """Locate public facilities not yet located and append their points to ``target``."""
    from civitas.plans.procurement import new_load_id

    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    target = target or new_run_dir(spark, "facility_locations")
    t = _tables(spark, base)
    dominios = read_table(spark, base, "dominios_cnes")
    decoded = health_facilities(t["estabelecimentos"], dominios)
    flag = facility_public_flag(t["estabelecimentos"], t["leitos_estab"], t["equipamentos_estab"])
    located = sink.read_all(spark, target)
    points = locate_public_facilities(decoded, flag, located, registry_resolver(t["estabelecimentos"], dominios))
    sink.insert_missing_into(points, target, ["co_unidade"], new_load_id(run_ts))
    stored = sink.read_all(spark, target)
    return points.limit(0) if stored is None else stored


def health_registry_load_job(spark: SparkSession, base: str, target: str | None = None,
                             run_ts: dt.datetime | None = None) -> DataFrame:
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    result = health_registry_load(_tables(spark, base), read_table(spark, base, "dominios_cnes"),
                                  target or new_run_dir(spark, "health_registry"), run_ts)
    facilities = result["facilities"]
    if facilities is None:
        return health_facilities(read_table(spark, base, "estabelecimentos"),
                                 read_table(spark, base, "dominios_cnes")).limit(0)
    return facilities.select(*FACILITY_COLUMNS)
