"""Fuel stations: the weekly fixed-width register, station prices, products and sanctions.

Inputs:

- ``postos_cadastro``: register lines as received (``arquivo``, fixed-width ``linha``).
- ``precos_postos``: price collections, fields already cut from their fixed-width file.

The register is small next to the prices; adaptive execution broadcasts it where its measured size
allows. One station can hold a large share of all price rows, so nothing here groups a whole station into
one task: per-station results are aggregates with map-side combine, and the previous-price
computation splits stations with very many records by day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions.dates import parse_yyyymmdd, week_start
from civitas.functions.numbers import parse_decimal
from civitas.functions.text import normalize_label
from civitas.operators.incremental import rows_after_mark
from civitas.operators.relational import first_per_key
from civitas.session import new_run_dir, read_table
from civitas.sinks import tables as sink
from civitas.sources.fixed_width import cut_fixed_width

STATE = "RJ"

# Field widths of the station register file (1523 characters per line).
REGISTER_LAYOUT = [
    ("num_cnpj", 14), ("nom_razao_social", 155), ("nom_fantasia", 155), ("num_registro_posto", 20),
    ("dsc_endereco", 150), ("dsc_numero", 20), ("dsc_complemento", 500), ("nom_bairro", 72),
    ("nom_municipio", 72), ("nom_estado", 72), ("sig_uf", 2), ("num_cep", 8), ("num_despacho", 20),
    ("dat_publicacao", 8), ("dsc_situacao", 100), ("nom_bandeira", 155),
]
# Field widths of the station products file (134 characters per line).
PRODUCT_LAYOUT = [("seq_produto_posto", 10), ("num_cnpj", 14), ("cod_produto", 10), ("nom_produto", 100)]
# Field widths of the station prices file (396 characters per line).
PRICE_LAYOUT = [
    ("seq_preco_posto", 10), ("num_cnpj", 14), ("nom_tipo_operacao", 50), ("nom_tipo_modalidade", 50),
    ("dat_coleta", 8), ("nom_produto", 100), ("val_coleta", 9), ("nom_fornecedor", 155),
]
# Field widths of the station proceedings (sanctions) file (4520 characters per line).
SANCTION_LAYOUT = [
    ("seq_processo_posto", 10), ("num_cnpj", 14), ("num_processo", 23), ("num_df", 30),
    ("dat_transito_julgado", 8), ("dsc_decisao_definitiva", 3), ("val_multa_1_instancia", 16),
    ("dsc_outras_penal_1_inst", 200), ("val_multa_2_instancia", 16), ("dsc_outras_penal_2_inst", 200),
    ("dsc_dispositivo_legal", 4000),
]

PRICE = "decimal(12,3)"
PRICE_NULL_TOKENS = ("N/D",)
#: A station with up to so many records has them put in order together, any other day by day. Those of one
#: of its products then about fit the 4096 rows that a window keeps in memory.
TOGETHER = 10_000

REGISTER_OUT = ["num_cnpj", "arquivo", "nom_razao_social", "nom_fantasia", "nom_municipio", "sig_uf",
                "dsc_situacao", "nom_bandeira", "dat_publicacao"]
PRICE_OUT = ["seq_preco_posto", "num_cnpj", "nom_tipo_operacao", "nom_tipo_modalidade", "dat_coleta",
             "nom_produto", "val_coleta", "nom_fornecedor", "arquivo"]


def parse_station_register(raw: DataFrame) -> DataFrame:
    """Register lines cut into their sixteen trimmed fields (empty -> null), ``arquivo`` kept."""
    return cut_fixed_width(raw, "linha", REGISTER_LAYOUT, keep=["arquivo"])


def state_register(raw: DataFrame, state: str = STATE) -> DataFrame:
    return parse_station_register(raw).where(F.col("sig_uf") == state)


def current_station_register(raw: DataFrame, state: str = STATE) -> DataFrame:
    """Latest register entry of each station of the state: its line from the latest file, the
    smallest line text when that file holds several. Two aggregations (per station and file,
    then per station), both combined map-side."""
    cut = cut_fixed_width(raw, "linha", REGISTER_LAYOUT, keep=["arquivo", "linha"]).where(F.col("sig_uf") == state)
    fields = [c for c, _ in REGISTER_LAYOUT if c != "num_cnpj"]
    row = F.struct(*[F.col(c) for c in fields])
    per_file = cut.groupBy("num_cnpj", "arquivo").agg(F.min_by(row, F.col("linha")).alias("_row"))
    latest = per_file.groupBy("num_cnpj").agg(F.max_by(F.struct("arquivo", "_row"), F.col("arquivo")).alias("_v"))
    out = latest.select("num_cnpj", F.col("_v.arquivo").alias("arquivo"),
                        *[F.col("_v._row")[c].alias(c) for c in fields])
    return out.withColumn("dat_publicacao", parse_yyyymmdd(F.col("dat_publicacao"))).select(*REGISTER_OUT)


VERSION_FIELDS = ["nom_razao_social", "nom_fantasia", "nom_municipio", "dsc_situacao", "nom_bandeira"]


def station_register_history(raw: DataFrame, state: str = STATE) -> DataFrame:
    """Versions of each station's name, city, status and brand, with the dates they held.

    A weekly file starts a new version when one of these fields differs from the station's previous
    file. Of several lines of a station in one file, the smallest counts."""
    lines = cut_fixed_width(raw, "linha", REGISTER_LAYOUT, keep=["arquivo", "linha"])
    lines = lines.where((F.col("sig_uf") == state) & F.col("num_cnpj").isNotNull())
    weekly = lines.groupBy("num_cnpj", "arquivo").agg(F.min_by(F.struct(*VERSION_FIELDS), "linha").alias("now"))
    files = Window.partitionBy("num_cnpj").orderBy("arquivo")
    starts = weekly.withColumn("before", F.lag("now").over(files)).where(~F.col("now").eqNullSafe(F.col("before")))
    dated = starts.withColumn("valid_from", parse_yyyymmdd(F.regexp_extract("arquivo", r"([0-9]{8})\.txt$", 1)))
    return dated.select("num_cnpj", F.row_number().over(files).alias("versao"), "valid_from",
                        F.lead("valid_from").over(files).alias("valid_to"), "now.*")


def known_stations(raw_register: DataFrame, state: str = STATE) -> DataFrame:
    """Distinct tax ids of stations with any register line of the state."""
    return state_register(raw_register, state).select("num_cnpj").where(F.col("num_cnpj").isNotNull()).distinct()


def typed_prices(prices: DataFrame, columns=PRICE_OUT, dedup: bool = True) -> DataFrame:
    """Price records typed: ``val_coleta`` trimmed with null, empty and ``N/D`` as null and the
    comma as decimal mark; ``dat_coleta`` from ``yyyymmdd`` (invalid -> null).

    Only ``columns`` (plus ``seq_preco_posto``) are read. Repeated records are identical copies,
    so with ``dedup`` a hash ``distinct`` on just those columns leaves one row per
    ``seq_preco_posto``; callers whose result keeps one row per key anyway pass ``dedup=False``
    and save the shuffle."""
    cols = [c for c in PRICE_OUT if c == "seq_preco_posto" or c in columns]
    raw = prices.select(*cols)
    if dedup:
        raw = raw.distinct()
    typing = {"dat_coleta": parse_yyyymmdd(F.col("dat_coleta")),
              "val_coleta": parse_decimal(F.col("val_coleta"), PRICE, PRICE_NULL_TOKENS)}
    return raw.select(*[typing[c].alias(c) if c in typing else F.col(c) for c in cols])


def station_prices(prices: DataFrame, raw_register: DataFrame, stations: DataFrame | None = None,
                   columns=PRICE_OUT, dedup: bool = True):
    """(typed prices of known stations, rejected prices of unknown stations).

    Known stations are those of the register (plus ``stations``, e.g. stored ones). A
    station list that turns out small is broadcast at run time; otherwise the join is shuffled, and
    split where one station is hot. ``dedup`` as in :func:`typed_prices`."""
    known = known_stations(raw_register)
    if stations is not None:
        known = known.unionByName(stations.select("num_cnpj")).distinct()
    typed = typed_prices(prices, columns, dedup)
    accepted = typed.join(known, "num_cnpj", "left_semi").select(*typed.columns)
    rejected = typed.join(known, "num_cnpj", "left_anti").select(*typed.columns) \
        .withColumn("reason", F.lit("unknown_station"))
    return accepted, rejected


SALE_COLUMNS = ("seq_preco_posto", "num_cnpj", "dat_coleta", "nom_produto", "val_coleta")


def valid_sales(prices: DataFrame, columns=SALE_COLUMNS, dedup: bool = True) -> DataFrame:
    """Typed records with a valid date, a price above zero and the normalized product name."""
    return typed_prices(prices, columns, dedup).where(F.col("dat_coleta").isNotNull() & (F.col("val_coleta") > 0)) \
        .withColumn("produto", normalize_label(F.col("nom_produto")))


def weekly_city_price_survey(prices: DataFrame, raw_register: DataFrame) -> DataFrame:
    """Weekly resale statistics per city and product in the published survey's shape: stations
    surveyed, mean, sample standard deviation, min, max and coefficient of variation of sale prices
    (``VENDA`` in any case) of known stations; city from the station's current register entry."""
    accepted, _ = station_prices(prices, raw_register,
                                 columns=("num_cnpj", "nom_tipo_operacao", "dat_coleta", "nom_produto", "val_coleta"))
    sales = accepted.where((F.upper(F.col("nom_tipo_operacao")) == "VENDA") & F.col("dat_coleta").isNotNull()
                           & (F.col("val_coleta") > 0))
    cities = current_station_register(raw_register).select("num_cnpj", F.col("nom_municipio").alias("municipio"))
    rows = sales.join(cities, "num_cnpj", "inner").select(
        week_start(F.col("dat_coleta")).alias("data_inicial"), "municipio",
        normalize_label(F.col("nom_produto")).alias("produto"), "num_cnpj",
        F.col("val_coleta").cast("double").alias("p"))
    agg = rows.groupBy("data_inicial", "municipio", "produto").agg(
        F.countDistinct("num_cnpj").alias("numero_de_postos_pesquisados"),
        F.avg("p").alias("preco_medio_revenda"), F.stddev_samp("p").alias("desvio_padrao_revenda"),
        F.min("p").alias("preco_minimo_revenda"), F.max("p").alias("preco_maximo_revenda"))
    return agg.select(
        "data_inicial", F.date_add("data_inicial", 6).alias("data_final"), "municipio", "produto",
        "numero_de_postos_pesquisados", "preco_medio_revenda", "desvio_padrao_revenda",
        "preco_minimo_revenda", "preco_maximo_revenda",
        (F.col("desvio_padrao_revenda") / F.col("preco_medio_revenda")).alias("coef_de_variacao_revenda"))


def latest_price_per_station(prices: DataFrame) -> DataFrame:
    """Most recent valid price of each product at each station (all stations), ties by the
    largest record number."""
    # one row per key is kept, so repeated records (identical copies) need no separate dedup
    sales = valid_sales(prices, dedup=False).select("num_cnpj", "produto", "dat_coleta", "val_coleta", "seq_preco_posto")
    return first_per_key(sales, ["num_cnpj", "produto"], ["dat_coleta", "seq_preco_posto"], descending=True)


def price_changes(prices: DataFrame) -> DataFrame:
    """Each valid price with the previous price of the same station and product and the change.

    The records of a station and product are put in order together. A station can hold a large share of
    all rows, so those of a station with more than ``TOGETHER`` records are split by day; the first
    record of a day then finds its previous one in a table of the last records of all parts.
    Repeated records are identical copies; they sit next to each other in the order and are dropped
    there, so the only full shuffle is the one by station, product and part."""
    group = ["num_cnpj", "produto"]
    # at most one row for every TOGETHER records
    busy = F.broadcast(prices.groupBy("num_cnpj").count().where(F.col("count") > TOGETHER).select("num_cnpj", F.lit(True).alias("_busy")))
    # the keys are never null; saying so up front means the join below infers no new filters, so
    # both branches share the one full shuffle
    sales = valid_sales(prices, dedup=False).where(F.col("num_cnpj").isNotNull() & F.col("produto").isNotNull()) \
        .join(busy, "num_cnpj", "left") \
        .select("seq_preco_posto", *group, "dat_coleta", "val_coleta", F.when(F.col("_busy"), F.col("dat_coleta")).alias("_part"))
    in_part = Window.partitionBy(*group, "_part").orderBy("dat_coleta", "seq_preco_posto")
    seen = [F.lag(c).over(in_part) == F.col(c) for c in ("dat_coleta", "seq_preco_posto")]
    unique = sales.withColumn("_seen", seen[0] & seen[1]).where(~F.coalesce(F.col("_seen"), F.lit(False))).drop("_seen")
    rows = unique.withColumn("_prev", F.lag("val_coleta").over(in_part)) \
        .withColumn("_first", F.row_number().over(in_part) == 1) \
        .withColumn("_last", F.lead("dat_coleta").over(in_part).isNull())
    # the last records come from the same windowed rows, so the full shuffle above is shared
    by_part = Window.partitionBy(*group).orderBy("_part")
    parts = rows.where("_last").select(*group, "_part", F.lag("val_coleta").over(by_part).alias("_prev_part"))
    out = rows.join(parts, [*group, "_part"], "left")
    prev = F.when(F.col("_first"), F.col("_prev_part")).otherwise(F.col("_prev"))
    return out.select("seq_preco_posto", "num_cnpj", "produto", "dat_coleta", "val_coleta",
                      prev.cast(PRICE).alias("prev_val"),
                      (F.col("val_coleta") - prev).cast("decimal(13,3)").alias("change"))


def prices_after_mark(prices: DataFrame, mark: dt.date | None) -> DataFrame:
    """Records collected strictly after the latest stored collection date (all valid ones when
    nothing is stored), one per record number."""
    typed = prices.select("seq_preco_posto", "num_cnpj", "nom_produto",
                          parse_yyyymmdd(F.col("dat_coleta")).alias("dat_coleta"), "val_coleta", "arquivo")
    return rows_after_mark(typed, "dat_coleta", mark=mark).dropDuplicates(["seq_preco_posto"])


def approx_stations_per_product_month(prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct stations per month and product (HyperLogLog++, relative error ``rsd``)."""
    typed = prices.select("num_cnpj", parse_yyyymmdd(F.col("dat_coleta")).alias("d"),
                          normalize_label(F.col("nom_produto")).alias("produto")).where(F.col("d").isNotNull())
    return typed.groupBy(F.trunc("d", "month").alias("month"), "produto") \
        .agg(F.approx_count_distinct("num_cnpj", rsd).cast("double").alias("stations_estimate"))


def approx_price_quantiles(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of valid prices per month and product (rank error at
    most ``1 / accuracy`` of the group size)."""
    sales = valid_sales(prices, columns=("seq_preco_posto", "dat_coleta", "nom_produto", "val_coleta"))
    q = F.percentile_approx(F.col("val_coleta").cast("double"), [0.5, 0.9], accuracy)
    agg = sales.groupBy(F.trunc("dat_coleta", "month").alias("month"), "produto").agg(q.alias("_q"))
    return agg.select("month", "produto", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def station_products(raw_lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Products of stations known so far (stored plus this batch), cut from the 134-wide file."""
    cut = cut_fixed_width(raw_lines, "linha", PRODUCT_LAYOUT, keep=["arquivo"])
    return cut.join(stations.select("num_cnpj").distinct(), "num_cnpj", "left_semi")


def station_sanctions(raw_lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Proceedings against known stations, cut from the 4520-wide file; fines and dates stay text."""
    cut = cut_fixed_width(raw_lines, "linha", SANCTION_LAYOUT, keep=["arquivo"])
    return cut.join(stations.select("num_cnpj").distinct(), "num_cnpj", "left_semi")


def with_line_key(lines: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Add a digest of the fields (default: all), told apart by name, to store each line once."""
    return lines.withColumn("_line_key", F.sha2(F.to_json(F.struct(*(fields or lines.columns))), 256))


def with_load_period(lines: DataFrame, run_ts: dt.datetime, period: tuple | None = None) -> DataFrame:
    """Add the load time and the period of each line's file: ``period``, or else the week that ends
    on the day in the file name."""
    week_end = F.try_to_date(F.regexp_extract("arquivo", r"_(\d{8})\.", 1), "yyyyMMdd")
    start, end = map(F.lit, period) if period else (F.date_sub(week_end, 6), week_end)
    return lines.withColumn("dt_carga", F.lit(run_ts).cast("timestamp")) \
        .withColumn("dt_inicio_periodo", start.cast("date")).withColumn("dt_fim_periodo", end.cast("date"))


def product_writes(raw_lines: DataFrame, stations: DataFrame, target: str, run_ts: dt.datetime, load_id: str,
                   period: tuple | None = None) -> list:
    """Writes (for ``run_writes``) that store every product line once per weekly file: lines of known
    stations in ``produtos``, all others with the reason in ``produtos_rejeitados``."""
    key = ["arquivo", *[name for name, _ in PRODUCT_LAYOUT]]
    accepted = with_line_key(station_products(raw_lines, stations), key)
    rejected = cut_fixed_width(raw_lines, "linha", PRODUCT_LAYOUT, keep=["arquivo"]) \
        .join(stations.select("num_cnpj").distinct(), "num_cnpj", "left_anti") \
        .withColumn("reason", F.when(F.col("num_cnpj").isNull(), "unparsed_line").otherwise("unknown_station"))
    return [
        lambda: sink.insert_missing_into(with_load_period(accepted, run_ts, period), f"{target}/produtos",
                                         ["_line_key"], load_id),
        lambda: sink.insert_missing_into(with_load_period(with_line_key(rejected, key), run_ts, period),
                                         f"{target}/produtos_rejeitados", ["_line_key"], load_id)]


def station_products_job(spark: SparkSession, base: str, target: str | None = None,
                         run_ts: dt.datetime | None = None) -> DataFrame:
    """Product lines of the state's stations, each once per weekly file. They are stored below
    ``target`` (a fresh folder when not given) with load time and period, and so are rejected lines."""
    from civitas.plans.procurement import new_load_id

    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    raw, stations = read_table(spark, base, "produtos_postos"), known_stations(read_table(spark, base, "postos_cadastro"))
    sink.run_writes(product_writes(raw, stations, target or new_run_dir(spark, "station_products"), run_ts,
                                   new_load_id(run_ts)))
    return station_products(raw, stations).select("arquivo", *[name for name, _ in PRODUCT_LAYOUT]).distinct()


def fuel_station_load(raw_register: DataFrame, prices: DataFrame, target: str, run_ts: dt.datetime,
                      period: tuple | None = None, products: DataFrame | None = None,
                      sanctions: DataFrame | None = None) -> DataFrame:
    """Weekly load: publish the parsed state register lines (with load time and period), then the
    prices of stations stored so far plus this batch, then products and sanctions when their
    files arrive. Keyed inserts make a rerun add nothing; rejected rows go to a reject table.
    Returns the current register of the state."""
    from civitas.plans.procurement import new_load_id

    load_id = new_load_id(run_ts)
    spark = raw_register.sparkSession
    lines = with_load_period(state_register(raw_register), run_ts, period)
    unparsed = parse_station_register(raw_register).where(F.col("num_cnpj").isNull() | F.col("sig_uf").isNull())
    keyed_lines = with_line_key(lines, ["arquivo", *[name for name, _ in REGISTER_LAYOUT]])
    # the register comes first (prices, products and sanctions keep only stations it stores);
    # within each step the writes are independent and run as concurrent jobs
    sink.run_writes([
        lambda: sink.insert_missing_into(keyed_lines, f"{target}/postos", ["_line_key"], load_id),
        lambda: sink.insert_missing_into(with_line_key(unparsed.withColumn("reason", F.lit("unparsed_line"))),
                                         f"{target}/postos_rejeitados", ["_line_key"], load_id)])
    stored = sink.read_all(spark, f"{target}/postos")
    # the inserts below keep one row per key, so repeated records need not be dropped before
    accepted, rejected = station_prices(prices, raw_register, stored, dedup=False)
    writes = [
        lambda: sink.insert_missing_into(accepted.withColumn("dt_carga", F.lit(run_ts).cast("timestamp")),
                                         f"{target}/precos", ["seq_preco_posto"], load_id),
        lambda: sink.insert_missing_into(with_line_key(rejected), f"{target}/precos_rejeitados", ["_line_key"], load_id)]
    if products is not None:
        writes += product_writes(products, stored, target, run_ts, load_id, period)
    if sanctions is not None:
        writes.append(lambda: sink.insert_missing_into(station_sanctions(sanctions, stored), f"{target}/processos",
                                                       ["seq_processo_posto"], load_id))
    sink.run_writes(writes)
    return current_station_register(raw_register)


# ---------------------------------------------------------------- jobs (spark, base folder)


def parse_station_register_job(spark: SparkSession, base: str) -> DataFrame:
    return parse_station_register(read_table(spark, base, "postos_cadastro"))


def station_register_history_job(spark: SparkSession, base: str) -> DataFrame:
    return station_register_history(read_table(spark, base, "postos_cadastro"))


def current_station_register_job(spark: SparkSession, base: str) -> DataFrame:
    return current_station_register(read_table(spark, base, "postos_cadastro"))


def station_prices_job(spark: SparkSession, base: str, reject_log: str | None = None,
                       run_ts: dt.datetime | None = None) -> DataFrame:
    """Typed prices of known stations; records of unknown stations are appended to ``reject_log``
    (a fresh log folder when not given) as one load of this run."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    accepted, rejected = station_prices(read_table(spark, base, "precos_postos"), read_table(spark, base, "postos_cadastro"))
    sink.append_table(sink.stamp(rejected, run_ts, ("dt_carga",)), reject_log or new_run_dir(spark, "price_rejects"),
                      f"{run_ts:%Y%m%d%H%M%S%f}")
    return accepted


def weekly_city_price_survey_job(spark: SparkSession, base: str) -> DataFrame:
    return weekly_city_price_survey(read_table(spark, base, "precos_postos"), read_table(spark, base, "postos_cadastro"))


def latest_price_per_station_job(spark: SparkSession, base: str) -> DataFrame:
    return latest_price_per_station(read_table(spark, base, "precos_postos"))


def price_changes_job(spark: SparkSession, base: str) -> DataFrame:
    return price_changes(read_table(spark, base, "precos_postos"))


def prices_after_mark_job(spark: SparkSession, base: str, mark: dt.date | None = dt.date(2023, 6, 30)) -> DataFrame:
    return prices_after_mark(read_table(spark, base, "precos_postos"), mark)


def approx_stations_per_product_month_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_stations_per_product_month(read_table(spark, base, "precos_postos"))


def approx_price_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_price_quantiles(read_table(spark, base, "precos_postos"))


def fuel_station_load_job(spark: SparkSession, base: str, target: str | None = None,
                          run_ts: dt.datetime | None = None) -> DataFrame:
    """Weekly load of the register, the prices and, where their file has arrived, the products."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    arrived = sink.exists(spark, f"{base.rstrip('/')}/produtos_postos.parquet")
    return fuel_station_load(read_table(spark, base, "postos_cadastro"), read_table(spark, base, "precos_postos"),
                             target or new_run_dir(spark, "fuel_stations"), run_ts,
                             products=read_table(spark, base, "produtos_postos") if arrived else None)


def extract_period(messages: DataFrame, sender: str) -> DataFrame:
    """The period stated in each covering message of ``sender``: line breaks, greeting and
    sign-off removed, leaving ``dd/mm/yyyy à dd/mm/yyyy``, split into two dates."""
    from civitas.functions.dates import split_period

    own = messages.where(F.lower(F.col("sender")) == sender.lower())
    flat = F.regexp_replace(F.regexp_replace(F.col("body"), r"[\r\n]+", " "), r"\s{2,}", " ")
    period = F.regexp_extract(flat, r"([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\s*à\s*[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})", 1)
    start, end = split_period(F.regexp_replace(period, r"\s*à\s*", " à "))
    return own.select("message_id", "received_at", F.regexp_replace(period, r"\s*à\s*", " à ").alias("data"),
                      start.alias("data_inicial"), end.alias("data_final")).where(F.col("data") != "")


def archive_periods(messages: DataFrame, archives: DataFrame, sender: str, manifest: DataFrame | None = None) -> DataFrame:
    """Manifest rows pairing each received archive with the period of its covering message
    (joined on the message id), minus archives already in ``manifest``."""
    periods = extract_period(messages, sender)
    paired = archives.join(periods, "message_id", "inner").select("arquivo", "data", "data_inicial", "data_final",
                                                                 "message_id", "received_at")
    if manifest is not None:
        paired = paired.join(manifest.select("arquivo").distinct(), "arquivo", "left_anti")
    return paired


def add_archive_periods(messages: DataFrame, archives: DataFrame, sender: str, target: str, run_ts: dt.datetime) -> DataFrame:
    """Append the periods of archives that the manifest below ``target`` does not hold yet; returns the
    whole manifest."""
    from civitas.plans.procurement import new_load_id

    spark = archives.sparkSession
    new = archive_periods(messages, archives, sender, sink.read_all(spark, target))
    sink.append_table(new, target, new_load_id(run_ts))
    return sink.read_all(spark, target)
