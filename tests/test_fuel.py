"""Station prices: results on small tables made up for these tests, and how often rows are moved for them."""

import datetime as dt
import re

import pytest

from civitas.plans import fuel
from civitas.sinks import tables as sink

PRICES = ("seq_preco_posto long, num_cnpj string, nom_tipo_operacao string, nom_tipo_modalidade string, dat_coleta string, "
          "nom_produto string, val_coleta string, nom_fornecedor string, arquivo string")


def price_row(seq, station, day, value, product="GASOLINA", operation="VENDA"):
    day = day and f"{dt.date(2024, 1, 1) + dt.timedelta(days=day - 1):%Y%m%d}"
    return (seq, station, operation, "A VISTA", day, product, value, None, "preco_produto_posto_20240107.txt")


def register_of(spark, cities):
    """One register line for each station of ``cities`` (station -> city, or None)."""
    line = lambda station, city: f"{station:14}{'':1072}{city or '':72}{'':72}RJ{'':291}"
    return spark.createDataFrame([("posto_dados_cadastrais_20240107.txt", line(*x)) for x in cities.items()],
                                 "arquivo string, linha string")


@pytest.fixture
def shuffles(spark):
    """Lists the keys of the shuffles in a plan, each reused one once, where no table is broadcast unasked."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)

    def keys(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return [re.findall(r"(\w+)#", x) for x in re.findall(r"(?<!\w)Exchange hashpartitioning\((.*?)\)", plan)]

    yield keys
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.fixture
def market(spark):
    """Nine weeks of prices: stations a and b ask the same, c changes its price the other way, d is new, e has
    no city, f is unknown. Some records come twice, some have no product, day or price."""
    rows = []
    for week in range(9):
        day, up = 7 * week + 1, week % 3
        rows += [price_row(10 * week, "a", day, f"5,{up}00"), price_row(10 * week + 1, "b", day + 2, f"5,{up}00"),
                 price_row(10 * week + 2, "c", day, f"6,{5 - up}00"), price_row(10 * week + 3, "e", day, "7,000"),
                 price_row(10 * week + 4, "f", day, "9,000"), price_row(10 * week + 5, "a", day, "4,000", operation="COMPRA")]
        rows += [price_row(10 * week + 6, "d", day, "5,500")] if week > 1 else []
    rows += [price_row(900, "a", 1, "5,900", product=None), price_row(901, "a", None, "5,900"), price_row(902, "a", 1, "N/D"),
             price_row(903, None, 1, "5,900"), price_row(-1, "b", 3, "8,000")]
    return spark.createDataFrame(rows + rows[:20], PRICES), register_of(spark, {"a": "NITEROI", "b": "NITEROI", "c": "NITEROI", "d": "NITEROI", "e": None})


def test_load_stores_each_record_once_without_dropping_repeats_before(market, shuffles, tmp_path, monkeypatch):
    prices, register = market
    insert, moved = sink.insert_missing_into, {}

    def watched(df, target, *args):
        moved[target.rsplit("/", 1)[1]] = shuffles(df)
        return insert(df, target, *args)

    monkeypatch.setattr(sink, "insert_missing_into", watched)
    for days in (0, 7):  # the second run adds nothing
        fuel.fuel_station_load(register, prices, str(tmp_path), dt.datetime(2024, 3, 10) + dt.timedelta(days=days))
        stored, rejected = (sink.read_all(prices.sparkSession, f"{tmp_path}/{t}").collect() for t in ("precos", "precos_rejeitados"))
        assert len({r.seq_preco_posto for r in stored}) == len(stored) == 56
        assert sorted((r.num_cnpj or "", r.reason) for r in rejected) == [("", "unknown_station")] + 9 * [("f", "unknown_station")]
    # records are only moved to their station before the insert
    assert not [keys for t in ("precos", "precos_rejeitados") for keys in moved[t] if "seq_preco_posto" in keys]


@pytest.mark.parametrize("together", [10_000, 3, 0])
def test_previous_prices_with_and_without_busy_stations(spark, monkeypatch, together):
    monkeypatch.setattr(fuel, "TOGETHER", together)
    # several records a day, in any order; one number on two days; one station with few records
    sold = [(n * 7 % 24, "a", 1 + n * 7 % 24 // 5 * 3, n + 1) for n in range(24)] + [(5, "a", 40, 50), (30, "b", 2, 9), (31, "b", 1, 8)]
    rows = [price_row(seq, station, day, f"{value},000", product) for seq, station, day, value in sold for product in ("GASOLINA", "GNV")]
    odd = [price_row(90, "a", 2, "5,000", product=None), price_row(91, None, 2, "5,000", "GNV"), price_row(92, "a", None, "5,000"),
           price_row(93, "a", 2, None), price_row(94, "a", 2, "0,000")]
    expected, last = [], {}
    for station, day, seq, value in sorted((station, day, seq, value) for seq, station, day, value in sold):
        before = last.get(station)
        expected += 2 * [(station, day, seq, value, before, before and value - before)]
        last[station] = value
    found = fuel.price_changes(spark.createDataFrame(rows + odd + rows[:15], PRICES)).collect()
    whole = lambda v: None if v is None else int(v)
    assert sorted((r.num_cnpj, (r.dat_coleta - dt.date(2023, 12, 31)).days, r.seq_preco_posto, *map(whole, (r.val_coleta, r.prev_val, r.change)))
                  for r in found) == sorted(expected)


def test_prices_are_not_moved_by_day_to_find_the_previous_one(market, shuffles):
    keys = shuffles(fuel.price_changes(market[0]))
    assert keys and not [x for x in keys if "dat_coleta" in x]
