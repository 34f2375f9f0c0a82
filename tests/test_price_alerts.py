"""Price alerts: the default model against a brute-force pandas version, a supplied model run
per batch, and the 15-day gate."""

import datetime as dt
import math

import pandas as pd

from civitas.plans import procurement
from civitas.session import new_run_dir

ITEM_COLS = ("id bigint, contratacao string, id_item string, item string, qtde_original string, "
             "vl_unitoriginal string, total_aditivadasuprimida string, vl_unitaditivadosuprimido string, "
             "dt_extracao timestamp")
T0 = dt.datetime(2021, 5, 1)


def line(i, item, price, contract="C1"):
    return (i, contract, item, "desc", "1", price, "0", "0", T0)


def sample_lines():
    rows, i = [], 0
    # a hot item code with a spread and two outliers
    for k in range(60):
        i += 1
        rows.append(line(i, "HOT", f"{10 + (k % 7)},{k % 10}0", f"C{k % 5}"))
    rows += [line(1000, "HOT", "95,00"), line(1001, "HOT", "1.200,50")]
    # no spread: flagged only above twice the median
    rows += [line(2000 + k, "FLAT", "5,00") for k in range(5)] + [line(2100, "FLAT", "10,01"), line(2101, "FLAT", "9,99")]
    # odd rows: unreadable, empty, zero, negative prices and a single-line item
    rows += [line(3000, "ODD", None), line(3001, "ODD", "-"), line(3002, "ODD", "0"), line(3003, "ODD", "-4,00"),
             line(3004, "ODD", "abc"), line(3005, "ONE", "7,00")]
    return rows


def brute_force(rows, threshold=3.5):
    def price(text):
        if text is None:
            return None
        t = text.replace(".", "").replace(",", ".")
        try:
            v = float(t)
        except ValueError:
            return None
        return v if v > 0 else None

    df = pd.DataFrame([(r[0], r[2], price(r[5])) for r in rows], columns=["id", "item", "p"]).dropna()
    flagged = set()
    for _, g in df.groupby("item"):
        values = sorted(g["p"])
        lower_median = values[math.ceil(len(values) * 0.5) - 1]
        dev = sorted(abs(v - lower_median) for v in values)
        mad = dev[math.ceil(len(dev) * 0.5) - 1] * 1.4826
        for _, r in g.iterrows():
            if (mad > 0 and (r.p - lower_median) / mad > threshold) or (mad == 0 and lower_median > 0 and r.p > 2 * lower_median):
                flagged.add(int(r.id))
    return flagged


def test_default_model_equals_brute_force(spark):
    rows = sample_lines()
    items = spark.createDataFrame(rows, ITEM_COLS)
    got = procurement.score_item_prices(items).collect()
    assert {r.item_line_id for r in got} == brute_force(rows)
    assert {1000, 1001, 2100} <= {r.item_line_id for r in got}
    assert all(r.alerta == "preco_acima_da_mediana" for r in got)


def test_supplied_model_sees_lines_with_their_profile(spark):
    items = spark.createDataFrame(sample_lines(), ITEM_COLS)

    def above_median(pdf):
        out = pdf[pdf["vl_unit"] > pdf["median"]]
        return pd.DataFrame({"id_item": out["id_item"], "item_line_id": out["item_line_id"],
                             "contratacao": out["contratacao"], "vl_unit": out["vl_unit"],
                             "alerta": "acima", "mensagem": out["n_lines"].astype(str)})

    got = procurement.score_item_prices(items, scorer=above_median).collect()
    assert {r.item_line_id for r in got if r.id_item == "FLAT"} == {2100, 2101}
    assert {r.mensagem for r in got if r.id_item == "HOT"} == {"62"}


def test_scoring_runs_at_most_every_fifteen_days(spark):
    items = spark.createDataFrame(sample_lines(), ITEM_COLS)
    ledger = new_run_dir(spark, "test_alert_runs")
    now = dt.datetime(2024, 1, 1)
    assert procurement.score_prices_when_due(items, ledger, now).count() > 0
    assert procurement.score_prices_when_due(items, ledger, now + dt.timedelta(days=14)).count() == 0
    assert procurement.score_prices_when_due(items, ledger, now + dt.timedelta(days=15)).count() > 0
