"""Suggested item classes: forecasts on whole tables, and texts built here."""

import os

from civitas.plans import item_suggestions

BASE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_forecasts_of_known_classes(spark):
    rows = item_suggestions.suggest_item_classes_job(spark, BASE).collect()
    known = [r for r in rows if r.tp_item is not None]
    assert len({r.item for r in rows}) == len(rows) > len(known) >= 100
    assert sum(r.tp_item == r.tp_sugerido for r in known) >= 0.9 * len(known)
    assert {r.tp_sugerido for r in rows} <= {r.tp_item for r in known}
    lines = spark.read.parquet(f"{BASE}/itens_contratos.parquet").where("trim(item) <> ''").count()
    assert sum(r.lines for r in rows) == lines


def test_texts_with_unknown_words_or_no_other_text(spark):
    # made-up items and rules for the test
    items = spark.createDataFrame([(1, "Papel azul"), (2, "PAPEL branco "), (3, "xyz"), (4, "servico de limpeza"), (5, " "), (6, None), (7, "?!"), (8, "azul")],
                                  "id long, item string")
    rules = spark.createDataFrame([(1, 1, 1, "papel", "x"), (2, 2, 2, "limpeza", "x")], "id long, ordem int, tp_item int, termo string, cod_autorizacao string")
    found = {r.item: (r.tp_item, r.tp_sugerido) for r in item_suggestions.suggest_item_classes(items, rules).collect()}
    assert found == {"papel azul": (1, 1), "papel branco": (1, 1), "xyz": (None, 1), "servico de limpeza": (2, 1), "?!": (None, 1), "azul": (None, 1)}
    alone = item_suggestions.suggest_item_classes(items.where("id = 1"), rules).collect()
    assert [(r.tp_item, r.tp_sugerido) for r in alone] == [(1, None)]
    assert item_suggestions.suggest_item_classes(items, rules.limit(0)).where("tp_sugerido IS NOT NULL").count() == 0
