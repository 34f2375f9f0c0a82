"""Loads that are repeated, interrupted or given odd input."""

import datetime as dt
from pathlib import Path
from civitas.plans.procurement import new_load_id
from civitas.sinks import tables as sink
from civitas.sources.delimited import read_delimited


def test_later_load_of_one_run_time_is_served(spark, tmp_path):
    run = dt.datetime(2024, 1, 1)
    for n in range(6):
        sink.replace_table(spark.range(n, n + 1), str(tmp_path), new_load_id(run))
        assert sink.read_current(spark, str(tmp_path)).first().id == n


def test_half_written_load_does_not_block_a_retry(spark, tmp_path):
    half = tmp_path / "load_id=a"
    half.mkdir()
    (half / "part-00000.parquet").write_text("cut off")
    assert sink.append_table(spark.range(3), str(tmp_path), "a")
    assert not sink.append_table(spark.range(3), str(tmp_path), "a")
    assert sink.read_all(spark, str(tmp_path)).count() == 3


def test_quoted_line_break_stays_in_its_field(spark, tmp_path):
    Path(tmp_path / "a.csv").write_text('id;texto\n1;"uma\nduas"\n2;x\n')
    assert [r.texto for r in read_delimited(spark, str(tmp_path)).orderBy("id").collect()] == ["uma\nduas", "x"]
