"""Round trips through the writers and readers, in a fresh folder per test."""

import hashlib
import io
import json
import os
import zipfile

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from civitas.sinks import tables as sink
from civitas.sources import archives
from civitas.sources.archives import expand_archives
from civitas.sources.delimited import header_style_1, header_style_2, read_delimited
from civitas.sources.features import read_features
from civitas.sources.profiling import file_lines, profile_delimiter, profile_encoding
from civitas.sources.workbooks import read_workbooks


def test_replace_keeps_previous_on_empty_and_switches_on_new(spark, tmp_path):
    target = str(tmp_path / "t")
    assert sink.replace_table(spark.range(3), target, "0001")
    assert not sink.replace_table(spark.range(0), target, "0002")
    assert sink.read_current(spark, target).count() == 3
    sink.replace_table(spark.range(5), target, "0003")
    assert sink.read_current(spark, target).count() == 5


def test_partitions_replace_only_their_period(spark, tmp_path):
    target = str(tmp_path / "p")
    first = spark.createDataFrame([("202101", 1), ("202102", 2)], "competencia string, v int")
    sink.replace_partitions(first, target, "competencia", "0001")
    sink.replace_partitions(spark.createDataFrame([("202102", 9)], "competencia string, v int"), target, "competencia", "0002")
    got = sorted(tuple(r) for r in sink.read_current_partitions(spark, target, "competencia").select("competencia", "v").collect())
    assert got == [("202101", 1), ("202102", 9)]


def test_insert_missing_is_idempotent(spark, tmp_path):
    target = str(tmp_path / "k")
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k bigint, v string")
    assert sink.insert_missing_into(batch, target, ["k"], "0001") == 2
    assert sink.insert_missing_into(batch, target, ["k"], "0001") == 0
    more = spark.createDataFrame([(2, "changed"), (3, "c")], "k bigint, v string")
    assert sink.insert_missing_into(more, target, ["k"], "0002") == 1
    assert sorted(tuple(r) for r in sink.read_all(spark, target).collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_headers():
    assert header_style_1("Valor Total Pago (R$)") == "valor_total_pago_r"
    assert header_style_1("CPF/CNPJ") == "cpfcnpj"
    assert header_style_2("Estado - Sigla") == "estado_sigla"


def test_latin1_delimited_round_trip(spark, tmp_path):
    path = tmp_path / "extract.csv"
    # made-up agency names for the test
    path.write_bytes("Unidade;Valor Total Pago (R$)\n\"Secretaria de Saúde\";1.234,56\nFundação;-\n".encode("latin-1"))
    df = read_delimited(spark, str(path), encoding="ISO-8859-1")
    assert [tuple(r) for r in df.collect()] == [("Secretaria de Saúde", "1.234,56"), ("Fundação", None)]


def test_exports_keep_surrounding_spaces(spark, tmp_path):
    # made-up offence groups and labels for the test
    df = spark.createDataFrame([("g1", " lead", "trail "), ("g2", "  both  ", None)], "grupo string, a string, b string")
    sink.write_delimited(df, str(tmp_path / "all"))
    sink.write_per_group(df, "grupo", str(tmp_path / "per_group"))
    back = read_delimited(spark, str(tmp_path / "all"), header_style=None).orderBy("grupo").collect()
    assert [(r.a, r.b) for r in back] == [(" lead", "trail "), ("  both  ", None)]
    g2 = read_delimited(spark, str(tmp_path / "per_group" / "grupo=g2"), header_style=None).collect()
    assert [(r.a, r.b) for r in g2] == [("  both  ", None)]


def test_profiles_read_the_whole_file(spark, tmp_path):
    # made-up rows: plain ASCII for the first hundred kilobytes, one accented Latin-1 name at the end
    body = "nome|valor\n" + "Rio|1\n" * 20_000 + "Niterói|2\n"
    (tmp_path / "late.csv").write_bytes(body.encode("latin-1"))
    heads = file_lines(spark, str(tmp_path))
    assert [r.encoding for r in profile_encoding(heads).collect()] == ["ISO-8859-1"]
    assert [r.delimiter for r in profile_delimiter(heads).collect()] == ["|"]


@pytest.fixture
def small_parts(spark):
    """Files are read in parts of 64 bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    for name, value in zip(names, ("64", "1")):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def test_files_read_in_parts_give_one_verdict(spark, tmp_path, small_parts):
    # made-up rows; the header has fewer separators than most lines
    (tmp_path / "a.csv").write_bytes(("x;y\n" + "1;2\r\n" * 40 + "1,2,3,4\n" * 30).encode())
    (tmp_path / "b.csv").write_bytes("\ufeffx|y\n".encode() + "Niterói|2\n".encode() * 50)
    lines = file_lines(spark, str(tmp_path))
    assert lines.select("place.part").distinct().count() > 4
    assert sorted(r.encoding for r in profile_encoding(lines).collect()) == ["UTF-8-SIG", "ascii"]
    assert sorted(r.delimiter for r in profile_delimiter(lines).collect()) == [";", "|"]


def test_profiles_count_lines_without_sorting_them(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_bytes(b"x;y\n1;2\n")
    for profile in (profile_encoding, profile_delimiter):
        profile(file_lines(spark, str(tmp_path))).explain()
        above_lines = capsys.readouterr().out.split("FileScan text")[0].splitlines()
        assert "HashAggregate" in next(step for step in reversed(above_lines) if "Aggregate" in step)


def test_utf16_mark_counts_only_at_the_start(spark, tmp_path):
    # made-up texts; the second only has the bytes of the mark further down
    (tmp_path / "a.csv").write_bytes("x;y\n1;2\n".encode("utf-16"))
    (tmp_path / "b.csv").write_bytes(b"x;y\n\xff\xfe;2\n")
    found = {r.file_name.split("/")[-1]: r.encoding for r in profile_encoding(file_lines(spark, str(tmp_path))).collect()}
    assert found == {"a.csv": "UTF-16", "b.csv": "ISO-8859-1"}


def test_delimited_files_are_shared_unless_lines_are_open(spark, tmp_path, small_parts):
    # made-up rows: whole records with quotes and separators inside, and a field that holds a line break
    (tmp_path / "plain.csv").write_bytes(b'id;texto\r\n' + b'"1";"a ""b"";c"\r\n' * 40 + b'2;x')
    whole = read_delimited(spark, str(tmp_path), with_file_name=True)
    assert whole.rdd.getNumPartitions() > 4
    assert sorted(map(tuple, whole.collect())) == [("1", 'a "b";c', "plain.csv")] * 40 + [("2", "x", "plain.csv")]
    (tmp_path / "broken lines.csv").write_bytes(b'id;texto\n' + b'3;"one\ntwo;"\n' * 20)
    both = read_delimited(spark, str(tmp_path), with_file_name=True)
    assert both.rdd.getNumPartitions() > 4
    assert sorted((r.id, r.texto) for r in both.collect()) == [("1", 'a "b";c')] * 40 + [("2", "x")] + [("3", "one\ntwo;")] * 20
    (tmp_path / "returns.csv").write_bytes(b'id;texto\n4;"one\rtwo"\n')
    assert [r.texto for r in read_delimited(spark, str(tmp_path), pattern="ret*").collect()] == ["one\rtwo"]
    (tmp_path / "dots.csv").write_bytes(b'Vl Unit.Original\n"1,50"\n')
    assert [tuple(r) for r in read_delimited(spark, str(tmp_path), pattern="dots*", with_file_name=True).collect()] == [("1,50", "dots.csv")]


def test_profiles(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("a;b;c\n1;2;3\n".encode("ascii"))
    (tmp_path / "b.csv").write_bytes("nome,valor\nSão,\"1,5\"\n".encode("utf-8"))
    (tmp_path / "c.csv").write_bytes("nome|valor\nSão|1\n".encode("latin-1"))
    heads = file_lines(spark, str(tmp_path))
    enc = {r.file_name.split("/")[-1]: r.encoding for r in profile_encoding(heads).collect()}
    sep = {r.file_name.split("/")[-1]: r.delimiter for r in profile_delimiter(heads).collect()}
    assert enc == {"a.csv": "ascii", "b.csv": "utf-8", "c.csv": "ISO-8859-1"}
    assert sep == {"a.csv": ";", "b.csv": ",", "c.csv": "|"}


def test_archives(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "x.zip", "w") as zf:
        zf.writestr("tbLeito202101.csv", "a;b\n1;2\n")
        zf.writestr("notes.txt", "skip")
    members = expand_archives(spark, str(tmp_path), member_pattern=r"\.csv$").collect()
    assert [(m.archive, m.member, bytes(m.content)) for m in members] == [("x.zip", "tbLeito202101.csv", b"a;b\n1;2\n")]


@pytest.fixture
def small_shuffles(spark):
    """Small partitions after a shuffle stay apart."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_archives_are_shared_by_tasks(spark, tmp_path, small_parts, small_shuffles, monkeypatch):
    monkeypatch.setattr(archives, "PIECE", 50)
    # made-up members: every way of packing, one without bytes, a name that comes twice, and one archive within another
    inner = io.BytesIO()
    with zipfile.ZipFile(inner, "w") as zf:
        zf.writestr("deep.csv", "x")
    noise = b"".join(hashlib.sha256(b"%d" % n).digest() for n in range(12))
    methods = (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA)
    files = [(f"Saúde {n}.csv", noise + b"\n" * n, method) for n, method in enumerate(methods)]
    files += [("none.csv", b"", methods[0]), ("twice.csv", b"1", methods[0]), ("inner.zip", inner.getvalue(), methods[0])]

    def pack():
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w") as zf:
            zf.mkdir("folder")
            for name, content, method in files:
                zf.writestr(name, content, method)
            with pytest.warns(UserWarning, match="Duplicate name"):
                zf.writestr("twice.csv", b"2")
            zf.comment = b"ends with a line feed\n"
        return packed.getvalue()

    (tmp_path / "a b+c.zip").write_bytes(pack())
    (tmp_path / "program.zip").write_bytes("\ufeff#!run\n".encode() + pack())
    (tmp_path / "below").mkdir()
    (tmp_path / "below" / "other.zip").write_bytes(pack())
    with zipfile.ZipFile(tmp_path / "empty.zip", "w"):
        pass
    # written with the records of archives beyond 4 GB
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 600)
    (tmp_path / "large.zip").write_bytes(pack())
    assert b"PK\x06\x06" in (tmp_path / "large.zip").read_bytes()
    expected = sorted((name, len(content), content) for name, content, _ in files + [("twice.csv", b"2", 0)])
    expanded = expand_archives(spark, str(tmp_path)).withColumn("task", F.spark_partition_id())
    # from now on files are cut elsewhere, as when executors come or go
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    members = expanded.collect()
    for archive in ("a b+c.zip", "program.zip", "large.zip"):
        assert sorted((m.member, m.size, bytes(m.content)) for m in members if m.archive == archive) == expected
    assert len(members) == 3 * len(expected)
    assert len({m.task for m in members if m.archive == "a b+c.zip"}) > 1


@pytest.mark.parametrize("damage", [lambda b: b[:-30], lambda b: b.replace(b"1;2", b"1;3"), lambda b: b[20:]])
def test_damaged_archives_fail(spark, tmp_path, damage):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as zf:
        zf.writestr("a.csv", "a;b\n1;2\n")
    # deliberately damaged for the test: cut at the end, a changed byte, cut at the start
    (tmp_path / "x.zip").write_bytes(damage(packed.getvalue()))
    with pytest.raises(PythonException, match="BadZipFile"):
        expand_archives(spark, str(tmp_path)).collect()


def _xlsx(rows):
    buf = io.BytesIO()
    cells = []
    for r, row in enumerate(rows, start=1):
        cs = "".join(f'<c r="{chr(65 + i)}{r}" t="inlineStr"><is><t>{v}</t></is></c>' for i, v in enumerate(row) if v is not None)
        cells.append(f'<row r="{r}">{cs}</row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}"><Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(cells)}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbooks_with_header_offset(spark, tmp_path):
    (tmp_path / "w1.xlsx").write_bytes(_xlsx([["title"], [None], ["ESTADO", "PRODUTO", "Unnamed: 2"], ["RJ", "GNV", "x"]]))
    (tmp_path / "w2.xlsx").write_bytes(_xlsx([["other"], [None], ["ESTADO", "PRODUTO"], ["SP", "ETANOL"], ["RJ", "DIESEL"]]))
    rows = read_workbooks(spark, str(tmp_path), header_row=2).orderBy("file_name", "ESTADO").collect()
    assert [(r.file_name, r.ESTADO, r.PRODUTO) for r in rows] == [
        ("w1.xlsx", "RJ", "GNV"), ("w2.xlsx", "RJ", "DIESEL"), ("w2.xlsx", "SP", "ETANOL")]
    assert "Unnamed: 2" not in rows[0].asDict()


def test_workbook_dates_and_repeated_headers(spark, tmp_path):
    # made-up sheet: date cells by a built-in format, a written-out one with time, and a plain number
    book = tmp_path / "dates.xlsx"
    book.write_bytes(_xlsx([["DIA", "TOTAL", "TOTAL", "HORA", " "]]))
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    with zipfile.ZipFile(book) as zf:
        parts = {name: zf.read(name).decode() for name in zf.namelist()}
    row = '<row r="2"><c r="A2" s="1"><v>44197</v></c><c r="B2"><v>44197</v></c><c r="C2" s="3"><v>2</v></c><c r="D2" s="2"><v>44197.75</v></c></row>'
    parts["xl/worksheets/sheet1.xml"] = parts["xl/worksheets/sheet1.xml"].replace("</sheetData>", row + "</sheetData>")
    parts["xl/styles.xml"] = (f'<styleSheet xmlns="{main}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/><numFmt numFmtId="165" formatCode="0.00&quot; days&quot;"/></numFmts>'
                              '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>')
    with zipfile.ZipFile(book, "w") as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    assert [r.asDict() for r in read_workbooks(spark, str(tmp_path)).collect()] == [
        {"file_name": "dates.xlsx", "DIA": "2021-01-01", "TOTAL": "44197", "TOTAL_2": "2", "HORA": "2021-01-01 18:00:00"}]


def test_features(spark, tmp_path):
    features = [{"attributes": {"objectid": 1, "data": 1609459200000, "p1": "Sim", "nota": "x", "extra": 1}},
                {"attributes": {"objectid": 2, "data": None, "p1": "NAO", "nota": None}}]
    (tmp_path / "f.json").write_bytes(b"\xef\xbb\xbf" + json.dumps(features).encode("utf-8"))
    mapping = [("objectid", "objectid", "pass"), ("data", "data_resp", "datetime3"), ("p1", "resp_01", "int"),
               ("nota", "note0", "pass"), ("missing", "note1", "pass")]
    rows = read_features(spark, str(tmp_path / "f.json"), mapping).orderBy("objectid").collect()
    assert [(r.objectid, r.resp_01, r.note0, r.note1) for r in rows] == [("1", 1, "x", None), ("2", 0, None, None)]
    assert str(rows[0].data_resp) == "2020-12-31 21:00:00"


def test_concurrent_writes_all_run_and_failures_surface(spark, tmp_path):
    import pytest

    df = spark.range(5)
    targets = [str(tmp_path / f"t{i}") for i in range(3)]
    results = sink.run_writes([(lambda t=t: sink.replace_table(df, t, "1")) for t in targets])
    assert results == [True, True, True]
    assert all(sink.read_current(spark, t).count() == 5 for t in targets)

    def broken():
        raise ValueError("write failed")

    later = str(tmp_path / "later")
    with pytest.raises(ValueError):
        sink.run_writes([broken, lambda: sink.replace_table(df, later, "1")])
    assert sink.read_current(spark, later).count() == 5
