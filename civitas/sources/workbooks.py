"""Spreadsheet (XLSX) sources read without a spreadsheet library: an XLSX file is a ZIP of XML."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.session import cut_lineage

CELLS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("row_number", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])


def _column_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch.upper()) - 64)
    return index - 1


#: Number formats that show dates or times without being written out in a workbook.
DATE_FORMATS = {*range(14, 23), *range(45, 48)}


def _date_styles(styles, ns: dict) -> set[int]:
    """Cell styles (by position) whose number format shows a date or time."""
    import re

    written = {int(f.get("numFmtId")): re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", f.get("formatCode") or "") for f in styles.findall("m:numFmts/m:numFmt", ns)}
    dates = DATE_FORMATS - set(written) | {n for n, code in written.items() if re.search("[ymdhs]", code.lower())}
    return {n for n, xf in enumerate(styles.findall("m:cellXfs/m:xf", ns)) if int(xf.get("numFmtId") or 0) in dates}


def _date_text(serial: str, since_1904: bool) -> str:
    """A date cell's number of days as ISO text, with the time if it has one."""
    import datetime as dt

    start = dt.datetime(1904, 1, 1) if since_1904 else dt.datetime(1899, 12, 30)
    moment = start + dt.timedelta(seconds=round(float(serial) * 86_400))
    return moment.isoformat(" ") if moment.time() != dt.time() else moment.date().isoformat()


def sheet_rows(content: bytes, sheet=0):
    """Rows of one sheet as lists of text cells (``None`` for empty cells); dates in ISO form."""
    import io
    import posixpath
    import xml.etree.ElementTree as ET
    import zipfile

    ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
          "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
          "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).findall("m:si", ns):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{ns['m']}}}t")))
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        properties = book.find("m:workbookPr", ns)
        since_1904 = properties is not None and properties.get("date1904") in ("1", "true")
        dates = _date_styles(ET.fromstring(zf.read("xl/styles.xml")), ns) if "xl/styles.xml" in zf.namelist() else set()
        sheets = book.findall("m:sheets/m:sheet", ns)
        chosen = sheets[sheet] if isinstance(sheet, int) else next(s for s in sheets if s.get("name") == sheet)
        rel_id = chosen.get(f"{{{ns['r']}}}id")
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("p:Relationship", ns) if r.get("Id") == rel_id)
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        root = ET.fromstring(zf.read(part))
        for row in root.iter(f"{{{ns['m']}}}row"):
            values = {}
            for cell in row.findall("m:c", ns):
                kind = cell.get("t")
                if kind == "inlineStr":
                    text = "".join(t.text or "" for t in cell.iter(f"{{{ns['m']}}}t"))
                else:
                    v = cell.find("m:v", ns)
                    text = None if v is None else v.text
                    if kind == "s" and text is not None:
                        text = shared[int(text)]
                    elif text and kind in (None, "n") and int(cell.get("s") or 0) in dates:
                        text = _date_text(text, since_1904)
                values[_column_index(cell.get("r"))] = text
            width = max(values) + 1 if values else 0
            yield int(row.get("r")), [values.get(i) for i in range(width)]


def workbook_cells(spark: SparkSession, path: str, sheet=0, glob: str = "*.xlsx") -> DataFrame:
    """``(file_name, row_number, cells)`` for one sheet of every workbook below ``path``; files
    are parsed in parallel, one Arrow batch per file."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path) \
        .select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), "content")

    def parse(batches):
        import pandas as pd
        for pdf in batches:
            for name, content in zip(pdf["file_name"], pdf["content"]):
                rows = list(sheet_rows(content, sheet))
                yield pd.DataFrame({"file_name": [name] * len(rows), "row_number": [r for r, _ in rows],
                                    "cells": [c for _, c in rows]})

    return files.mapInPandas(parse, CELLS_SCHEMA)


def read_workbooks(spark: SparkSession, path: str, sheet=0, header_row: int = 0) -> DataFrame:
    """One sheet of each workbook in a folder, header at zero-based row ``header_row``; the rows
    below become records with text values. Columns whose header is empty or starts with
    ``unnamed`` are dropped; a header that occurs again in a sheet gets a number (``Total``,
    ``Total_2``). Only the distinct header names are collected, to build the schema."""
    # parsing is the costly part and three steps read the cells: parse once, keep the result in
    # the checkpoint folder
    cells = cut_lineage(workbook_cells(spark, path, sheet))
    ranked = cells.withColumn("_pos", F.col("row_number") - 1)
    trimmed = F.transform("cells", lambda h: F.coalesce(F.trim(h), F.lit("")))

    def numbered(h: Column, n: Column) -> Column:
        earlier = F.size(F.filter(F.slice("_names", 1, n), lambda other: other == h))
        return F.when((h == "") | F.lower(h).startswith("unnamed"), F.concat(F.lit("unnamed "), n)) \
            .when(earlier > 0, F.concat(h, F.lit("_"), earlier + 1)).otherwise(h)

    headers = (ranked.where(F.col("_pos") == header_row).select("file_name", trimmed.alias("_names"))
               .select("file_name", F.transform("_names", numbered).alias("_header")))
    seen = headers.select(F.posexplode("_header").alias("pos", "h")).groupBy("h").agg(F.min("pos").alias("pos"))
    names = [row["h"] for row in seen.where("h NOT LIKE 'unnamed %'").orderBy("pos", "h").collect()]
    body = ranked.where(F.col("_pos") > header_row).join(headers, "file_name")
    value = {name: F.try_element_at("cells", F.nullif(F.array_position("_header", name), F.lit(0)).cast("int")) for name in names}
    return body.select("file_name", *[value[name].alias(name) for name in names])
