"""Delimited text sources."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.text import null_if
from civitas.sources.profiling import file_lines

DEFAULT_NULL_TOKENS = ("-",)


def header_style_1(name: str) -> str:
    """Procurement headers: lower case, punctuation removed, accents folded, spaces to ``_``
    (``Valor Total Pago (R$)`` -> ``valor_total_pago_r``, ``CPF/CNPJ`` -> ``cpfcnpj``)."""
    text = re.sub(r"[.,;:!?@#$%&*/\\<>(){}\[\]~^´`¨\-+°ºª¹²³£¢¬'\"]", "", name.lower())
    text = "".join(c for c in unicodedata.normalize("NFKD", text) if ord(c) < 128).strip()
    return re.sub(r"\s+", "_", text)


def header_style_2(name: str) -> str:
    """Price-survey headers: lower case, trimmed, `` - `` and whitespace runs to ``_``, accents
    stripped, other punctuation kept (``Estado - Sigla`` -> ``estado_sigla``)."""
    text = name.lower().strip().replace(" - ", "_")
    text = re.sub(r"\s+", "_", text)
    return "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))


def normalize_headers(df: DataFrame, style: int = 1) -> DataFrame:
    """Rename every column by a header style; fails when two names collide."""
    fn = header_style_1 if style == 1 else header_style_2
    names = [fn(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"normalized headers collide: {names}")
    return df.toDF(*names)


def files_with_open_lines(spark: SparkSession, path: str, sep: str = ";", pattern: str | None = None) -> list[str]:
    """Paths of the delimited files in which some line may be no whole record: a quote stands outside of a
    complete quoted field, line ends are mixed, or a line holds only blanks or a zero byte (as in UTF-16)."""
    mark = re.escape(sep)
    text = F.regexp_replace(F.decode("line", "ISO-8859-1"), r"\r\z", "")
    rest = F.regexp_replace(text, f'(?<=^|{mark})"(?:[^"]++|"")*+"(?={mark}|\\z)', "")
    ends = F.count_if(F.substring("line", -1, 1) == F.lit(b"\r"))
    seen = file_lines(spark, path, pattern, recursive=False).groupBy("path").agg(
        F.bool_or(rest.contains('"') | text.rlike(r"[\r\x00]|^[\x01-\x20]+\z")).alias("open"), ends.alias("ends"), F.count(F.lit(1)).alias("lines"),
        # negative without a last line feed; the reader leaves out the three bytes of a UTF-8 mark
        (F.max("size") - F.sum(F.octet_length("line") + 1)).isin(-1, 2).cast("int").alias("unended"))
    mixed = (F.col("ends") > 0) & (F.col("ends") < F.col("lines") - F.col("unended"))
    return [r.path for r in seen.where(F.col("open") | mixed).select("path").collect()]


def read_delimited(spark: SparkSession, path: str, sep: str = ";", encoding: str = "UTF-8",
                   null_tokens=DEFAULT_NULL_TOKENS, columns=None, header_style: int | None = 1,
                   pattern: str | None = None, with_file_name: bool = False,
                   line_breaks: bool = True) -> DataFrame:
    """Delimited files with a header, every column read as text, quoted fields honoured.

    Headers are normalized (style 1 or 2, or kept with None), ``null_tokens`` and blank fields
    become null, and ``columns`` keeps a subset. Numbers and dates are parsed afterwards with the
    ``civitas.functions`` parsers, so the decimal mark never depends on a locale. Quoted fields may hold line breaks. Only
    a file with lines that are no whole records is read by one task, several share any other large file;
    ``line_breaks=False`` takes every line as a record and spares the look at the lines."""
    reader = (spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
              .option("quote", '"').option("escape", '"').option("inferSchema", False).option("mode", "PERMISSIVE"))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)

    def read(multi_line: bool, files: Column | None = None) -> DataFrame:
        df = reader.option("multiLine", multi_line).csv(path)
        if files is not None:
            df = df.where(files)
        return df.select("*", F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("_file_name")) if with_file_name else df

    if line_breaks:
        unsplittable = files_with_open_lines(spark, path, sep, pattern)
        if unsplittable:
            # both readers take the names of the columns from the same file
            reader = reader.schema(read(True).drop("_file_name").schema)
            whole = F.col("_metadata.file_path").isin(unsplittable)
            df = read(True, whole).union(read(False, ~whole))
        else:
            df = read(False)
    else:
        df = read(False)
    if header_style:
        df = normalize_headers(df, header_style)
    if columns:
        df = df.select(*columns)
    return df.select(*[null_if(F.col(c), null_tokens).alias(c) for c in df.columns])
