"""ZIP archives expanded into member rows.

An archive is read in parts by several tasks, and each member is unpacked from its own bytes alone. So
what one task reads does not grow with the size of an archive, only with that of its largest member."""

from __future__ import annotations

import io
import re
import struct
import zipfile
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.operators.relational import maybe_broadcast
from civitas.session import cut_lineage
from civitas.sources.files import list_files
from civitas.sources.profiling import file_lines

MEMBER_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

#: Bytes of a piece: what the parts of an archive are dealt out in.
PIECE = 1 << 20
#: The record that ends an archive, the longest comment after it, and the two records of large archives before it.
END_BYTES = 22 + 65_535 + 76
#: End of an archive without members. After a member's bytes it makes them an archive that zipfile opens.
NO_MEMBERS = bytes(20) + b"PK\x05\x06" + bytes(18)


def _join_lines(batches):
    """Lines of files, in order, as pieces of equal size, numbered within each part of a file."""
    import pyarrow as pa

    def piece(data):
        return pa.RecordBatch.from_pylist([{"path": key[0], "part": key[1], "piece": number, "data": bytes(data)}])

    key, number, rest = None, 0, bytearray()
    for batch in batches:
        rows = zip(*(column.to_pylist() for column in batch.columns))
        for found, lines in groupby(rows, lambda row: row[:2]):
            if found != key:
                if rest:
                    yield piece(rest)
                key, number, rest = found, 0, bytearray()
            for _, _, line in lines:
                rest += line
                rest += b"\n"
                while len(rest) >= PIECE:
                    yield piece(rest[:PIECE])
                    del rest[:PIECE]
                    number += 1
    if rest:
        yield piece(rest)


def _file_pieces(lines: DataFrame) -> DataFrame:
    """Lines of files as pieces: ``path``, ``part``, the number of the ``piece`` in it, ``data``."""
    pieces = lines.select("path", F.col("place.part").alias("part"), "line").mapInArrow(
        _join_lines, "path string, part long, piece long, data binary")
    # a file that is planned anew may be cut elsewhere, as executors come and go; an RDD keeps its parts
    return lines.sparkSession.createDataFrame(pieces.rdd, pieces.schema, verifySchema=False)


def _file_parts(pieces: DataFrame, files: DataFrame) -> DataFrame:
    """Where the lines of each part of a file begin and end: ``path``, ``part``, ``part_start``, ``part_end``."""
    parts = pieces.groupBy("path", "part").agg(F.sum(F.octet_length("data").cast("long")).alias("bytes")).join(files, "path")
    of_file = Window.partitionBy("path")
    # the reader leaves out the three bytes of a UTF-8 mark
    mark = F.when(F.sum("bytes").over(of_file) < F.col("end"), 3).otherwise(0)
    end = F.sum("bytes").over(of_file.orderBy("part")) + mark
    return parts.select("path", "part", (end - F.col("bytes")).alias("part_start"), end.alias("part_end"))


def _read_ranges(pieces: DataFrame, parts: DataFrame, ranges: DataFrame) -> DataFrame:
    """The bytes from ``start`` up to ``end`` of the file ``path`` for each row of ``ranges``: its columns, and
    ``data`` in pieces that ``at`` sorts."""
    begin, end = F.greatest("start", "part_start"), F.least("end", "part_end")
    wanted = ranges.join(parts, "path").where(begin < end).withColumn("piece", F.explode(F.sequence(
        F.floor((begin - F.col("part_start")) / PIECE), F.floor((end - 1 - F.col("part_start")) / PIECE))))
    at = F.col("part_start") + F.col("piece") * PIECE
    skipped = F.greatest(F.col("start") - at, F.lit(0))
    data = F.substring("data", (skipped + 1).cast("int"), (F.least(F.col("end") - at, F.lit(PIECE)) - skipped).cast("int"))
    return pieces.join(maybe_broadcast(wanted), ["path", "part", "piece"]).select(*ranges.columns, at.alias("at"), data.alias("data"))


def _for_each(ranges: DataFrame, keys: list[str], make, schema) -> DataFrame:
    """The rows that ``make`` gives for each range from its columns and all its bytes."""
    def run(batches):
        import pyarrow as pa

        rows = (row for batch in batches for row in batch.to_pylist())
        for _, pieces in groupby(rows, lambda row: [row[key] for key in keys]):
            row = next(pieces)
            made = make(row, b"".join([row["data"], *(piece["data"] for piece in pieces)]))
            if made:
                yield pa.RecordBatch.from_pylist(made)

    return ranges.repartition(*keys).sortWithinPartitions(*keys, "at").mapInArrow(run, schema)


def _find_directory(archive: dict, data: bytes) -> list[dict]:
    """Where the list of members begins, from the last bytes of an archive."""
    at = len(data) - 22
    if at < 0 or not data.startswith(b"PK\x05\x06", at) or not data.endswith(b"\0\0"):
        at = data.rfind(b"PK\x05\x06")
    if at < 0 or len(data) < at + 22:
        raise zipfile.BadZipFile(f"File is not a zip file: {archive['archive']}")
    length = struct.unpack_from("<L", data, at + 12)[0]
    if at >= 76 and data.startswith(b"PK\x06\x07", at - 20) and data.startswith(b"PK\x06\x06", at - 76):
        at -= 76
        length = struct.unpack_from("<Q", data, at + 40)[0]
    start = archive["end"] - len(data) + at - length
    if start < 0:
        raise zipfile.BadZipFile(f"Bad offset for central directory: {archive['archive']}")
    return [{"path": archive["path"], "archive": archive["archive"], "start": start, "end": archive["end"]}]


def _unpack(member: dict, data: bytes) -> list[dict]:
    info = zipfile.ZipInfo(member["stored_name"])
    info.flag_bits, info.compress_type, info.CRC = member["flags"], member["method"], member["crc"]
    info.compress_size, info.file_size, info.header_offset = member["packed"], member["size"], 0
    with zipfile.ZipFile(io.BytesIO(data + NO_MEMBERS)) as zf:
        return [{"archive": member["archive"], "member": member["member"], "size": member["size"], "content": zf.read(info)}]


def expand_archives(spark: SparkSession, path: str, member_pattern: str | None = None,
                    archive_glob: str = "*.zip") -> DataFrame:
    """One row per member file of every ZIP archive in ``path``: archive name, member name,
    uncompressed size and bytes. Several tasks share a large archive, which may exceed 2 GB, and each
    member is unpacked with :mod:`zipfile` by one task, so only a single member has to fit into a
    row. ``member_pattern`` is a regex on member names."""
    def list_members(directory: dict, data: bytes) -> list[dict]:
        # places in the archive count from the start of this list, so those of the members are negative
        found, first, limit = [], directory["start"], 0
        with zipfile.ZipFile(io.BytesIO(data)) as zf:
            members = sorted(enumerate(zf.infolist()), key=lambda m: m[1].header_offset, reverse=True)
        for number, info in members:
            if not info.is_dir() and (member_pattern is None or re.search(member_pattern, info.filename)):
                if not -first <= info.header_offset < limit:
                    raise zipfile.BadZipFile(f"Bad or overlapped entry: {info.orig_filename!r}")
                found.append({
                    "path": directory["path"], "archive": directory["archive"], "start": first + info.header_offset, "end": first + limit,
                    "number": number, "member": info.filename, "stored_name": info.orig_filename, "flags": info.flag_bits,
                    "method": info.compress_type, "crc": info.CRC, "packed": info.compress_size, "size": info.file_size})
            limit = info.header_offset
        return found

    directory = "path string, archive string, start long, end long"
    listed = directory + ", number long, member string, stored_name string, flags long, method long, crc long, packed long, size long"
    pieces = _file_pieces(file_lines(spark, path, archive_glob, recursive=False))
    files = list_files(spark, path, archive_glob, recursive=False).select("path", F.col("file_name").alias("archive"), F.col("length").alias("end"))
    parts = cut_lineage(_file_parts(pieces, files))
    ends = files.select("path", "archive", F.greatest(F.col("end") - END_BYTES, F.lit(0)).alias("start"), "end")
    # one row for each archive, then for each member: kept, as they say which bytes are read next
    directories = cut_lineage(_for_each(_read_ranges(pieces, parts, ends), ["path"], _find_directory, directory))
    members = cut_lineage(_for_each(_read_ranges(pieces, parts, directories), ["path"], list_members, listed))
    return _for_each(_read_ranges(pieces, parts, members), ["path", "number"], _unpack, MEMBER_SCHEMA)


def member_lines(members: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """Text lines of expanded members: ``(archive, member, linha)`` decoded with ``encoding``."""
    text = F.decode(F.col("content"), encoding)
    return members.select("archive", "member", F.explode(F.split(F.regexp_replace(text, r"\r?\n$", ""), r"\r?\n"))
                          .alias("linha"))
