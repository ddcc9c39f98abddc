"""Zipped CSV extracts read by the executors.

A register arrives as zip archives whose members are CSV files, sometimes
in nested folders, chosen by name (``certificates.csv``,
``recommendations.csv``, or any ``.csv``).  A zip member cannot be split,
so each member is one task: the executor opens the archive through
``pyarrow.fs`` (local disks, HDFS and object stores alike), streams the
member through pandas' CSV parser in bounded chunks and emits text columns.
Only the different header lines reach the driver.

Reader defaults follow the registers' usual reader: fields are trimmed of
spaces and tabs, the empty string and ``NA`` are null, and quotes are escaped by
doubling.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

NULL_TEXT = ["", "NA"]
CHUNK_ROWS = 100_000
ARCHIVE_COLUMN = "_archive"
MEMBER_COLUMN = "_member"


def _arrow_uri(uri: str) -> str:
    """Spark names object stores ``s3a://`` (or ``s3n://``), Arrow ``s3://``."""
    scheme, mark, rest = uri.partition("://")
    return f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else uri


def _open(uri: str):
    import pyarrow.fs as pafs

    fs, path = pafs.FileSystem.from_uri(_arrow_uri(uri))
    return fs.open_input_file(path)


def archive_paths(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """``(archive)``: the archives under ``folder``, found recursively.

    Only file names are listed; the binary content column is pruned, so no
    archive is read here.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return listing.select(F.col("path").alias(ARCHIVE_COLUMN))


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for archive in batch[ARCHIVE_COLUMN]:
            with zipfile.ZipFile(_open(archive)) as z:
                for info in z.infolist():
                    if info.is_dir():
                        continue
                    with z.open(info) as f:
                        head = io.TextIOWrapper(f, encoding="utf-8", errors="replace", newline="")
                        lines = [head.readline().rstrip("\r\n") for _ in range(2)]
                    rows.append((archive, info.filename, info.file_size, lines[0], lines[1]))
        yield pd.DataFrame(rows, columns=[ARCHIVE_COLUMN, MEMBER_COLUMN, "size", "line1", "line2"])


def archive_members(archives: DataFrame, member_pattern: str = r"(^|/)[^/]*\.csv$") -> DataFrame:
    """``(archive, member, size, line1, line2)`` for members matching a regex.

    Each archive's directory is read by an executor; ``line1`` and ``line2``
    are a member's first two lines, used to find its header.
    """
    schema = f"{ARCHIVE_COLUMN} string, {MEMBER_COLUMN} string, size long, line1 string, line2 string"
    listed = archives.repartition(max(1, archives.rdd.getNumPartitions())).mapInPandas(_members, schema)
    return listed.where(F.col(MEMBER_COLUMN).rlike(member_pattern))


def _header(line: str, trim: bool) -> list[str]:
    names = next(csv.reader([line]), [])
    return [name.strip() for name in names] if trim else names


def _reader(columns: Sequence[str], header_line: int, trim: bool):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, member, line in zip(batch[ARCHIVE_COLUMN], batch[MEMBER_COLUMN], batch["header"], strict=True):
                with zipfile.ZipFile(_open(archive)) as z, z.open(member) as f:
                    chunks = pd.read_csv(
                        f,
                        dtype=str,
                        skiprows=header_line,
                        header=None,
                        names=_header(line, trim),
                        index_col=False,
                        keep_default_na=False,
                        na_values=NULL_TEXT,
                        skipinitialspace=trim,
                        chunksize=CHUNK_ROWS,
                        encoding="utf-8",
                        encoding_errors="replace",
                    )
                    for chunk in chunks:
                        if trim:
                            chunk = chunk.apply(lambda s: s.str.strip(" \t"))
                            chunk = chunk.mask(chunk.isin(NULL_TEXT))
                        chunk = chunk.reindex(columns=columns)
                        chunk.insert(0, MEMBER_COLUMN, member)
                        chunk.insert(0, ARCHIVE_COLUMN, archive)
                        yield chunk.astype(object).where(chunk.notna(), None)

    return read


def read_zipped_csv(
    spark: SparkSession,
    folder: str,
    member_pattern: str = r"(^|/)[^/]*\.csv$",
    header_line: int = 1,
    trim: bool = True,
    archive_pattern: str = "*.zip",
) -> DataFrame:
    """Every matching CSV member of the archives under ``folder``, as text.

    ``header_line`` is 1 when the header is the first line, 2 when a title
    line precedes it.  Each member is read by its own header and stacked by
    name, a missing column giving null.  ``_archive`` and ``_member`` name
    each row's source.  The driver only sees the different header lines.
    """
    members = archive_members(archive_paths(spark, folder, archive_pattern), member_pattern)
    members = members.select(ARCHIVE_COLUMN, MEMBER_COLUMN, F.col(f"line{header_line}").alias("header"))
    headers = members.groupBy("header").agg(F.count(F.lit(1)).alias("files"), F.min(MEMBER_COLUMN).alias("first"))
    found = headers.orderBy("first", "header").collect()
    if not found:
        raise FileNotFoundError(f"no CSV member matching {member_pattern!r} under {folder}")
    columns = list(dict.fromkeys(name for row in found for name in _header(row["header"], trim)))
    schema = StructType([StructField(c, StringType()) for c in (ARCHIVE_COLUMN, MEMBER_COLUMN, *columns)])
    return members.repartition(sum(row["files"] for row in found)).mapInPandas(_reader(columns, header_line, trim), schema)
