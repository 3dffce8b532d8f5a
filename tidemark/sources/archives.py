"""Zip archive scan: headerless CSV members of zip files as one typed table.

Name-frequency statistics are published as zip archives holding one
headerless comma-separated ``.TXT`` member per state, each line
``state,sex,year,first_name,count``. The scan reads the archives with Spark's
``binaryFile`` source (one row per archive), lets a vectorised
``mapInPandas`` step open each archive and emit its member lines in bounded
chunks, and parses the lines on the JVM side with ``from_csv`` against the
declared schema. Archives are spread over tasks, so many archives are read
in parallel; one archive is read by one task.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NAME_COUNT_SCHEMA = "state STRING, sex STRING, year BIGINT, first_name STRING, count BIGINT"
LINE_SCHEMA = "archive STRING, member STRING, line STRING"
LINES_PER_BATCH = 50_000


def member_lines(member_suffix: str):
    """A ``mapInPandas`` function from (path, content) rows to (archive, member, line) rows."""
    suffix = member_suffix.upper()

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for info in zf.infolist():
                        if info.is_dir() or not info.filename.upper().endswith(suffix):
                            continue
                        with zf.open(info) as fh:
                            buf: list[str] = []
                            for raw in io.TextIOWrapper(fh, encoding="utf-8", newline=""):
                                line = raw.rstrip("\r\n")
                                if line:
                                    buf.append(line)
                                if len(buf) >= LINES_PER_BATCH:
                                    yield pd.DataFrame({"archive": path, "member": info.filename, "line": buf})
                                    buf = []
                            if buf:
                                yield pd.DataFrame({"archive": path, "member": info.filename, "line": buf})

    return emit


def parse_archives(archives: DataFrame, schema: str, member_suffix: str = ".TXT") -> DataFrame:
    """Every headerless CSV line of the matching members of zip archives (``path``, ``content``).

    The result has the fields of ``schema`` plus ``archive`` and ``member``
    naming where each row came from. Empty fields are NULL; a field that does
    not parse as its type is NULL too.
    """
    lines = archives.select("path", "content").mapInPandas(member_lines(member_suffix), LINE_SCHEMA)
    parsed = lines.select("archive", "member", F.from_csv("line", schema).alias("r"))
    return parsed.select("r.*", "archive", "member")


def read_zipped_csv(spark: SparkSession, path: str, schema: str, member_suffix: str = ".TXT",
                    archive_glob: str = "*.zip") -> DataFrame:
    """:func:`parse_archives` of all archives under the folder ``path``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", archive_glob)
             .option("recursiveFileLookup", "true").load(path))
    return parse_archives(files, schema, member_suffix)


def read_name_archives(spark: SparkSession, path: str) -> DataFrame:
    """First-name counts (state, sex, year, first_name, count) from per-state zip archives."""
    return read_zipped_csv(spark, path, NAME_COUNT_SCHEMA).drop("archive", "member")
