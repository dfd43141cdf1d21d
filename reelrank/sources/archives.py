"""Read a named member of ZIP archives held as binary rows.

An archive folder is listed by Spark's ``binaryFile`` source (or arrives as
a table of ``path`` and ``content``). Each archive is opened inside an
executor by ``mapInPandas``: one archive is the unit of work, archives are
spread over tasks by Spark, and the lines of a large member are emitted in
bounded batches rather than as one huge frame. The output does not depend
on how the archives are split into tasks.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_MEMBER = "export/ratings.dat"
LINES_PER_BATCH = 100_000
CHECK_BYTES = 1 << 20

# Output of the archive reader: lines, or one status row per failed archive.
MEMBER_ROWS_SCHEMA = "path string, line_no bigint, line string, reason string"


def _fault(archive: io.BytesIO, member: str) -> str | None:
    """Why ``member`` can't be read to its end, or None.

    The member is unpacked once in small pieces, which also checks its sum, so
    a damaged archive gives no lines at all.
    """
    try:
        with zipfile.ZipFile(archive) as zf:
            if member not in zf.namelist():
                return "missing_member"
            with zf.open(member) as data:
                while data.read(CHECK_BYTES):
                    pass
    except (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, OSError, ValueError,
            EOFError, NotImplementedError, RuntimeError):
        return "corrupt"
    return None


def _member_rows(member: str):
    def read(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                archive = io.BytesIO(bytes(content))
                reason = _fault(archive, member)
                if reason:
                    yield pd.DataFrame(
                        {"path": [path], "line_no": [None], "line": [None], "reason": [reason]}
                    )
                    continue
                with zipfile.ZipFile(archive) as zf, zf.open(member) as data:
                    lines = io.TextIOWrapper(data, "utf-8", errors="replace", newline="\n")
                    start = 1
                    while chunk := [line.removesuffix("\n") for line in islice(lines, LINES_PER_BATCH)]:
                        yield pd.DataFrame(
                            {
                                "path": path,
                                "line_no": range(start, start + len(chunk)),
                                "line": chunk,
                                "reason": None,
                            }
                        )
                        start += len(chunk)

    return read


def read_member_rows(archives: DataFrame, member: str = DEFAULT_MEMBER) -> DataFrame:
    """Lines of ``member`` in every archive, plus a status row per failure.

    Rows with a null ``reason`` are lines; others name an archive that could
    not be opened ('corrupt') or lacks the member ('missing_member').
    """
    return archives.select("path", "content").mapInPandas(_member_rows(member), MEMBER_ROWS_SCHEMA)


def member_lines(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("reason").isNull()).select("path", "line_no", "line")


def failed_archives(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("reason").isNotNull()).select("path", "reason")


def list_archive_folder(spark: SparkSession, folder: str, glob: str = "*.zip") -> DataFrame:
    """An archive folder as rows of ``path`` and ``content``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "modification_time", "length", "content")
    )
