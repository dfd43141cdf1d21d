"""Damaged archives, titles over two lines and very large ids."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from reelrank.functions.titles import clean_title, release_year
from reelrank.operators.profiles import rating_matrix_tiles
from reelrank.sources import archives


def zipped(text: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(archives.DEFAULT_MEMBER, text)
    return out.getvalue()


def test_damaged_compressed_member_gives_no_lines(spark):
    text = "".join(f"{i}::{i * 7}::4::{i * 13}\n" for i in range(5000))
    good = zipped(text)
    # Deliberately corrupted for the test: bytes amid the compressed data are overwritten.
    bad = [good[:at] + b"\xff" * 40 + good[at + 40 :] for at in (100, len(good) // 2)]
    rows = [("good", good), *((f"bad{i}", b) for i, b in enumerate(bad)), ("crlf", zipped("a\r\n\nb"))]
    read = archives.read_member_rows(spark.createDataFrame(rows, "path string, content binary")).cache()
    assert {tuple(r) for r in archives.failed_archives(read).collect()} == {("bad0", "corrupt"), ("bad1", "corrupt")}
    lines = archives.member_lines(read).orderBy("path", "line_no").collect()
    assert [r.line for r in lines if r.path == "crlf"] == ["a\r", "", "b"]
    assert "".join(r.line + "\n" for r in lines if r.path == "good") == text


def test_title_with_a_line_break(spark):
    title = F.lit("A\nB (1999)")
    assert tuple(spark.range(1).select(clean_title(title), release_year(title)).first()) == ("A\nB", 1999)


def test_tiles_of_ids_beyond_double_precision(spark):
    train = spark.createDataFrame([(9007199254740995, 5, 4.0)], "user_id long, movie_id long, rating double")
    assert rating_matrix_tiles(train, 3, 2).first()["user_tile"] == 9007199254740995 // 3
