"""Parsers, archive reading and round trips on small hand-made inputs."""

from __future__ import annotations

import io
import zipfile

from reelrank.sources.archives import failed_archives, member_lines, read_member_rows

LINES_SCHEMA = "file_name string, line_no bigint, line string"


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_zip_members_lines_and_failures(spark):
    member = "export/ratings.dat"
    # Made-up archives: a good one, one without a final newline, one without
    # the member and one that is not a ZIP at all.
    archives = [
        ("good.zip", _zip({member: b"1::2::3::4\r\n\n5::6::7::8\n", "export/ratings.dat.sample": b"x\n"})),
        ("no_final_newline.zip", _zip({member: b"a\nb"})),
        ("missing.zip", _zip({"export/ratings.dat.sample": b"x\n"})),
        ("corrupt.zip", b"this is not a zip archive"),
    ]
    df = spark.createDataFrame(archives, "path string, content binary").repartition(3)
    rows = read_member_rows(df, member)
    lines = sorted((r["path"], r["line_no"], r["line"]) for r in member_lines(rows).collect())
    assert lines == [
        ("good.zip", 1, "1::2::3::4\r"),
        ("good.zip", 2, ""),
        ("good.zip", 3, "5::6::7::8"),
        ("no_final_newline.zip", 1, "a"),
        ("no_final_newline.zip", 2, "b"),
    ]
    failed = sorted((r["path"], r["reason"]) for r in failed_archives(rows).collect())
    assert failed == [("corrupt.zip", "corrupt"), ("missing.zip", "missing_member")]
