import datetime as dt
import hashlib
import io
import os
import zipfile

import zstandard

from tickflow.operators import archives

SCHEMA = "archive_id bigint, url string, trade_date date, http_status int, content binary, file_type string"


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def _archives(spark):
    host = "https://o.example.invalid"
    rows = [
        (1, f"{host}/1/A.zip", dt.date(2025, 3, 13), 200, _zip({"TD_1.csv": b"h\na\nb"}), "A.zip"),
        (2, f"{host}/2/A.zip", dt.date(2025, 3, 14), 200, _zip({"sub/a.csv": b"h\nx\n", "notes.txt": b"n"}), "A.zip"),
        (3, f"{host}/3/A.zip", dt.date(2025, 3, 17), 200, _zip({}), "A.zip"),
        (4, f"{host}/4/A.zip", dt.date(2025, 3, 18), 200, b"<html>not a zip</html>", "A.zip"),
        (5, f"{host}/5/A.zip", dt.date(2025, 3, 19), 200, _zip({"../x.csv": b"h\n", "ok.csv": b"h\n1\n"}), "A.zip"),
        (6, f"{host}/6/A.zip", dt.date(2025, 3, 20), 200, _zip({"TD_1.csv": b"h\nnewer\n"}), "A.zip"),
        (7, f"{host}/7/A.zip", dt.date(2025, 3, 21), 404, None, "A.zip"),
        (8, f"{host}/8/A.zip", dt.date(2025, 3, 21), 200, b"", "A.zip"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_expand_archives(spark):
    served = archives.served_archives(_archives(spark))
    rows = archives.expand_archives(served).collect()
    by = {(r.archive_id, r.member_path): r for r in rows}
    assert by[(1, "TD_1.csv")].content == b"h\na\nb" and by[(1, "TD_1.csv")].ok
    assert by[(2, "sub/a.csv")].n_bytes == 4 and (2, "notes.txt") in by
    assert by[(3, None)].ok and by[(3, None)].error is None
    assert not by[(4, None)].ok and by[(4, None)].error
    assert not by[(8, None)].ok
    assert not by[(5, "../x.csv")].ok and by[(5, "../x.csv")].content is None
    assert 7 not in {r.archive_id for r in rows}


def test_inventory_unsafe_and_collisions(spark):
    df = _archives(spark)
    inv = {r.archive_id: r for r in archives.archive_member_inventory(df).collect()}
    assert inv[1].n_csv_lines == 3 and inv[2].n_members == 2 and inv[2].n_csv_members == 1
    assert inv[4].readable is False and inv[4].n_members == 0
    assert [r.member_path for r in archives.unsafe_member_paths(df).collect()] == ["../x.csv"]
    col = archives.member_name_collisions(df).collect()
    assert len(col) == 1 and col[0].member_path == "TD_1.csv" and col[0].winning_archive_id == 6
