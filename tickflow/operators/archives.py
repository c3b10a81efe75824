"""ZIP archives as tables: members listed and expanded on the executors that hold the archives.

Archives are processed where they are (``mapInArrow``, never shuffled); each member becomes its own
output batch so memory stays bounded by one member, or by a piece of one.  A bad archive yields one error row and never
fails the others.
"""

from __future__ import annotations

import io
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.paths import is_unsafe_member_path, url_host
from tickflow.session import ship_package

EXPANDED_SCHEMA = "archive_id bigint, member_path string, content binary, n_bytes bigint, ok boolean, error string"
LISTING_SCHEMA = (
    "archive_id bigint, readable boolean, member_path string, is_dir boolean, "
    "n_bytes bigint, n_lines bigint, error string"
)


def is_unsafe(name: str) -> bool:
    """True when a member path starts with a separator or has a ``..`` segment."""
    if name.startswith("/") or name.startswith("\\"):
        return True
    return ".." in name.replace("\\", "/").split("/")


def is_directory(info: zipfile.ZipInfo) -> bool:
    return info.filename.endswith("/") or info.filename.endswith("\\")


def count_lines(stream, chunk: int = 4 << 20) -> int:
    """Lines in a byte stream: each ``\\n`` ends one, and a final line without it counts too."""
    n = 0
    last = b""
    while True:
        b = stream.read(chunk)
        if not b:
            break
        n += b.count(b"\n")
        last = b[-1:]
    return n + (1 if last not in (b"", b"\n") else 0)


class BufferFile(io.RawIOBase):
    """A file over the bytes of an Arrow value, which are not copied; NULL is an empty file."""

    def __init__(self, value: pa.Scalar):
        self._data, self._at = memoryview(value.as_buffer() or b""), 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._at = max(0, offset + (0, self._at, len(self._data))[whence])
        return self._at

    def tell(self) -> int:
        return self._at

    def readinto(self, target) -> int:
        part = self._data[self._at : self._at + len(target)]
        target[: len(part)] = bytes(part)
        self._at += len(part)
        return len(part)


def _pieces(archive: zipfile.ZipFile, member: zipfile.ZipInfo, piece_bytes: int | None):
    """The size of a member and its content, in pieces; one that can't be read to its end raises before the first."""
    if piece_bytes is None:
        data = archive.read(member)
        return len(data), [data]
    with archive.open(member) as stream:
        size = sum(map(len, iter(lambda: stream.read(piece_bytes), b"")))

    def pieces():
        with archive.open(member) as stream:
            yield stream.read(piece_bytes)
            yield from iter(lambda: stream.read(piece_bytes), b"")

    return size, pieces()


def _batch(schema: pa.Schema, row: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([row], schema=schema)


def _expand(batches, content_col: str, piece_bytes: int | None = None):
    schema = pa.schema(
        [
            ("archive_id", pa.int64()),
            ("member_path", pa.string()),
            ("content", pa.binary()),
            ("n_bytes", pa.int64()),
            ("ok", pa.bool_()),
            ("error", pa.string()),
        ]
    )
    for rb in batches:
        ids = rb.column("archive_id").to_pylist()
        bodies = rb.column(content_col)
        for i, archive_id in enumerate(ids):
            empty = {"archive_id": archive_id, "member_path": None, "content": None, "n_bytes": None}
            try:
                zf = zipfile.ZipFile(BufferFile(bodies[i]))
                members = [m for m in zf.infolist() if not is_directory(m)]
            except Exception as e:  # not a ZIP, truncated or damaged
                yield _batch(schema, {**empty, "ok": False, "error": f"unreadable archive: {e}"})
                continue
            if not members:
                yield _batch(schema, {**empty, "ok": True, "error": None})
                continue
            for m in members:
                row = {"archive_id": archive_id, "member_path": m.filename}
                if is_unsafe(m.filename):
                    yield _batch(schema, {**row, "content": None, "n_bytes": None, "ok": False,
                                          "error": "unsafe member path"})
                    continue
                try:
                    size, pieces = _pieces(zf, m, piece_bytes)
                except Exception as e:
                    yield _batch(schema, {**row, "content": None, "n_bytes": None, "ok": False,
                                          "error": f"unreadable member: {e}"})
                    continue
                for data in pieces:
                    yield _batch(schema, {**row, "content": data, "n_bytes": size, "ok": True, "error": None})


def expand_archives(archives: DataFrame, content_col: str = "content", piece_bytes: int | None = None) -> DataFrame:
    """One row per non-directory member of each archive body: archive_id, member_path, content,
    n_bytes, ok, error.

    Unsafe members (escaping the landing prefix) have ok false and no content.  A readable empty
    archive gives one row with NULL member_path and ok true; an unreadable body one row with NULL
    member_path, ok false and the error.

    With ``piece_bytes``, members of any size fit in memory: each is given in consecutive rows of at most
    so many bytes of content, whose n_bytes is that of the whole member.
    """
    ship_package(archives.sparkSession)
    return archives.select("archive_id", content_col).mapInArrow(
        lambda it: _expand(it, content_col, piece_bytes), EXPANDED_SCHEMA
    )


def _list(batches, content_col: str, count_csv_lines: bool):
    schema = pa.schema(
        [
            ("archive_id", pa.int64()),
            ("readable", pa.bool_()),
            ("member_path", pa.string()),
            ("is_dir", pa.bool_()),
            ("n_bytes", pa.int64()),
            ("n_lines", pa.int64()),
            ("error", pa.string()),
        ]
    )
    for rb in batches:
        ids = rb.column("archive_id").to_pylist()
        bodies = rb.column(content_col)
        rows = []
        for i, archive_id in enumerate(ids):
            try:
                zf = zipfile.ZipFile(BufferFile(bodies[i]))
                infos = zf.infolist()
            except Exception as e:
                rows.append({"archive_id": archive_id, "readable": False, "member_path": None,
                             "is_dir": None, "n_bytes": None, "n_lines": None,
                             "error": f"unreadable archive: {e}"})
                continue
            if not infos:
                rows.append({"archive_id": archive_id, "readable": True, "member_path": None,
                             "is_dir": None, "n_bytes": None, "n_lines": None, "error": None})
            for m in infos:
                n_lines = None
                error = None
                if count_csv_lines and not is_directory(m) and m.filename.lower().endswith(".csv"):
                    try:
                        with zf.open(m) as s:
                            n_lines = count_lines(s)
                    except Exception as e:
                        error = f"unreadable member: {e}"
                rows.append({"archive_id": archive_id, "readable": True, "member_path": m.filename,
                             "is_dir": is_directory(m), "n_bytes": m.file_size, "n_lines": n_lines,
                             "error": error})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def list_archive_members(
    archives: DataFrame, content_col: str = "content", count_csv_lines: bool = False
) -> DataFrame:
    """Every entry of each archive's directory, without extracting content.

    Columns: archive_id, readable, member_path, is_dir, n_bytes (uncompressed), n_lines (lines of
    ``.csv`` members when ``count_csv_lines``), error.  Readable empty archives and unreadable
    bodies give one row with a NULL member_path.
    """
    ship_package(archives.sparkSession)
    return archives.select("archive_id", content_col).mapInArrow(
        lambda it: _list(it, content_col, count_csv_lines), LISTING_SCHEMA
    )


def served_archives(origin_archives: DataFrame) -> DataFrame:
    """Archives the origin served with a body (status 200, non-NULL content)."""
    return origin_archives.where((F.col("http_status") == 200) & F.col("content").isNotNull())


def archive_member_inventory(origin_archives: DataFrame) -> DataFrame:
    """Per served archive: readable or not, members, CSV members, total bytes and CSV lines."""
    served = served_archives(origin_archives)
    listing = list_archive_members(served, count_csv_lines=True)
    member = F.col("member_path").isNotNull() & ~F.coalesce(F.col("is_dir"), F.lit(False))
    csv = member & F.lower("member_path").endswith(".csv")
    per_archive = listing.groupBy("archive_id").agg(
        F.bool_and("readable").alias("readable"),
        F.count(F.when(member, 1)).cast("int").alias("n_members"),
        F.count(F.when(csv, 1)).cast("int").alias("n_csv_members"),
        F.coalesce(F.sum(F.when(member, F.col("n_bytes"))), F.lit(0)).cast("long").alias("total_bytes"),
        F.coalesce(F.sum(F.when(csv, F.col("n_lines"))), F.lit(0)).cast("long").alias("n_csv_lines"),
    )
    return served.select("archive_id", "trade_date", "file_type").join(per_archive, "archive_id").select(
        "archive_id", "trade_date", "file_type", "readable", "n_members", "n_csv_members",
        "total_bytes", "n_csv_lines",
    )


def unsafe_member_paths(origin_archives: DataFrame) -> DataFrame:
    """Members of readable served archives whose paths would escape the landing prefix.

    Directory entries count too.  Columns: archive_id, url, trade_date, member_path.
    """
    served = served_archives(origin_archives)
    listing = list_archive_members(served).where(
        F.col("readable") & F.col("member_path").isNotNull() & is_unsafe_member_path("member_path")
    )
    return listing.join(served.select("archive_id", "url", "trade_date"), "archive_id").select(
        "archive_id", "url", "trade_date", "member_path"
    )


def member_name_collisions(origin_archives: DataFrame) -> DataFrame:
    """Safe member paths held by two or more readable archives of one origin host.

    Landing would overwrite one with the other; the winner is the archive with the latest
    trade_date, ties broken by the larger archive_id.
    """
    served = served_archives(origin_archives)
    listing = list_archive_members(served).where(
        F.col("readable")
        & F.col("member_path").isNotNull()
        & ~F.col("is_dir")
        & ~is_unsafe_member_path("member_path")
    )
    held = listing.select("archive_id", "member_path").distinct().join(
        served.select("archive_id", "trade_date", url_host("url").alias("origin")), "archive_id"
    )
    return (
        held.groupBy("origin", "member_path")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_archives"),
            F.min("trade_date").alias("first_trade_date"),
            F.max("trade_date").alias("last_trade_date"),
            F.max(F.struct("trade_date", "archive_id")).alias("_winner"),
        )
        .where(F.col("n_archives") > 1)
        .select(
            "origin", "member_path", "n_archives", "first_trade_date", "last_trade_date",
            F.col("_winner.archive_id").alias("winning_archive_id"),
        )
    )
