"""Expressions over URLs and object paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(url: Column | str) -> Column:
    """The host part of ``scheme://host/...``; NULL when the URL has no host."""
    host = F.regexp_extract(_col(url), r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    return F.when(host != "", host)


def url_origin(url: Column | str) -> Column:
    """``scheme://host``, the URL without its path."""
    origin = F.regexp_extract(_col(url), r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)
    return F.when(origin != "", origin)


def is_unsafe_member_path(path: Column | str) -> Column:
    """True when an archive member path would escape the landing prefix.

    That is a path starting with ``/`` or ``\\``, or one with a ``..`` segment when split on either
    separator.
    """
    p = _col(path)
    return (
        p.startswith("/")
        | p.startswith("\\")
        | F.array_contains(F.split(p, r"[/\\]"), "..")
    )


def file_date_from_path(path: Column | str) -> Column:
    """The trade date named by the first 8-digit ``YYYYMMDD`` folder segment of an object path."""
    seg = F.regexp_extract(_col(path), r"(?:^|/)([0-9]{8})/", 1)
    return F.when(seg != "", F.try_to_date(seg, "yyyyMMdd"))


def is_csv_path(path: Column | str) -> Column:
    """True for paths ending in ``.csv``, case ignored."""
    return F.lower(_col(path)).endswith(".csv")
