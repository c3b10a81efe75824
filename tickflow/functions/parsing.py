"""Strict parsing and standard CSV encoding, expressed with Spark's built-in CSV functions.

The tick scan is Spark's CSV reader; converting text fields "under the scan's rules" therefore goes
through the same CSV converters (``from_csv``) instead of re-implementing them, so typed values
produced from raw text always equal what a scan of the same file delivers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.schema import DEFAULT_DATE_FORMAT, TICK_COLUMNS, TICK_TYPES

# Standard CSV output: quotes doubled inside quoted fields, spaces kept as they are.
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Request dates: a 4-digit year, 1- or 2-digit month and day, nothing else.
_STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_strict_date(s: Column | str) -> Column:
    """A real calendar date written exactly as YYYY-M-D (month and day may be zero-padded), else NULL."""
    s = _col(s)
    return F.when(s.rlike(_STRICT_DATE_PATTERN), F.try_to_date(s, "yyyy-M-d"))


def scan_read_options(date_format: str = DEFAULT_DATE_FORMAT) -> dict[str, str]:
    """Reader options of the tick scan: header skipped, bad fields to NULL, an explicit date format.

    An explicit ``dateFormat`` also turns off Spark's lenient fallback date parser, so only real
    dates in that format are accepted.  Quotes inside quoted fields are doubled (standard CSV),
    the form every writer of this package produces.
    """
    return {"header": "true", "mode": "PERMISSIVE", "dateFormat": date_format, "escape": '"'}


def encode_csv_line(*cols: Column | str) -> Column:
    """One standard CSV line (no line ending) of the given columns; NULL becomes an empty field.

    Fields holding a comma, quote, CR or LF are quoted with inner quotes doubled, dates are
    yyyy-MM-dd and 32-bit floats print their shortest round-tripping digits.
    """
    return F.to_csv(F.struct(*[_col(c) for c in cols]), CSV_WRITE_OPTIONS)


TYPED_COLUMNS = [c for c in TICK_COLUMNS if TICK_TYPES[c].simpleString() != "string"]
_TYPED_DDL = ", ".join(f"{c} {TICK_TYPES[c].simpleString().upper()}" for c in TYPED_COLUMNS)


def parse_typed_fields(fields: dict[str, Column], date_format: str = DEFAULT_DATE_FORMAT) -> Column:
    """A struct of the six typed tick fields, converted exactly as the tick scan converts them.

    The string values are re-encoded as one CSV record and parsed back with the scan's reader
    options, so a value that does not convert becomes NULL and never raises.  Project the struct
    into its own column before reading its fields, so each record is parsed once.
    """
    record = F.to_csv(F.struct(*[fields[c].alias(c) for c in TYPED_COLUMNS]), CSV_WRITE_OPTIONS)
    options = {**CSV_WRITE_OPTIONS, "mode": "PERMISSIVE", "dateFormat": date_format}
    return F.from_csv(record, _TYPED_DDL, options)


def split_csv_record(line: Column | str, date_format: str = DEFAULT_DATE_FORMAT) -> Column:
    """A struct of the ten tick fields as strings, split from one CSV line by the scan's rules."""
    options = {"mode": "PERMISSIVE", "dateFormat": date_format, "escape": '"'}
    return F.from_csv(_col(line), ", ".join(f"{c} STRING" for c in TICK_COLUMNS), options)


def csv_field_count(line: Column | str) -> Column:
    """Number of comma-separated fields in a CSV line, commas inside quoted fields not splitting."""
    collapsed = F.regexp_replace(_col(line), r'(^|,)"[^"]*+(?:""[^"]*+)*+"', "$1q")
    return (F.length(collapsed) - F.length(F.regexp_replace(collapsed, ",", "")) + 1).cast("int")
