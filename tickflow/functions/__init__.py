"""Column expressions: everything here returns a ``Column`` and runs inside the JVM."""

from tickflow.functions.calendar import (
    is_weekday,
    previous_weekday,
    publication_id,
    trade_month,
    weekday_for_publication_id,
    weekdays_before,
)
from tickflow.functions.parsing import (
    parse_typed_fields,
    split_csv_record,
    csv_field_count,
    encode_csv_line,
    parse_strict_date,
    CSV_WRITE_OPTIONS,
)
from tickflow.functions.paths import file_date_from_path, is_unsafe_member_path, url_host

__all__ = [
    "CSV_WRITE_OPTIONS",
    "parse_typed_fields",
    "split_csv_record",
    "csv_field_count",
    "encode_csv_line",
    "file_date_from_path",
    "is_unsafe_member_path",
    "is_weekday",
    "parse_strict_date",
    "previous_weekday",
    "publication_id",
    "trade_month",
    "url_host",
    "weekday_for_publication_id",
    "weekdays_before",
]
