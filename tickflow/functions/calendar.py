"""Trading-calendar arithmetic as closed-form column expressions.

Trade days are Monday to Friday with no holidays.  Counting weekdays day by day would be a loop per
row; instead every count is a closed form over ``datediff`` so it stays a plain projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.schema import ANCHOR_DATE, ANCHOR_ID

# 1970-01-05 is a Monday; weekday counts are taken from it.
_EPOCH_MONDAY = dt.date(1970, 1, 5)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_weekday(d: Column | str) -> Column:
    """True for Monday to Friday (``weekday`` is 0 for Monday)."""
    return F.weekday(_col(d)) < 5


def previous_weekday(d: Column | str) -> Column:
    """The latest weekday strictly before ``d``: Friday for a Saturday, Sunday or Monday."""
    wd = F.weekday(_col(d))
    back = F.when(wd == 0, 3).when(wd == 6, 2).otherwise(1)
    return F.date_sub(_col(d), back)


def weekdays_before(d: Column | str) -> Column:
    """Number of weekdays in [1970-01-05, d), negative before the epoch Monday."""
    n = F.datediff(_col(d), F.lit(_EPOCH_MONDAY))
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def _weekdays_before_py(d: dt.date) -> int:
    n = (d - _EPOCH_MONDAY).days
    return 5 * (n // 7) + min(n % 7, 5)


def publication_id(
    d: Column | str, anchor: dt.date = ANCHOR_DATE, anchor_id: int = ANCHOR_ID
) -> Column:
    """The publisher's id of trade date ``d``.

    On or after the anchor the id grows by one per weekday in (anchor, d]; before it, it shrinks by
    one per weekday in [d, anchor).  A weekend after the anchor therefore shares the preceding
    Friday's id, and a weekend before it shares the following Monday's.
    """
    d = _col(d)
    after = weekdays_before(F.date_add(d, 1)) - F.lit(_weekdays_before_py(anchor + dt.timedelta(days=1)))
    before = weekdays_before(d) - F.lit(_weekdays_before_py(anchor))
    delta = F.when(d >= F.lit(anchor), after).otherwise(before)
    return (F.lit(anchor_id) + delta).cast("int")


def weekday_for_publication_id(
    pid: Column | str, anchor: dt.date = ANCHOR_DATE, anchor_id: int = ANCHOR_ID
) -> Column:
    """The weekday whose publication id is ``pid`` (the inverse of :func:`publication_id` on weekdays)."""
    pid = _col(pid).cast("long")
    # Ids beyond some two million weekdays belong to no date of the calendar.
    pid = F.when(F.abs(pid - anchor_id) < 2_000_000, pid)

    def nth_weekday(k: Column) -> Column:
        # The weekday with k weekdays before it, counted from the epoch Monday.
        return F.date_add(
            F.lit(_EPOCH_MONDAY), (F.floor(k / 5) * 7 + F.pmod(k, F.lit(5))).try_cast("int")
        )

    on_or_after = nth_weekday(pid - anchor_id + _weekdays_before_py(anchor + dt.timedelta(days=1)) - 1)
    before = nth_weekday(pid - anchor_id + _weekdays_before_py(anchor))
    return F.when(publication_id(on_or_after, anchor, anchor_id) == pid, on_or_after).when(
        publication_id(before, anchor, anchor_id) == pid, before
    )


def trade_month(d: Column | str) -> Column:
    """``year * 100 + month`` of a date, the destination's partition key (NULL for a NULL date)."""
    d = _col(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")
