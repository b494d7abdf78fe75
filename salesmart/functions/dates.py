"""Order-date parsing and month labels, all as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted layouts of the raw ORDERDATE text, as a pattern that the
# whole text must match and the datetime format that reads it.
ISO_LAYOUT = (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd")
DAY_FIRST_LAYOUT = (r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_date(text) -> Column:
    """Parse ``yyyy-MM-dd`` or ``dd/MM/yyyy`` text to a date.

    The whole text must match one layout and name a real day, so padded text,
    other layouts and dates such as 2019-02-30 give null, never an error.
    """
    text = _col(text)
    return (F.when(text.rlike(ISO_LAYOUT[0]), F.try_to_date(text, ISO_LAYOUT[1]))
             .when(text.rlike(DAY_FIRST_LAYOUT[0]),
                   F.try_to_date(text, DAY_FIRST_LAYOUT[1])))


def order_date_format(text) -> Column:
    """The layout that parsed ``text``, or null when none did."""
    text = _col(text)
    return (F.when(text.rlike(ISO_LAYOUT[0])
                   & F.try_to_date(text, ISO_LAYOUT[1]).isNotNull(),
                   F.lit(ISO_LAYOUT[1]))
             .when(text.rlike(DAY_FIRST_LAYOUT[0])
                   & F.try_to_date(text, DAY_FIRST_LAYOUT[1]).isNotNull(),
                   F.lit(DAY_FIRST_LAYOUT[1])))


def period(date) -> Column:
    """The ``yyyy-MM`` month label of a date."""
    return F.date_format(_col(date), "yyyy-MM")


def time_index(date) -> Column:
    """Month ordinal ``year * 12 + month``, the x axis of trend fits."""
    date = _col(date)
    return (F.year(date) * 12 + F.month(date)).cast("int")


def time_index_of_period(label) -> Column:
    """Month ordinal of a ``yyyy-MM`` label."""
    label = _col(label)
    return (F.substring(label, 1, 4).cast("int") * 12
            + F.substring(label, 6, 2).cast("int")).cast("int")


def period_of_time_index(month) -> Column:
    """The ``yyyy-MM`` label of a month ordinal."""
    month = _col(month)
    return F.format_string("%04d-%02d", F.floor((month - 1) / 12), (month - 1) % 12 + 1)
