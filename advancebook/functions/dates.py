"""Date parsing and calendar arithmetic that do not depend on the session's time zone."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    make_date,
    month,
    reverse,
    split,
    trim,
    trunc,
    unix_seconds,
    when,
    year,
)

from advancebook.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
# Fast path: nearly all dates are zero-padded and can be parsed at fixed offsets.
PADDED_DMY_PATTERN = r"\A\d\d/\d\d/(?!0000)\d\d\d\d\z"
DMY_PATTERN = r"\A *\d\d?/\d\d?/(?!0000)\d\d\d\d *\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a day/month/year string, returning null for other formats or invalid dates.

    Leading zeros are optional, surrounding spaces are ignored and the year must have four digits.
    """
    text = as_column(text)
    ymd_from_offsets = concat_ws(
        "-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2)
    )
    ymd_from_split = concat_ws("-", reverse(split(trim(text), "/")))
    return (
        when(text.rlike(PADDED_DMY_PATTERN), ymd_from_offsets)
        .when(text.rlike(DMY_PATTERN), ymd_from_split)
        .try_cast("date")
    )


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_name(month_number: ColumnOrName) -> Column:
    """Return the full English name for a month number from 1 to 12."""
    return date_format(make_date(lit(2001), month_number, lit(15)), "MMMM")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def utc_day(moment: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def is_in_dates(column: str, dates: Collection[str | None]) -> Column:
    """Build a date IN predicate that can be pushed down to the scan. None matches null dates."""
    date_literals = ", ".join(
        f"DATE '{date_str}'" for date_str in sorted(filter(None, dates))
    )
    predicate = expr(f"`{column}` IN ({date_literals or 'NULL'})")
    return predicate | col(column).isNull() if None in dates else predicate
