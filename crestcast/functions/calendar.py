"""Date helpers for calendar parts, flags and names."""

from calendar import monthrange
from datetime import MAXYEAR, MINYEAR, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    date_add,
    date_sub,
    dayofmonth,
    format_string,
    get,
    lit,
    nullif,
    trunc,
    weekday,
    weekofyear,
)

from crestcast.errors import InputError

# English weekday abbreviations (starting with Monday) and month names (starting with January).
DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def calendar_parts(day: Column | str) -> dict[str, Column]:
    """Extract the weekday (Monday is 0), month, day of month and ISO week."""
    return {
        "dow": weekday(day),
        "month": F.month(day),
        "day": dayofmonth(day),
        "weekofyear": weekofyear(day),
    }


def is_weekend(day: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return weekday(day) >= DAY_NAMES.index("Sat")


def boundary_flags(day: Column | str) -> dict[str, Column]:
    """Return six 0/1 flags for the first and last calendar day of the month, quarter and year."""
    is_month_start = dayofmonth(day) == 1
    is_month_end = dayofmonth(date_add(day, 1)) == 1
    flags = {}
    for period, months in (("month", 1), ("quarter", 3), ("year", 12)):
        flags[f"is_{period}_start"] = is_month_start & (
            (F.month(day) - 1) % months == 0
        )
        flags[f"is_{period}_end"] = is_month_end & (F.month(day) % months == 0)
    return {name: flag.cast("int") for name, flag in flags.items()}


def month_index(day: Column | str) -> Column:
    """Return a sequential month index; subtract 12 for the same month of the previous year."""
    return F.year(day) * 12 + F.month(day)


def year_month(day: Column | str) -> Column:
    """Return the year and month as a ``yyyymm`` integer."""
    return F.year(day) * 100 + F.month(day)


def month_start(day: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(day, weekday(day))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal to avoid session and system time zone conversion."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def day_name(dow: Column | str) -> Column:
    """Map a weekday index to its abbreviation, from ``Mon`` (0) to ``Sun`` (6)."""
    return get(lit(list(DAY_NAMES)), dow)


def month_number(name: Column) -> Column:
    """Map an English month name to 1-12, or to null if there is no exact match."""
    return nullif(array_position(lit(list(MONTH_NAMES)), name), lit(0)).cast("int")


def forecast_label(day: Column | str) -> Column:
    """Return the ``predictions_YYYY_MM`` label under which a monthly forecast is published."""
    return format_string("predictions_%04d_%02d", F.year(day), F.month(day))


def first_of_month(year: int, month: int | str | None) -> date:
    """Parse a user-supplied month number or English name and return the month's first day."""
    if month is None or month == "":
        raise InputError("no month was given")
    month_lookup = {str(number): number for number in range(1, 13)}
    month_lookup |= {f"{number:02d}": number for number in range(1, 13)}
    month_lookup |= {name: number for number, name in enumerate(MONTH_NAMES, start=1)}
    if str(month) not in month_lookup:
        raise InputError(
            f"month must be 1 to 12 or an English month name, not {month!r}"
        )
    if not MINYEAR <= year <= MAXYEAR:
        raise InputError(f"year must be {MINYEAR} to {MAXYEAR}, not {year}")
    return date(year, month_lookup[str(month)], 1)


def month_end(day: date) -> date:
    """Return the last day of the date's month."""
    return day.replace(day=monthrange(day.year, day.month)[1])


def list_month_starts(start: date, n_months: int) -> list[date]:
    """Return the first ``n_months`` month start dates on or after ``start``."""
    first = start.year * 12 + start.month - 1 + (start.day > 1)
    return [
        date(index // 12, index % 12 + 1, 1) for index in range(first, first + n_months)
    ]
