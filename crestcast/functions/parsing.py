"""Strict parsers for date and hour fields. Values that do not fully match the format become null."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, reverse, split, substring_index, when

_DAY_FIRST_DATE = r"\A[0-9]{1,2}\.[0-9]{1,2}\.(?!0000)[0-9]{4}\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_HOUR = r"[01]?[0-9]|2[0-3]"


def parse_day_first(text: Column) -> Column:
    """Parse a valid ``day.month.year`` date with 1-2, 1-2 and 4 ASCII digits respectively."""
    year_first = array_join(reverse(split(text, r"\.")), "-")
    return when(text.rlike(_DAY_FIRST_DATE), year_first.try_cast("date"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid ``yyyy-mm-dd`` date written in ASCII digits."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_hour(text: Column) -> Column:
    """Parse an hour (0-23) from one or two ASCII digits."""
    return when(text.rlike(rf"\A(?:{_HOUR})\z"), text.try_cast("int"))


def parse_exported_hour(text: Column) -> Column:
    """Parse an hour like :func:`parse_hour`, also accepting the spreadsheet format ``11.0``."""
    hour = substring_index(text, ".", 1).try_cast("int")
    return when(text.rlike(rf"\A(?:{_HOUR})(?:\.0)?\z"), hour)
