"""Many-to-one lookup joins with the holiday calendar, series catalog and other keyed tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, xxhash64

# Placeholder labels for a series with no zone and for a rolled-up column in a subtotal row.
NO_ZONE = "(none)"
ALL = "(all)"


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a many-to-one equi-join whose hot keys adaptive query execution (AQE) can split.

    AQE only handles skew if both sides are shuffled for the join itself, which a side just
    aggregated by the same keys is not. Adding the key hash to the join keys forces that shuffle.
    Neither side is broadcast: both grow with the data and are much larger in memory than on disk.
    """
    left, right = (
        df.withColumn("key_hash", xxhash64(*join_keys)) for df in (rows, lookup)
    )
    return left.join(right.hint("merge"), ["key_hash", *join_keys], how).drop(
        "key_hash"
    )


def flag_holidays(
    rows: DataFrame,
    holidays: DataFrame,
    day: Column | None = None,
    name: str = "is_holiday",
) -> DataFrame:
    """Add a 0/1 column indicating whether ``day`` (default ``obs_date``) is a holiday.

    Only distinct dates are broadcast: at most 366 per year, regardless of the table's size.
    """
    holiday_dates = broadcast(holidays.select("holiday_date").distinct())
    join_condition = col("holiday_date") == (col("obs_date") if day is None else day)
    joined = rows.join(holiday_dates, join_condition, "left")
    return joined.withColumn(name, isnotnull("holiday_date").cast("int")).drop(
        "holiday_date"
    )


def with_zone(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each series' ``zone_code``, or ``(none)`` if it has no zone or is not in the catalog.

    The catalog grows with the number of series, so Spark picks the join strategy based on size.
    """
    zones = catalog.select("series_id", "zone_code")
    return rows.join(zones, "series_id", "left").fillna({"zone_code": NO_ZONE})
