"""Column expressions for exact hour statistics and ratios."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count_if, lit, mode, rint, try_divide

from crestcast.defaults import HOURS_PER_DAY


def is_hour(value: Column) -> Column:
    """Return whether the value is between 0 and 23 inclusive, or null for null input."""
    return value.between(0, HOURS_PER_DAY - 1)


def round_half_even(value: Column | str) -> Column:
    """Round to the nearest hour, with ties to even to avoid bias (10.5 -> 10, 11.5 -> 12)."""
    return rint(value).cast("int")


def commonest(value: Column | str) -> Column:
    """Aggregate non-null values to their mode, choosing the smallest value on a tie."""
    return mode(value, deterministic=True)


def hour_counts(hour: Column) -> Column:
    """Aggregate hours into an array of 24 counts, one per hour of the day."""
    return array(*[count_if(hour == value) for value in range(HOURS_PER_DAY)])


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def share_within(count: Column | str, *group_cols: str) -> Column:
    """Return each row's count as a fraction of its group total, or null if the total is 0."""
    return try_divide(count, F.sum(count).over(Window.partitionBy(*group_cols)))
