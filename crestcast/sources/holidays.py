"""Default holiday calendar for users who do not supply their own table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, make_date

# Russia's fixed public holidays, as month -> days of the month. Days off moved by decree are not
# included; a calendar with those has to be supplied as a table.
RUSSIAN_HOLIDAYS = {
    1: (1, 2, 3, 4, 5, 6, 7, 8),
    2: (23,),
    3: (8,),
    5: (1, 9),
    6: (12,),
    11: (4,),
}


def build_fixed_holidays(
    spark: SparkSession,
    years: range = range(2013, 2100),
    days_by_month: Mapping[int, Sequence[int]] = RUSSIAN_HOLIDAYS,
) -> DataFrame:
    """Build a ``holiday_dates`` table that repeats the same holidays in each given year."""
    year = col("id").cast("int")
    dates = [
        make_date(year, lit(month), lit(day))
        for month, days in days_by_month.items()
        for day in days
    ]
    years_df = spark.range(years.start, years.stop, numPartitions=1)
    return years_df.select(explode(array(*dates)).alias("holiday_date"))
