"""Data quality metrics for files, senders, series and features."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    sqrt,
    try_divide,
    when,
)

from crestcast.defaults import CUTOFF, HISTORY_START, SERIES_DAY
from crestcast.functions.calendar import is_weekend, month_index, month_start
from crestcast.functions.statistics import is_hour
from crestcast.operators.features import FEATURES
from crestcast.operators.filling import impute_seasonal, mark_gaps
from crestcast.operators.lookups import flag_holidays, skew_safe_join
from crestcast.operators.observations import (
    FILE_ORDER,
    LATE_AFTER_DAYS,
    REPORT_ORDER,
    get_latest_observations,
    get_delay_days,
    is_valid_report,
    get_latest_records,
)


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest delivery per series and file name, which supersedes earlier deliveries.

    Deduplication runs on metadata only, so a frequently redelivered file adds just its ids to the
    aggregation and not its contents.
    """
    key_cols = ("series_id", "file_name")
    latest_deliveries = get_latest_records(
        files.select(*key_cols, *FILE_ORDER), key_cols, FILE_ORDER
    )
    return files.join(latest_deliveries, "file_id", "left_semi")


def audit_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count valid lines, invalid lines and date sequence errors per file, including empty files."""
    is_ok = col("status") == "ok"
    valid_date = when(is_ok, col("obs_date"))
    file_window = Window.partitionBy("file_id").orderBy(is_ok, "line_no")
    month_span = month_index(F.max(valid_date)) - month_index(F.min(valid_date)) + 1
    file_stats = (
        lines.withColumn("is_backstep", valid_date < lag(valid_date).over(file_window))
        .groupBy("file_id")
        .agg(
            count(valid_date).alias("n_ok"),
            count_if(~is_ok).alias("n_bad"),
            F.min(valid_date).alias("first_date"),
            F.max(valid_date).alias("last_date"),
            (count(valid_date) - size(collect_set(valid_date))).alias("n_repeats"),
            count_if("is_backstep").alias("n_backsteps"),
            (month_span - size(collect_set(month_index(valid_date))))
            .cast("bigint")
            .alias("n_missing_months"),
        )
    )
    latest_files = get_latest_files(files).select(
        "file_id", lit(False).alias("is_superseded")
    )
    return (
        files.select("file_id", "series_id")
        .join(file_stats, "file_id", "left")
        .join(latest_files, "file_id", "left")
        .fillna(0)
        .fillna({"is_superseded": True})
    )


def compute_series_coverage(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the first and last observation of every series in the catalog or the report feed."""
    # Invalid reports get a null date, so a series with no valid reports still appears in the output.
    masked_reports = reports.withColumn(
        "obs_date", when(is_valid_report(), col("obs_date"))
    )
    coverage = (
        get_latest_records(masked_reports.drop("sender_id"), SERIES_DAY, REPORT_ORDER)
        .groupBy("series_id")
        .agg(
            count("obs_date").alias("n_observations"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            max_by("peak_hour", "obs_date").alias("last_hour"),
        )
    )
    catalog_series = catalog.select(
        "series_id", lit(True).alias("is_listed"), "zone_code", "series_name"
    )
    return catalog_series.join(coverage, "series_id", "full").fillna(
        {"is_listed": False, "n_observations": 0}
    )


def find_workday_gaps(observed_dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Find maximal runs of missing workdays between each series' first and last date.

    Uses gaps-and-islands grouping: missing days with the same running count of observed workdays
    belong to the same gap.
    """
    series_window = Window.partitionBy("series_id").orderBy("obs_date")
    is_workday = ~is_weekend("obs_date") & (col("is_holiday") == 0)
    gaps = flag_holidays(observed_dates, holidays).select(
        *SERIES_DAY,
        count_if(is_workday).over(series_window).alias("stretch"),
        (datediff(lead("obs_date").over(series_window), "obs_date") - 1).alias(
            "n_missing"
        ),
    )
    missing_days = (
        gaps.where(col("n_missing") > 0)
        .withColumn("offset", explode(sequence(lit(1), "n_missing")))
        .withColumn("obs_date", date_add("obs_date", "offset"))
    )
    return (
        flag_holidays(missing_days, holidays)
        .where(is_workday)
        .groupBy("series_id", "stretch")
        .agg(
            F.min("obs_date").alias("first_day"),
            F.max("obs_date").alias("last_day"),
            count("*").alias("n_workdays"),
        )
        .drop("stretch")
    )


def count_days_by_fill_rule(
    observations: DataFrame, start: date = HISTORY_START
) -> DataFrame:
    """Count observed, seasonally imputed and series-median fallback days per series and month."""
    is_imputed = col("is_imputed") == 1
    return (
        mark_gaps(observations, start)
        .withColumn("peak_hour", impute_seasonal("peak_hour"))
        .groupBy("series_id", month_start("obs_date").alias("month_start"))
        .agg(
            count("*").alias("n_days"),
            count_if(~is_imputed).alias("n_observed"),
            count_if(is_imputed & isnotnull("peak_hour")).alias("n_seasonal"),
            count_if(isnull("peak_hour")).alias("n_fallback"),
            avg("is_imputed").alias("imputed_share"),
        )
    )


def compute_sender_quality(reports: DataFrame) -> DataFrame:
    """Count each sender's rows and its distinct invalid, late, future-dated and overridden reports."""
    latest_observations = get_latest_observations(reports).withColumnRenamed(
        "peak_hour", "current_hour"
    )
    hour = col("peak_hour")
    is_valid = is_valid_report()
    distinct_reports = reports.groupBy(*reports.columns).agg(
        count("*").alias("n_copies")
    )
    return (
        skew_safe_join(distinct_reports, latest_observations, SERIES_DAY, "left")
        .groupBy("sender_id")
        .agg(
            F.sum("n_copies").alias("n_rows"),
            count("*").alias("n_reports"),
            count_if(isnull("obs_date")).alias("n_no_date"),
            count_if(hour.isNull() | ~is_hour(hour)).alias("n_bad_hour"),
            count_if(is_valid & (get_delay_days() > LATE_AFTER_DAYS)).alias("n_late"),
            count_if(is_valid & (get_delay_days() < 0)).alias("n_future"),
            count_if(is_valid & (hour != col("current_hour"))).alias("n_overruled"),
        )
    )


def compute_feature_statistics(features: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Compute each feature's summary statistics and correlation with the peak hour.

    Rows before the cutoff form the train subset and the rest form the test subset. Features have
    low cardinality, so rows are pre-aggregated to counts per value and hour. Central moments keep
    the results numerically stable for nearly constant flags.
    """
    group_cols = ("subset", "feature")
    counts = (
        features.select(
            (col("obs_date") < cutoff).alias("is_training"),
            "peak_hour",
            posexplode(array(*FEATURES)).alias("column", "value"),
        )
        .groupBy("is_training", "column", "value", "peak_hour")
        .count()
        .withColumn("subset", when(col("is_training"), "train").otherwise("test"))
        .withColumn("feature", get(lit(list(FEATURES)), "column"))
    )
    value, weight = col("value"), col("count")
    label = when(value.isNotNull(), col("peak_hour"))
    n_values = F.sum(when(value.isNotNull(), weight).otherwise(0))

    def subtract_mean(column: Column) -> Column:
        group_window = Window.partitionBy(*group_cols)
        return column - try_divide(
            F.sum(column * weight).over(group_window), n_values.over(group_window)
        )

    def sum_products(left_col: str, right_col: str) -> Column:
        return F.sum(col(left_col) * col(right_col) * weight)

    has_variance = F.min(value) < F.max(value)
    variance = when(has_variance, sum_products("x", "x") / (n_values - 1)).when(
        n_values > 1, 0.0
    )
    correlation = try_divide(
        sum_products("x", "y"), sqrt(sum_products("x", "x") * sum_products("y", "y"))
    )
    return (
        counts.withColumns({"x": subtract_mean(value), "y": subtract_mean(label)})
        .groupBy(*group_cols)
        .agg(
            n_values.alias("n_values"),
            (F.sum(weight) - n_values).alias("n_nulls"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            try_divide(F.sum(value * weight), n_values).alias("mean_value"),
            sqrt(variance).alias("std_value"),
            when(has_variance & (F.min(label) < F.max(label)), correlation).alias(
                "label_corr"
            ),
        )
    )
