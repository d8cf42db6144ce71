"""Order-dependent operators on the report feed: per-day version history and as-of lookups.

These scans need every report in order, so hot keys cannot be pre-aggregated. To handle skew, keys
with too many rows for one task are detected by row count, range-partitioned into slices that are
scanned in parallel, and merged using one or two summary rows per slice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from crestcast.defaults import SERIES, SERIES_DAY
from crestcast.operators.observations import REPORT_ORDER, is_valid_report
from crestcast.sources.folders import materialize

MAX_ROWS_PER_KEY = 1_000_000

_VERSION_COLUMNS = (
    *SERIES_DAY,
    "version_no",
    "peak_hour",
    "valid_from",
    "valid_to",
    "n_reports",
)


def build_hour_versions(
    reports: DataFrame, max_rows_per_key: int = MAX_ROWS_PER_KEY
) -> DataFrame:
    """Build each day's SCD Type 2 history: one row per run of valid reports with the same hour."""
    day_keys = list(SERIES_DAY)
    valid_reports = reports.where(is_valid_report()).select(
        *day_keys, *REPORT_ORDER, "peak_hour"
    )
    hot_keys = _find_hot_keys(valid_reports, day_keys, max_rows_per_key)
    versions = _collapse_runs(
        valid_reports.join(hot_keys, day_keys, "left_anti")
        .repartition(*day_keys)
        .distinct(),
        day_keys,
    )
    if hot_keys.isEmpty():
        return versions
    slices = _assign_range_slices(
        valid_reports.join(hot_keys, day_keys, "left_semi").distinct(),
        [*day_keys, *REPORT_ORDER],
    )
    return versions.unionByName(
        _merge_boundary_runs(_collapse_runs(slices, [*day_keys, "slice"]))
    )


def get_history_as_of(
    issues: DataFrame, reports: DataFrame, max_rows_per_key: int = MAX_ROWS_PER_KEY
) -> DataFrame:
    """Return the known-day count and latest known day per model, series and ``issued_at``.

    This as-of join is implemented as a running aggregate over the union of forecast issues and
    reports, which avoids joining each issue to every earlier report.
    """
    valid_reports = reports.where(is_valid_report())
    events = _build_event_timeline(issues, valid_reports)
    order_cols = ["event_at", "model_name"]
    hot_keys = _find_hot_keys(
        valid_reports.select(*SERIES).union(issues.select(*SERIES)),
        SERIES,
        max_rows_per_key,
    )
    sliced_events = events.join(hot_keys, "series_id", "left_anti").withColumn(
        "slice", lit(0)
    )
    if not hot_keys.isEmpty():
        # Range partitioning cannot split events with the same timestamp, so pre-aggregate them.
        hot_events = (
            events.join(hot_keys, "series_id", "left_semi")
            .groupBy("series_id", *order_cols)
            .agg(F.sum("n_days").alias("n_days"), F.max("report").alias("report"))
        )
        hot_slices = _assign_range_slices(hot_events, ["series_id", *order_cols])
        sliced_events = sliced_events.unionByName(hot_slices).unionByName(
            _compute_slice_offsets(hot_slices), allowMissingColumns=True
        )
    # Nulls sort first, so offset rows start their slice and reports precede issues on a tie.
    running_window = (
        Window.partitionBy("series_id", "slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = sliced_events.withColumns(
        {
            "n_days": F.sum("n_days").over(running_window),
            "report": F.max("report").over(running_window),
        }
    )
    return running_totals.where(isnotnull("model_name")).select(
        "model_name",
        "series_id",
        col("event_at").alias("issued_at"),
        coalesce("n_days", lit(0)).alias("n_known_days"),
        col("report.obs_date").alias("last_known_date"),
        col("report.peak_hour").alias("last_known_hour"),
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return keys with more than ``max_rows`` rows, materialized so joins get accurate sizes."""
    hot_keys = df.groupBy(*keys).count().where(col("count") > max_rows).select(*keys)
    return materialize(hot_keys, "hot_keys")


def _assign_range_slices(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add a ``slice`` partition ID that is non-decreasing in ``order_cols``.

    Range bounds are sampled and differ between evaluations, so the result is materialized.
    """
    n_slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = df.repartitionByRange(n_slices, *order_cols)
    return materialize(partitioned.withColumn("slice", spark_partition_id()), "slices")


def _collapse_runs(reports: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Collapse consecutive reports with the same hour into versions, independently per group."""
    report_window = Window.partitionBy(*partition_cols).orderBy(*REPORT_ORDER)
    full_window = report_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = reports.withColumns(
        {
            "position": row_number().over(report_window),
            "end": count("*").over(full_window) + 1,
            "is_change": ~col("peak_hour").eqNullSafe(
                lag("peak_hour").over(report_window)
            ),
        }
    )
    next_change_position = coalesce(lead("position").over(report_window), "end")
    return numbered.where("is_change").select(
        *partition_cols,
        row_number().over(report_window).alias("version_no"),
        "peak_hour",
        col("received_at").alias("valid_from"),
        lead("received_at").over(report_window).alias("valid_to"),
        (next_change_position - col("position")).alias("n_reports"),
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Merge per-slice runs into per-day versions.

    Only a slice's first and last run can cross a slice boundary, so only those are shuffled to a
    single task. Interior runs are already complete and only need their version numbers offset.
    """
    runs = runs.withColumnRenamed("version_no", "run_no")
    run_no = col("run_no")
    is_boundary = (run_no == 1) | isnull("valid_to")
    day_window = Window.partitionBy(*SERIES_DAY).orderBy("slice", "run_no")
    is_change = ~col("peak_hour").eqNullSafe(lag("peak_hour").over(day_window))
    boundary_runs = (
        runs.where(is_boundary)
        .withColumn(
            "n_new", when(run_no == 1, is_change.cast("int")).otherwise(run_no - 1)
        )
        .withColumn("version_no", F.sum("n_new").over(day_window).cast("int"))
        .withColumn(
            "valid_to", coalesce("valid_to", lead("valid_from").over(day_window))
        )
    )
    merged_runs = boundary_runs.groupBy(*SERIES_DAY, "version_no", "peak_hour").agg(
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "slice").alias("valid_to"),
        F.sum("n_reports").alias("n_reports"),
    )
    first_versions = boundary_runs.where(run_no == 1).select(
        *SERIES_DAY, "slice", "version_no"
    )
    interior_runs = (
        runs.where(~is_boundary)
        .join(first_versions, [*SERIES_DAY, "slice"])
        .withColumn("version_no", col("version_no") + run_no - 1)
    )
    return merged_runs.unionByName(interior_runs.select(*_VERSION_COLUMNS))


def _build_event_timeline(issues: DataFrame, valid_reports: DataFrame) -> DataFrame:
    """Union three event types: report arrivals, each day's first report and forecast issues."""
    report_events = valid_reports.select(
        "series_id",
        col("received_at").alias("event_at"),
        struct("obs_date", *REPORT_ORDER, "peak_hour").alias("report"),
    )
    new_day_events = (
        valid_reports.groupBy(*SERIES_DAY)
        .agg(F.min("received_at").alias("event_at"))
        .select("series_id", "event_at", lit(1).cast("bigint").alias("n_days"))
    )
    issue_events = issues.select(
        "series_id", col("issued_at").alias("event_at"), "model_name"
    )
    return report_events.unionByName(
        new_day_events, allowMissingColumns=True
    ).unionByName(issue_events.distinct(), allowMissingColumns=True)


def _compute_slice_offsets(slices: DataFrame) -> DataFrame:
    """Return one offset row per slice, with no timestamp and the totals of all preceding slices."""
    preceding_window = (
        Window.partitionBy("series_id")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return slices.groupBy("series_id", "slice").agg(
        F.sum(F.sum("n_days")).over(preceding_window).alias("n_days"),
        F.max(F.max("report")).over(preceding_window).alias("report"),
    )
