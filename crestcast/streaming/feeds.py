"""Live tables for the input feeds: deduplication, file ingestion, health and inactivity gaps."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lead, when

from crestcast.defaults import SERIES_DAY
from crestcast.operators.observations import (
    LATE_AFTER_DAYS,
    LINE_ORDER,
    get_delay_days,
    is_valid_report,
    get_report_status,
)
from crestcast.session import run_concurrently, repartition_if_small
from crestcast.sources.folders import cached
from crestcast.sources.keyed_table import SERIES_BUCKETS, by_month, by_series
from crestcast.sources.tables import SCHEMAS
from crestcast.sources.text_files import OK, parse_observation_lines
from crestcast.streaming.live_table import BatchLog, LiveTable


class DeduplicatedReports(LiveTable):
    """Stores each report once, in ``clean`` or ``quarantine``, however late it is redelivered.

    The two tables double as the deduplication state. Duplicates of a report share the same
    ``received_on`` date, so a batch is only checked against stored rows in its own date range, and
    Parquet statistics skip the rest. A state store would instead retain every id forever, and
    shuffle all duplicates of an id to a single task.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{SCHEMAS['peak_reports']}, status string, received_on date"
        self.clean = BatchLog(spark, f"{folder}/clean", schema)
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        received_on = col("received_at").cast("date")
        return stream.withColumns(
            {"status": get_report_status(), "received_on": received_on}
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        min_date, max_date = batch.agg(
            F.min("received_on"), F.max("received_on")
        ).first()
        if min_date is None:
            return
        stored = self.clean.read(before=batch_id).union(
            self.quarantine.read(before=batch_id)
        )
        seen = stored.where(col("received_on").between(min_date, max_date))
        new_reports = batch.dropDuplicates(["report_id"]).join(
            seen.hint("merge"), "report_id", "left_anti"
        )
        with cached(new_reports):
            self.clean.append(new_reports.where(col("status") == OK), batch_id)
            self.quarantine.append(new_reports.where(col("status") != OK), batch_id)

    def read(self) -> DataFrame:
        return self.clean.read().union(self.quarantine.read()).drop("received_on")


class FileObservations(LiveTable):
    """Keeps the latest delivered file line per series and day, and quarantines invalid lines."""

    reads_batch_once = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        line_schema = "file_id bigint, line_no int"
        day_schema = f"series_id bigint, obs_date date, peak_hour int, {line_schema}, delivered_at timestamp_ntz"
        self.days = self._table(
            "days", day_schema, SERIES_DAY, by_month("obs_date"), LINE_ORDER
        )
        self.quarantine = BatchLog(
            spark,
            f"{folder}/quarantine",
            f"{line_schema}, raw_line string, status string",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_ok = col("status") == OK
        raw_if_invalid = when(~is_ok, col("raw_line")).alias("raw_line")
        lines = parse_observation_lines(repartition_if_small(batch, "file_id"))
        lines = lines.select(
            *SERIES_DAY, "peak_hour", *LINE_ORDER, raw_if_invalid, "status"
        )
        with cached(lines):
            rejected = lines.where(~is_ok).select(
                "file_id", "line_no", "raw_line", "status"
            )
            write_quarantine = partial(self.quarantine.append, rejected, batch_id)
            run_concurrently(
                self.spark,
                [write_quarantine, partial(self.days.upsert, lines.where(is_ok))],
            )

    def read(self) -> DataFrame:
        return self.days.read().drop("delivered_at")


class FeedHealth(LiveTable):
    """Counts total, invalid and late rows per sender in 7-day windows starting every midnight."""

    reads_batch_once = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "sender_id bigint, window_start date, n_rows bigint, n_invalid bigint, n_late bigint"
        key = ("sender_id", "window_start")
        self.windows = self._table("windows", schema, key, by_month("window_start"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_valid = is_valid_report()
        return (
            stream.groupBy("sender_id", F.window("received_at", "7 days", "1 day"))
            .agg(
                count("*").alias("n_rows"),
                count_if(~is_valid).alias("n_invalid"),
                count_if(is_valid & (get_delay_days() > LATE_AFTER_DAYS)).alias(
                    "n_late"
                ),
            )
            .withColumn("window_start", col("window.start").cast("date"))
            .drop("window")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.windows.upsert(batch)

    def read(self) -> DataFrame:
        return self.windows.read()


class InactivityGaps(LiveTable):
    """Tracks periods in which a series sent no reports for longer than ``gap_threshold``.

    The table stores activity sessions per series, each with the end of the gap that follows it. A
    late row extends a session, starts one or merges two, so the table does not grow with the row
    count. A batch rewrites only the buckets of its own series. Whether an ongoing gap follows a
    series' last session depends on all other series, and is determined at read time.
    """

    reads_batch_once = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_threshold: timedelta = timedelta(days=7),
        n_buckets: int = SERIES_BUCKETS,
    ):
        super().__init__(spark, folder)
        self.patience = gap_threshold
        time_fields = (
            "first_at timestamp_ntz, last_at timestamp_ntz, silent_until timestamp_ntz"
        )
        key = ("series_id", "first_at")
        partitioning = by_series(n_buckets)
        self.spells = self._table(
            "silences", f"series_id bigint, {time_fields}", key, partitioning
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # A tumbling window as long as the threshold cannot contain a gap, so each is one session.
        window = F.window(
            "received_at", f"{int(self.patience.total_seconds())} seconds"
        )
        new_sessions = batch.groupBy("series_id", window).agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
        next_start = lead("first_at").over(
            Window.partitionBy("series_id").orderBy("first_at")
        )
        with cached(new_sessions.drop("window")) as new_sessions:
            stored = self.spells.read(self.spells.partitions_of(new_sessions)).drop(
                "silent_until"
            )
            sessions = self._join_spells(stored.union(new_sessions))
            self.spells.write(sessions.withColumn("silent_until", next_start))

    def read(self) -> DataFrame:
        gaps = self.spells.read().selectExpr(
            "series_id", "last_at AS silent_from", "silent_until"
        )
        max_received_at = gaps.select(F.max("silent_from")).scalar()
        return gaps.where(
            coalesce("silent_until", max_received_at) - col("silent_from")
            > self.patience
        )

    def _join_spells(self, sessions: DataFrame) -> DataFrame:
        window = Window.partitionBy("series_id").orderBy("first_at")
        prev_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions.withColumn(
                "follows_silence", col("first_at") - prev_end > self.patience
            )
            .withColumn("spell_no", count_if("follows_silence").over(window))
            .groupBy("series_id", "spell_no")
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        )
