"""Jobs that detect days with an anomalous peak hour using DBSCAN."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crestcast.defaults import HISTORY_START
from crestcast.operators import clustering
from crestcast.operators.clustering import MIN_NEIGHBOURS, RADIUS
from crestcast.plans.inputs import read_filled_series
from crestcast.sources.tables import read_table


def cluster_peak_days(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    radius: float = RADIUS,
    min_neighbours: int = MIN_NEIGHBOURS,
) -> DataFrame:
    """Cluster each series' days with DBSCAN and flag noise points as anomalies."""
    return clustering.dbscan(
        read_filled_series(spark, data_dir, start), radius, min_neighbours
    )


def anomaly_report(
    spark: SparkSession, data_dir: str, start: date = HISTORY_START, n_examples: int = 5
) -> DataFrame:
    """Count each series' anomalous days and list the first ``n_examples``."""
    return clustering.first_anomalies(
        read_filled_series(spark, data_dir, start), n_examples
    )


def zone_anomaly_days(
    spark: SparkSession, data_dir: str, start: date = HISTORY_START
) -> DataFrame:
    """Find the dates on which many series in a zone had an anomalous peak hour."""
    catalog = read_table(spark, data_dir, "series_catalog")
    return clustering.anomalies_by_zone(
        cluster_peak_days(spark, data_dir, start), catalog
    )


def anomaly_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    radii: tuple[float, ...] = (1.0, 1.5, 2.0),
    thresholds: tuple[int, ...] = (5, 15, 30),
) -> DataFrame:
    """Count anomalies for each combination of radius and neighbour threshold."""
    return clustering.sweep(
        read_filled_series(spark, data_dir, start), radii, thresholds
    )
