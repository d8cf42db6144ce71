"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crestcast.errors import SchemaError
from crestcast.session import configure_task_sizes

SCHEMAS = {
    "peak_reports": (
        "report_id bigint, series_id bigint, sender_id bigint, obs_date date, peak_hour int, "
        "received_at timestamp_ntz"
    ),
    "peak_files": (
        "file_id bigint, series_id bigint, file_name string, start_date date, "
        "delivered_at timestamp_ntz, content string"
    ),
    "series_catalog": "series_id bigint, zone_code string, series_name string",
    "holiday_dates": "holiday_date date",
    "model_leaves": (
        "leaf_id bigint, boost_round int, class_hour int, leaf_score int, path_tests "
        "array<struct<feature string, threshold double, is_above boolean, if_null boolean>>"
    ),
    "forecast_requests": (
        "request_id bigint, series_id bigint, month_name string, requested_at timestamp_ntz"
    ),
    "saved_forecasts": (
        "forecast_id bigint, series_id bigint, model_name string, issued_at timestamp_ntz, "
        "forecast_date date, predicted_hour int"
    ),
    "hour_scores": (
        "score_id bigint, series_id bigint, model_name string, forecast_date date, "
        "hour_probs array<double>"
    ),
    "forecast_files": "export_id bigint, series_id bigint, file_name string, content string",
    "events": "user_id bigint, ts timestamp_ntz, value double",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, either a single Parquet file or a folder of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from its default path, keeping task size bounded as the table grows."""
    return configure_task_sizes(
        read_with_schema_check(spark, get_table_path(data_dir, table_name), table_name)
    )


def read_with_schema_check(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read the declared columns of ``table_name``, failing if one is missing or has the wrong type.

    Applying the schema without this check would silently read a renamed column as nulls.
    Timezone-aware timestamps are accepted and read as UTC.
    """
    expected_schema = StructType.fromDDL(SCHEMAS[table_name])
    actual_types = dict(spark.read.parquet(path).dtypes)
    actual_types |= {
        column: "timestamp_ntz"
        for column, dtype in actual_types.items()
        if dtype == "timestamp"
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")
    return spark.read.schema(expected_schema).parquet(path)
