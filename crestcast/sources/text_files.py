"""Line-by-line parsing of observation files and exported forecasts.

Both arrive as one row per file with the full text in ``content``. A malformed line never fails
its file: it gets an error status, and :func:`route_lines` quarantines it.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    inline,
    isnull,
    lit,
    make_date,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    try_to_date,
    when,
    xxhash64,
)

from crestcast.functions.calendar import forecast_label
from crestcast.functions.parsing import (
    parse_day_first,
    parse_exported_hour,
    parse_hour,
    parse_iso_date,
)
from crestcast.sources.folders import cached, write_table

OK = "ok"

# Field name -> parser for the two fields of each line format, in file order.
OBSERVATION_FIELDS = {"obs_date": parse_day_first, "peak_hour": parse_hour}
FORECAST_FIELDS = {
    "forecast_date": parse_iso_date,
    "predicted_hour": parse_exported_hour,
}

FORECAST_HEADER = "date,predicted_hour"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_ASCII_SPACE = " \t\r\f\v"


def read_observation_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read each ``data_*.csv`` under ``folder`` as a row of the ``peak_files`` table.

    ``series_id`` is the name of the parent folder if that is numeric, and 0 otherwise.
    ``start_date`` is 1 January of the first year in the file name.
    """
    files = spark.read.load(
        folder,
        format="binaryFile",
        pathGlobFilter="data_*.csv",
        recursiveFileLookup=True,
    )
    file_name = substring_index("path", "/", -1)
    series_id = regexp_extract("path", r"/([0-9]+)/[^/]*$", 1).try_cast("bigint")
    year = regexp_extract(file_name, "[1-9][0-9]{3}", 0).try_cast("int")
    return files.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        coalesce(series_id, lit(0)).alias("series_id"),
        file_name.alias("file_name"),
        make_date(year, lit(1), lit(1)).alias("start_date"),
        col("modificationTime").cast("timestamp_ntz").alias("delivered_at"),
        make_valid_utf8(col("content").cast("string")).alias("content"),
    )


def parse_observation_lines(
    files: DataFrame, date_format: str | None = None
) -> DataFrame:
    """Parse headerless ``dd.MM.yyyy hour`` text into one row per non-blank line.

    Adds ``line_no``, ``raw_line``, ``obs_date``, ``peak_hour`` and ``status``, which is the first
    of ``extra_fields``, ``bad_date``, ``bad_hour`` and ``ok`` that applies. ``date_format``
    overrides the default format with a Spark datetime pattern without spaces, such as ``d/M/yyyy``.
    """
    parsers = dict(OBSERVATION_FIELDS)
    if date_format:
        parsers["obs_date"] = partial(try_to_date, format=date_format)
    content = col("content")
    without_bom = when(content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2)))
    lines = _split_numbered_lines(files, without_bom.otherwise(content))
    stripped = btrim("raw_line", lit(_ASCII_SPACE))
    fields = split(stripped, f"[{_ASCII_SPACE}]+")
    lines = lines.where(stripped != "").withColumn("fields", fields)
    return _parse_fields(lines, parsers, size("fields") <= 2, "extra_fields")


def parse_forecast_lines(files: DataFrame) -> DataFrame:
    """One row per line of ``date,predicted_hour`` text, apart from empty lines and headers.

    Adds ``line_no``, ``raw_line``, ``forecast_date``, ``predicted_hour`` and ``status``, which is
    the first of ``bad_fields``, ``bad_date``, ``bad_hour`` and ``ok`` that applies.
    """
    line = regexp_replace("raw_line", r"\r\z", "")
    lines = _split_numbered_lines(files, col("content"))
    lines = lines.where(~line.isin("", FORECAST_HEADER)).withColumn(
        "fields", split(line, ",")
    )
    return _parse_fields(lines, FORECAST_FIELDS, size("fields") == 2, "bad_fields")


def format_forecast_files(forecasts: DataFrame) -> DataFrame:
    """Format daily forecasts as ``forecast_files`` rows, with one CSV file per series and month."""
    file_name = concat(forecast_label("forecast_date"), lit(".csv")).alias("file_name")
    lines = array_prepend(sort_array(collect_list("line")), f"{FORECAST_HEADER}\n")
    return (
        forecasts.withColumn(
            "line", concat(concat_ws(",", *FORECAST_FIELDS), lit("\n"))
        )
        .groupBy("series_id", file_name)
        .agg(array_join(lines, "").alias("content"))
        .select(xxhash64("series_id", "file_name").alias("export_id"), "*")
    )


def route_lines(
    lines: DataFrame, columns: Sequence[str], table: str, quarantine: str
) -> DataFrame:
    """Write valid lines to ``table`` and invalid ones, with their raw text, to ``quarantine``.

    The text is parsed only once. Returns the rows of both outputs, with ``columns`` and ``status``.
    """
    is_ok = col("status") == OK
    raw_if_invalid = when(~is_ok, col("raw_line")).alias("raw_line")
    with cached(lines.select(*columns, "status", raw_if_invalid)) as parsed:
        accepted = write_table(parsed.where(is_ok).select(*columns), table)
        rejected = write_table(parsed.where(~is_ok), quarantine)
    return accepted.withColumn("status", lit(OK)).unionByName(rejected.drop("raw_line"))


def _split_numbered_lines(files: DataFrame, text: Column) -> DataFrame:
    lines = files.select(
        "*", posexplode(split(text, "\n")).alias("line_no", "raw_line")
    )
    return lines.withColumn("line_no", col("line_no") + 1).drop("content")


def _parse_fields(
    lines: DataFrame,
    parsers: Mapping[str, Callable[[Column], Column]],
    has_valid_field_count: Column,
    bad_field_count_status: str,
) -> DataFrame:
    values = [
        when(has_valid_field_count, parse(get("fields", position))).alias(name)
        for position, (name, parse) in enumerate(parsers.items())
    ]
    # Without inline(), every filter that references these columns would split and parse them again.
    parsed = lines.drop(*parsers).select("*", inline(array(struct(*values))))
    date_column, hour_column = parsers
    status = (
        when(~has_valid_field_count, bad_field_count_status)
        .when(isnull(date_column), "bad_date")
        .when(isnull(hour_column), "bad_hour")
        .otherwise(OK)
    )
    return parsed.withColumn("status", status).drop("fields")
