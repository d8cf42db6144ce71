"""Helpers to build input tables and to compare results."""

import math
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from crestcast.sources.tables import SCHEMAS, get_table_path
from crestcast.statements import render_statement

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
_PATH_CONDITIONS_TYPE = pa.list_(
    pa.struct(
        {
            "feature": "string",
            "threshold": "double",
            "is_above": "bool",
            "if_null": "bool",
        }
    )
)


def make_arrow_table(table_name, rows):
    """Build a PyArrow table from tuples using the declared schema of ``table_name``."""
    flat_ddl, nested_marker, _ = SCHEMAS[table_name].partition(", path_tests ")
    fields = [
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, flat_ddl.split(", "))
    ]
    schema = pa.schema(
        fields + [("path_tests", _PATH_CONDITIONS_TYPE)] * bool(nested_marker)
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir, **tables):
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), get_table_path(data_dir, name)
        )
    return str(data_dir)


def make_input_df(spark, table_name, rows):
    """Build a DataFrame from tuples using the declared schema of ``table_name``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_observations_df(spark, hours, start_date=date(2022, 1, 1), series_id=1):
    """Build observations from consecutive daily peak hours, skipping days whose hour is None."""
    rows = [
        (series_id, start_date + timedelta(n), h)
        for n, h in enumerate(hours)
        if h is not None
    ]
    return spark.createDataFrame(rows, "series_id bigint, obs_date date, peak_hour int")


def make_reports(hours_by_series):
    """Build one report per day in ``{series_id: {date: hour}}``, received the next morning."""
    observations = [
        (series_id, day, hour)
        for series_id, hours in hours_by_series.items()
        for day, hour in hours.items()
    ]
    return [
        (
            report_id,
            series_id,
            1,
            day,
            hour,
            datetime.combine(day + timedelta(1), time(6)),
        )
        for report_id, (series_id, day, hour) in enumerate(observations)
    ]


def run_sql(data_dir, query):
    """Run DuckDB SQL over the input tables and return the result as a PyArrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(query))


def run_statement(data_dir, statement_name):
    """Run a named SQL statement and return its rows as tuples."""
    return to_tuples(run_sql(data_dir, render_statement(statement_name)))


def to_tuples(table):
    """Convert a DataFrame, PyArrow table or list of rows to a list of tuples."""
    if hasattr(table, "toArrow"):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*table.to_pydict().values()))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates, with a float tolerance of 1e-9."""

    def sort_key(row):
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            repr(round(v, 6) + 0.0 if isinstance(v, float) else v) for v in floats_last
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sorted(to_tuples(actual), key=sort_key)
    expected = sorted(to_tuples(expected), key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_statement(result_df, data_dir, statement_name):
    """Assert that column names, types and rows match the output of the named SQL statement."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, render_statement(statement_name))
    assert actual.schema.names == expected.schema.names, actual.schema.names
    assert actual.schema.types == expected.schema.types, actual.schema.types
    assert_same_rows(actual, expected)
