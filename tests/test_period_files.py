"""Test that period files are parsed once and their features are computed without a self-join."""

from crestcast.operators.stacked_features import with_lagged_trend
from crestcast.sources.text_files import parse_observation_lines
from tests.support import assert_same_rows


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_filtered_lines_are_split_into_fields_once(spark, capsys):
    files_df = spark.createDataFrame(
        [("1.1.2020 5\n2.1.2022 7\nno date",)], "content string"
    )
    lines_df = parse_observation_lines(files_df).where("obs_date >= '2021-01-01'")
    filters = [
        line
        for line in get_query_plan(lines_df, capsys).splitlines()
        if "Filter" in line
    ]
    assert filters and not any("split(" in line for line in filters)
    assert [row.peak_hour for row in lines_df.collect()] == [7]


def test_lags_trend_by_one_row_without_join(spark, capsys):
    keys = [(1, 1), (1, 2), (1, 3), (1, 5), (2, 6), (None, 1), (None, 2)]
    rows = [(*key, trend) for trend, key in enumerate(keys)]
    features_df = spark.createDataFrame(
        rows, "series_id bigint, row_no int, hour_trend_365d int"
    )
    lagged_df = with_lagged_trend(features_df)
    assert "Join" not in get_query_plan(lagged_df, capsys)
    assert_same_rows(
        lagged_df, [(*key, trend) for key, trend in zip(keys, (0, 0, 1, 3, 4, 5, 6))]
    )
