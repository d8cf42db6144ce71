from datetime import date

import pytest

from crestcast.cli import JOBS, build_parser, main


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_help(name, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([name, "--help"])
    assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    arguments = (
        "walk_forward_retraining in --cutoffs 2024-01-01 2024-07-01 --learning-rate 0.2"
    )
    parsed = build_parser().parse_args(arguments.split())
    assert parsed.cutoffs == [date(2024, 1, 1), date(2024, 7, 1)]
    assert (parsed.learning_rate, parsed.max_rounds, parsed.out_dir) == (
        0.2,
        3000,
        None,
    )


def test_invalid_input_is_reported_without_traceback(spark, odd_dir, capsys):
    assert main(["forecast_month", odd_dir, "--month", "Smarch"]) == 2
    assert "month must be" in capsys.readouterr().err
