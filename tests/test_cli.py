from datetime import date

import pytest

from tests.compare import rows
from tillbook.cli import build_parser, main


def test_close_month_requires_close_time_or_time_zone(corner_shop, capsys):
    with pytest.raises(SystemExit):
        main(["close_month", corner_shop])
    assert "--close-time or --time-zone" in capsys.readouterr().err


def test_arguments_are_parsed_using_job_parameter_types():
    parse = build_parser().parse_args
    assert parse(["import_exports", "ventas", "a.csv", "b.csv"]).exports == [
        "a.csv",
        "b.csv",
    ]
    assert parse(["demand_forecast", "shop", "--start=2024-08-05"]).start == date(
        2024, 8, 5
    )
    assert "stream_stock_status" in build_parser().format_help()
