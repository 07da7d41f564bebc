"""Tests for the command-line interface."""

import pytest

from tests.samples import make_csv_text, make_staging_row, write_exports
from tests.support import settings, to_sorted_tuples
from tillstar import cli


def test_every_command_has_help():
    assert {
        "csv-to-marts",
        "load-staging",
        "flatten-star",
        "top-products",
        "stream-report-time",
    } <= set(cli.discover_commands())
    parser = cli.build_parser()
    for args in [[], *[[name] for name in cli.discover_commands()]]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*args, "--help"])
        assert exc_info.value.code == 0


def test_passes_options_to_job_and_prints_or_writes_result(spark, tmp_path, capsys):
    def run_cli(command_line: str) -> None:
        cli.run(spark, cli.build_parser().parse_args(command_line.split()))

    folder = write_exports(
        tmp_path / "in",
        {
            "till (2).csv": make_csv_text(
                [make_staging_row(2, 5000), make_staging_row(2, 5001)]
            )
        },
    )
    run_cli(f"load-staging --folder {folder} --target {tmp_path}/shop")
    assert "5001" in capsys.readouterr().out
    run_cli(
        f"build-fact-sales --source {tmp_path}/shop --id-span 10000 --wide-keys --output {tmp_path}/sales"
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/sales").select("sale_id")
    ) == [(25_000,), (25_001,)]


def test_cluster_config_overrides_defaults(spark):
    session = spark.newSession()
    with settings(session, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        cli.apply_defaults(session)
        assert session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
        assert "RocksDB" in session.conf.get(
            "spark.sql.streaming.stateStore.providerClass"
        )
