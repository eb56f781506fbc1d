"""End-to-end CLI tests, from argument parsing to written output."""

from pathlib import Path

import pytest

from eventlens import catalog
from eventlens.cli import build_parser, main
from eventlens.session import materialize
from tests.support import collect_sorted, write_tables


def test_every_command_has_help(capsys):
    groups = {
        "report": catalog.discover_reports(),
        "stream": catalog.discover_streaming_jobs(),
        "batch": catalog.discover_batch_jobs(),
    }
    parser = build_parser()
    for command, functions in groups.items():
        assert functions
        for name in functions:
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([command, name, "--help"])
            assert name in capsys.readouterr().out


def test_report_accepts_parameters_as_cli_options(spark, tmp_path):
    data = write_tables(
        tmp_path, behavior_events=[(1, 7, 1, 1, "pv", 15), (2, 7, 2, 1, "buy", 15)]
    )

    main(
        f"report windowed_count --data {data} --keys user_id --windows 20/10 --save {tmp_path}/saved".split()
    )

    assert collect_sorted(spark.read.parquet(f"{tmp_path}/saved")) == [
        (0, 20, 7, 2),
        (10, 30, 7, 2),
    ]


def test_streaming_job_reads_text_files_and_writes_to_console(spark, tmp_path, capsys):
    (tmp_path / "in" / "order").mkdir(parents=True)
    (tmp_path / "in" / "order" / "orders.csv").write_text(
        "7001,create,,100\n7002,create,,101\n7001,pay,a,130"
    )
    command = f"stream watch_order_timeouts --input {tmp_path}/in --text-input --output {tmp_path}/out --timeout 60 --echo"

    main(f"mark --checkpoint {tmp_path}/out/_checkpoint --time 161".split())
    main(command.split())
    assert "7001" in capsys.readouterr().out

    main(["read", f"{tmp_path}/out/timeout"])
    stdout = capsys.readouterr().out
    assert "7002" in stdout and "7001" not in stdout


def test_run_cleans_up_only_its_own_scratch_directories(spark, tmp_path):
    data = write_tables(tmp_path, log_lines=[(1, "receipt", "a,card,5")])
    existing_df = materialize(spark.range(3), "earlier")
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(scratch_dir.iterdir())

    main(
        f"replay ingest_receipts --data {data} --save {tmp_path}/saved --format csv".split()
    )

    assert collect_sorted(spark.read.csv(f"{tmp_path}/saved", header=True)) == [
        ("1", "a", "card", "5")
    ]
    assert (
        set(scratch_dir.iterdir()) == existing_paths and len(existing_df.collect()) == 3
    )


def test_batch_job_loads_table(spark, tmp_path):
    data = write_tables(tmp_path, log_lines=[(1, "receipt", "a,card,5")])

    main(
        f"batch load_table --input {data}/log_lines.parquet --output {tmp_path}/out --feed receipt".split()
    )

    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/out/events").drop("batch")
    ) == [(1, "a", "card", 5)]
