"""Command-line interface. See ``python -m eventlens --help``."""

import argparse
import inspect
import logging
import signal
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from eventlens import catalog
from eventlens.functions.times import Windows
from eventlens.session import build_session, temporary_scratch
from eventlens.sinks.tables import read_output
from eventlens.streaming.job import Job, Mode
from eventlens.streaming.marks import write_heartbeat


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("eventlens").setLevel(logging.INFO)
    with temporary_scratch():
        arguments.command(build_session(), arguments)


def build_parser() -> argparse.ArgumentParser:
    result_parser = argparse.ArgumentParser(add_help=False)
    result_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new folder instead of showing it",
    )
    result_parser.add_argument(
        "--format", default="parquet", help="the format to save in (default: parquet)"
    )
    result_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows to show (default: 20)",
    )

    data_parser = argparse.ArgumentParser(add_help=False, parents=[result_parser])
    data_parser.add_argument(
        "--data", required=True, help="the folder of the event tables"
    )

    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--input", required=True, help="a Parquet folder, glob or file"
    )
    io_parser.add_argument(
        "--output", required=True, help="the folder that gets one subfolder per output"
    )

    stream_parser = argparse.ArgumentParser(add_help=False, parents=[io_parser])
    stream_parser.add_argument("--checkpoint", help="default: OUTPUT/_checkpoint")
    stream_parser.add_argument(
        "--mode",
        type=Mode,
        choices=list(Mode),
        default=Mode.CATCH_UP,
        help="default: catch-up",
    )
    stream_parser.add_argument(
        "--text-input",
        action="store_true",
        help="INPUT holds text files, in one folder per feed",
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )
    stream_parser.add_argument(
        "--trigger-seconds",
        type=int,
        default=5,
        help="the pace of a live job (default: 5)",
    )
    stream_parser.add_argument(
        "--echo",
        action="store_true",
        help="also show each output's batches on the console",
    )

    parser = argparse.ArgumentParser(
        prog="eventlens", description="Event analytics for an online shop."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, summary, functions, parents, command in (
        (
            "report",
            "compute a report or model from the stored tables",
            catalog.discover_reports(),
            [data_parser],
            _run_on_stored_tables,
        ),
        (
            "stream",
            "run a streaming job",
            catalog.discover_streaming_jobs(),
            [stream_parser],
            _run_streaming_job,
        ),
        (
            "batch",
            "run a job on a table",
            catalog.discover_batch_jobs(),
            [io_parser, result_parser],
            _run_batch_job,
        ),
        (
            "replay",
            "see what a job makes of the stored tables",
            catalog.discover_replay_jobs(),
            [data_parser],
            _run_on_stored_tables,
        ),
    ):
        _add_subcommands(
            subparsers.add_parser(name, help=summary), functions, parents, command
        )

    read_parser = subparsers.add_parser(
        "read", parents=[result_parser], help="read the current rows of a job's output"
    )
    read_parser.add_argument("path", help="OUTPUT/NAME")
    read_parser.set_defaults(
        command=lambda spark, arguments: _save_or_show(
            read_output(spark, arguments.path), arguments
        )
    )

    mark_parser = subparsers.add_parser(
        "mark", help="tell a streaming job that its idle input has reached a time"
    )
    mark_parser.add_argument(
        "--checkpoint", required=True, help="the job's checkpoint folder"
    )
    mark_parser.add_argument("--time", type=int, required=True, help="epoch seconds")
    mark_parser.set_defaults(
        command=lambda spark, arguments: write_heartbeat(
            spark, arguments.checkpoint, arguments.time
        )
    )
    return parser


def _add_subcommands(
    parser: argparse.ArgumentParser,
    functions: Mapping[str, catalog.JobFunction],
    parents: Sequence[argparse.ArgumentParser],
    command: Callable[[SparkSession, argparse.Namespace], None],
) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in functions.items():
        docstring = inspect.getdoc(function).replace("``", "`")
        subparser = subparsers.add_parser(
            name, parents=parents, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(command=command, function=function)
        for parameter in inspect.signature(function).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_argparse_options(parameter),
                )


def _get_argparse_options(parameter: inspect.Parameter) -> dict:
    """Derive the ``add_argument`` options from a parameter's type annotation and default."""
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    is_required = parameter.default is parameter.empty
    options = (
        {"required": True}
        if is_required
        else {"default": parameter.default, "help": "default: %(default)s"}
    )
    if annotation is Windows:
        return options | {"type": Windows.parse, "metavar": "SIZE/STEP"}
    if typing.get_origin(annotation) is tuple:
        return options | {"type": typing.get_args(annotation)[0], "nargs": "*"}
    if typing.get_origin(annotation) is types.UnionType:
        return options | {"type": typing.get_args(annotation)[0]}
    return options | {"type": annotation}


def _call_with_cli_args(arguments: argparse.Namespace, *inputs: object) -> DataFrame:
    option_names = inspect.getfullargspec(arguments.function).kwonlyargs
    return arguments.function(
        *inputs, **{name: getattr(arguments, name) for name in option_names}
    )


def _run_on_stored_tables(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _save_or_show(_call_with_cli_args(arguments, spark, arguments.data), arguments)


def _run_batch_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _save_or_show(
        _call_with_cli_args(
            arguments, spark.read.parquet(arguments.input), arguments.output
        ),
        arguments,
    )


def _run_streaming_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = Job(
        spark,
        arguments.input,
        arguments.output,
        checkpoint=arguments.checkpoint,
        mode=arguments.mode,
        text_input=arguments.text_input,
        files_per_batch=arguments.files_per_batch,
        trigger_seconds=arguments.trigger_seconds,
        echo=arguments.echo,
    )
    with ExitStack() as cleanup:
        for signum in (signal.SIGINT, signal.SIGTERM):
            cleanup.callback(
                signal.signal, signum, signal.signal(signum, lambda *_: job.stop())
            )
        _call_with_cli_args(arguments, job)


def _save_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        df.write.format(arguments.format).option("header", True).save(arguments.save)
    else:
        df.show(arguments.show, truncate=False)
