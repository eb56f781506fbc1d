"""Command-line interface for the corpus queries: ``python -m eventlens.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from eventlens.llm import queries
from eventlens.session import build_session, temporary_scratch


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="eventlens.llm",
        description="Apply a corpus operator to the stored tables.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if inspect.getfullargspec(query).args == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data", required=True, help="the folder of the tables"
            )
            subparser.add_argument(
                "--save",
                required=True,
                metavar="PATH",
                help="a new folder for the result, as Parquet",
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    with temporary_scratch():
        args.query(build_session(), args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
