"""Command-line interface with one subcommand per job, for scheduled or manual runs.

The exit status is 1 if ``--enforce`` was given and a check failed.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame

from tidemark.commands import COMMANDS, INPUT_STREAMS, MODELS, RAW_STREAMS
from tidemark.functions.times import as_utc, utc_now
from tidemark.quality.verdict import QualityError
from tidemark.queries.catalog import QUERIES
from tidemark.session import build_session
from tidemark.sources.csv_files import write_csv
from tidemark.sources.inputs import Inputs
from tidemark.sources.lake import Lake

log = logging.getLogger("tidemark")


def _parse_timestamp(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


# argparse settings for each command parameter. Parameters with no default in the command's signature are required.
_OPTIONS: dict[str, dict[str, Any]] = {
    "lake": {"help": "root folder of the lake"},
    "inputs": {"help": "folder of input tables"},
    "folder": {"help": "folder of Parquet input tables"},
    "now": {
        "type": _parse_timestamp,
        "required": False,
        "help": "the run's time in ISO form (default: the current time)",
    },
    "since": {"type": _parse_timestamp, "help": "when the table was last built"},
    "enforce": {
        "action": "store_true",
        "help": "stop with status 1 when a check fails",
    },
    "strict": {
        "action": "store_true",
        "help": "fail a gate that has nothing to observe",
    },
    "as_delivered": {
        "action": "store_true",
        "help": "take the latest delivery without cleaning",
    },
    "per_label": {
        "action": "store_true",
        "help": "one dimension row per symbol and name that an asset ever had",
    },
    "demo": {
        "action": "store_true",
        "help": "use invented data instead of the lake's mart",
    },
    "batch_id": {"help": "the batch to withdraw"},
    "prices_csv": {"help": "CSV export of RAW prices"},
    "sentiment_csv": {"help": "CSV export of RAW sentiment"},
    "results": {
        "help": "folder for the CSV files; those of an earlier run are replaced"
    },
    "location": {"help": "folder to publish the tables in"},
    "database": {"help": "database of the SQL catalog to publish the tables in"},
    "symbols": {"nargs": "+", "help": "symbols to show (default: the first three)"},
    "first": {"type": date.fromisoformat, "help": "first date to show"},
    "last": {"type": date.fromisoformat, "help": "last date to show"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "train on outcomes before this date and score the rows from it on",
    },
    "model": {"choices": MODELS},
    "job": {"choices": [*INPUT_STREAMS, *RAW_STREAMS]},
    "files_per_batch": {
        "type": int,
        "help": "most files of each input in one micro-batch",
    },
    "every": {
        "type": _parse_seconds,
        "help": "keep running, with a micro-batch every so many seconds (default: drain)",
    },
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "a name that list-queries shows",
    },
    "statement": {"help": "Spark SQL over the lake's tables and views"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        signature = inspect.signature(command, eval_str=True)
        for parameter in signature.parameters.values():
            if parameter.name != "spark":
                settings = {
                    "required": parameter.default is parameter.empty,
                    **_OPTIONS[parameter.name],
                }
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}", **settings
                )
        if "inputs" in signature.parameters:
            subparser.add_argument(
                "--input-format", choices=("parquet", "orc", "json"), default="parquet"
            )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output",
                help="new folder for the whole result (default: show its first rows)",
            )
            subparser.add_argument(
                "--output-format",
                choices=("parquet", "orc", "json", "csv"),
                default="parquet",
            )
    return parser


def _output_result(result: DataFrame, output: str | None, file_format: str) -> None:
    if output is None:
        result.show(50, truncate=False)
    elif file_format == "csv":
        write_csv(result, output)
    else:
        result.write.format(file_format).save(output)


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)

    spark = build_session()
    command = COMMANDS[args.command]
    params = {**vars(args), "spark": spark}
    if "lake" in args:
        params["lake"] = Lake(spark, args.lake)
    if params.get("inputs"):
        params["inputs"] = Inputs(spark, args.inputs, args.input_format)
    if "now" in args:
        params["now"] = args.now or utc_now()
    try:
        result = command(
            **{name: params[name] for name in inspect.signature(command).parameters}
        )
    except QualityError as error:
        log.error("%s", error)
        return 1
    if result is not None:
        _output_result(result, args.output, args.output_format)
    return 0
