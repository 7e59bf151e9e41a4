"""Reconcile double-entry books against bank settlement feeds.

The exit code is 0 when a job ran, whether or not it found breaks. It is 1 when an input is missing
or was refused, an output may not be replaced, or a drill missed a planted fault.
"""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date
from decimal import Decimal, InvalidOperation

from pyspark.errors import AnalysisException

from tieout import commands
from tieout.domain import TOLERANCE
from tieout.errors import UndetectedFaultsError, InputRefused
from tieout.operators.faults import (
    DEFAULT_MIX,
    DEFAULT_SEED,
    FaultCounts,
    FaultMix,
    Faults,
)
from tieout.queries.catalog import all_queries
from tieout.scratch import scratch_scope
from tieout.session import session_builder

_COMMANDS = {
    "data": commands.generate_data,
    "reconcile": commands.reconcile,
    "all": commands.run_drill,
    "deliveries": commands.check_deliveries,
    "ingest": commands.ingest,
    "daily": commands.close_day,
    "merge": commands.merge_batch,
    "stream": commands.run_stream,
    "triage": commands.triage,
    "query": commands.run_query,
}


def _parse_amount(text: str) -> Decimal:
    try:
        if (amount := Decimal(text)).is_finite() and amount >= 0:
            return amount
    except InvalidOperation:
        pass
    raise argparse.ArgumentTypeError(f"not an amount of 0 or more: {text!r}")


def _parse_fault_mix(text: str) -> Faults:
    try:
        numbers = list(map(int, text.split(":")))
        return {4: FaultCounts, 5: FaultMix}[len(numbers)](*numbers)
    except (KeyError, ValueError):
        message = f"neither four counts nor five possible proportions: {text!r}"
        raise argparse.ArgumentTypeError(message) from None


_POSITIONALS = {
    "day": {
        "type": date.fromisoformat,
        "help": "the day of the run or batch, as YYYY-MM-DD",
    },
    "job": {"choices": list(commands.STREAMING_JOBS)},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "side": {"choices": list(commands.LAYOUTS)},
    "source": {"help": "a CSV file, or a folder of them"},
}

_OPTIONS = {
    "backfill_from": {
        "type": date.fromisoformat,
        "help": "run all unfinished days since this",
    },
    "data_dir": {
        "default": "data",
        "help": "the folder of ledger.csv and external.csv",
    },
    "inbox": {
        "required": True,
        "help": "the folder with the subfolders ledger and feed",
    },
    "interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "lenient": {
        "action": "store_true",
        "help": "report bad input instead of refusing it",
    },
    "mix": {
        "type": _parse_fault_mix,
        "default": DEFAULT_MIX,
        "help": (
            "the proportions CLEAN:MISMATCHED:STUCK:DUPLICATED:ORPHANED, such as 80:6:5:3:4,"
            " or exact counts of the four faults, such as 6:5:3:4"
        ),
    },
    "out_dir": {"default": "reports", "help": "the folder for the reports"},
    "retrain": {"action": "store_true", "help": "first learn from all decided reviews"},
    "run_date": {
        "type": date.fromisoformat,
        "help": "the report's date; today by default",
    },
    "save_to": {"help": "a new folder for the result"},
    "seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "decides which payments get a fault",
    },
    "store": {
        "required": True,
        "help": "the folder in which the jobs keep their tables",
    },
    "tables": {"required": True, "help": "the folder of the NAME.parquet tables"},
    "tolerance": {
        "type": _parse_amount,
        "default": TOLERANCE,
        "help": "the gap that still agrees",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tieout", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, command in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters
        for parameter in parameters:
            if parameter in _POSITIONALS:
                subparser.add_argument(parameter, **_POSITIONALS[parameter])
            else:
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}", **_OPTIONS[parameter]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    spark = session_builder().getOrCreate()
    try:
        with scratch_scope(spark):
            command(spark, **arguments)
    except (
        InputRefused,
        UndetectedFaultsError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        return _report_error(error)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return _report_error(error)
    return 0


def _report_error(error: Exception) -> int:
    print(f"tieout: {error}", file=sys.stderr)
    return 1
