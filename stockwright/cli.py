"""Command-line interface to run the daily job, plan multiple sites, or run a named query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from stockwright.catalog import get_query_registry
from stockwright.errors import InputError
from stockwright.plans.daily_run import run_purchasing
from stockwright.plans.site_runs import run_sites
from stockwright.session import build_session
from stockwright.settings import CellRules, RunSettings
from stockwright.sinks.run_log import read_run_log
from stockwright.sources.deliveries import scan_deliveries
from stockwright.sources.inputs import PathWithLists
from stockwright.storage.versions import DatedOutputs

_logger = logging.getLogger("stockwright")


def _build_settings(arguments: argparse.Namespace) -> RunSettings:
    return RunSettings(
        run_date=arguments.run_date,
        spot_lead_time_days=arguments.spot_lead_time,
        default_plant=arguments.default_plant,
        purchasing_org=arguments.purchasing_org,
        delivery_location=arguments.delivery_location,
        cells=CellRules(
            stock_decimal_comma=arguments.stock_decimal_comma,
            line_breaks_in_cells=not arguments.split_csv,
        ),
    )


def _cmd_run(arguments: argparse.Namespace) -> None:
    outputs = run_purchasing(
        build_session(),
        arguments.input,
        arguments.output,
        _build_settings(arguments),
        arguments.lists,
    )
    print(outputs.load_file)


def _cmd_sites(arguments: argparse.Namespace) -> None:
    deliveries = scan_deliveries(build_session(), arguments.input)
    print(
        run_sites(deliveries, arguments.output, _build_settings(arguments)).load_files
    )


def _cmd_query(arguments: argparse.Namespace) -> None:
    query = get_query_registry()[arguments.name]
    query_params = inspect.signature(query).parameters
    if arguments.location and "location" not in query_params:
        raise InputError(
            f"{arguments.name} stores nothing; use --output to keep its result"
        )
    options = {"settings": _build_settings(arguments), "location": arguments.location}
    options = {name: value for name, value in options.items() if name in query_params}
    input_path = (
        PathWithLists(arguments.input, arguments.lists)
        if arguments.lists
        else arguments.input
    )
    result = query(build_session(), input_path, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _cmd_list(_: argparse.Namespace) -> None:
    for name, query in get_query_registry().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _cmd_log(arguments: argparse.Namespace) -> None:
    entries = read_run_log(build_session(), arguments.output)
    daily_entries = entries.filter(entries.run_date == arguments.run_date).drop(
        "run_id", "run_date"
    )
    for entry in daily_entries.orderBy(
        "logged_at", "event", "subject"
    ).toLocalIterator():
        print(*[value for value in entry if value is not None])


def _cmd_outputs(arguments: argparse.Namespace) -> None:
    outputs = DatedOutputs(build_session(), arguments.output)
    for folder in (
        outputs.obsolete() if arguments.obsolete else outputs.current().values()
    ):
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    defaults = RunSettings()
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("input", help="the folder to read")
    common.add_argument(
        "--run-date", type=date.fromisoformat, default=defaults.run_date
    )
    common.add_argument(
        "--spot-lead-time", type=int, default=defaults.spot_lead_time_days
    )
    common.add_argument("--default-plant", default=defaults.default_plant)
    common.add_argument("--purchasing-org", default=defaults.purchasing_org)
    common.add_argument("--delivery-location", default=defaults.delivery_location)
    common.add_argument(
        "--stock-decimal-comma", action="store_true", help="read 3,5 as 3.5"
    )
    common.add_argument(
        "--split-csv", action="store_true", help="no CSV cell has a line break"
    )

    parser = argparse.ArgumentParser(prog="stockwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run = subparsers.add_parser(
        "run", parents=[common], help="plan one set of extracts"
    )
    run.add_argument(
        "output", help="the folder for load files, audit rows and the run log"
    )
    run.set_defaults(command=_cmd_run)

    sites = subparsers.add_parser(
        "sites", parents=[common], help="plan each subfolder on its own"
    )
    sites.add_argument(
        "output", help="the folder for load files, audit rows and the run log"
    )
    sites.set_defaults(command=_cmd_sites)

    query = subparsers.add_parser("query", parents=[common], help="run a named query")
    query.add_argument("name", choices=get_query_registry(), metavar="name")
    query.add_argument("--output", help="write the result as a new Parquet table")
    query.add_argument(
        "--location", help="where a job keeps its files and state between runs"
    )
    query.set_defaults(command=_cmd_query)
    for subparser in (run, query):
        subparser.add_argument(
            "--lists", help="the folder of the purchasing lists, if kept apart"
        )

    subparsers.add_parser("list", help="list the named queries").set_defaults(
        command=_cmd_list
    )

    log = subparsers.add_parser("log", help="print the run log of one date")
    log.add_argument("output", help="the output folder of earlier runs")
    log.add_argument("--run-date", type=date.fromisoformat, default=defaults.run_date)
    log.set_defaults(command=_cmd_log)

    outputs = subparsers.add_parser(
        "outputs", help="print the current output folder of each date"
    )
    outputs.add_argument("output", help="the output folder of earlier runs")
    outputs.add_argument(
        "--obsolete", action="store_true", help="print the replaced ones instead"
    )
    outputs.set_defaults(command=_cmd_outputs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code: 0 on success, 1 on invalid input."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _logger.setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except InputError as error:
        _logger.error("%s", error)
        return 1
    return 0
