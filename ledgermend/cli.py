"""The command line: `python -m ledgermend --help`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ledgermend.catalog import entry_points
from ledgermend.functions.http_status import outcome
from ledgermend.plans.extraction import extract_payments, extract_rules
from ledgermend.plans.repost import finalize_run, send_run
from ledgermend.plans.request_files import replay_folder
from ledgermend.plans.staging import export_requests, stage_run
from ledgermend.session import build_session
from ledgermend.settings import Settings
from ledgermend.storage.runs import RunFolder

Command = Callable[[argparse.Namespace], None]


def extract(args: argparse.Namespace) -> None:
    """Copy the recent payments and the rules from the database."""
    settings = Settings.load(args.config)
    database = settings.database()
    payments, rules = settings.snapshots(build_session())
    extract_rules(database, rules)
    rows = extract_payments(database, payments, settings.criteria().created_from)
    print(f"{rows.count()} payment rows are in {payments.path}")


def prepare(args: argparse.Namespace) -> None:
    """Stage a full run and propose its update script; nothing is posted."""
    settings, run = _load_run(args)
    selection = settings.selection(run.spark)
    decryptor = settings.decryptor(run.spark)
    stage_run(selection, run, settings.request_options(), decryptor)
    _print_staged(run)


def export(args: argparse.Namespace) -> None:
    """Write request files for all recent failures, without rules or decryption."""
    settings, run = _load_run(args)
    payments, _ = settings.inputs(run.spark)
    export_requests(payments, run, settings.request_options(), settings.criteria())
    _print_staged(run)


def send(args: argparse.Namespace) -> None:
    """Post a staged run that you approve, or finish one that stopped, and settle it."""
    settings, run = _load_run(args)
    payments, _ = settings.inputs(run.spark)
    send_run(run, *settings.posting())
    _print_outcomes(finalize_run(run, payments))


def replay(args: argparse.Namespace) -> None:
    """Post every valid line of existing request files."""
    settings, run = _load_run(args)
    posting, limits = settings.posting()
    output = f"{run.root}/replay-{run.run_id}"
    _print_outcomes(
        replay_folder(run.spark, args.requests, output, posting, run.run_id, limits)
    )


def query(args: argparse.Namespace) -> None:
    """Run a report, or rehearse a job, on a folder of input tables."""
    result = entry_points()[args.name](build_session(), args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def queries(_: argparse.Namespace) -> None:
    """List what `query` can run."""
    for name, function in entry_points().items():
        print(f"{name}: {inspect.getdoc(function)}")


def _load_run(args: argparse.Namespace) -> tuple[Settings, RunFolder]:
    settings = Settings.load(args.config, args.rehearse)
    return settings, RunFolder(build_session(), settings.runs_folder(), args.run)


def _print_staged(run: RunFolder) -> None:
    if run.state().is_staged:
        print(f"{run.read_manifest().count()} requests are staged in {run.path}")
    else:
        print("No payment is selected; nothing was written")


def _print_outcomes(responses: DataFrame) -> None:
    responses.groupBy(outcome().alias("outcome")).count().orderBy("outcome").show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgermend", description="Post failed payments again."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command) -> argparse.ArgumentParser:
        summary = command.__doc__
        options = commands.add_parser(
            command.__name__, help=summary, description=summary
        )
        options.set_defaults(command=command)
        return options

    def add_configured(command: Command) -> argparse.ArgumentParser:
        options = add(command)
        options.add_argument("config", help="the TOML configuration file")
        return options

    def add_for_run(command: Command) -> argparse.ArgumentParser:
        options = add_configured(command)
        options.add_argument("--run", type=int, required=True, help="the run's id")
        options.add_argument(
            "--rehearse", action="store_true", help="use the stand-in services"
        )
        return options

    add_configured(extract)
    add_for_run(prepare)
    add_for_run(export)
    add_for_run(send).add_argument(
        "--approve",
        action="store_true",
        required=True,
        help="confirm that you checked the run",
    )
    add_for_run(replay).add_argument(
        "--requests", required=True, help="a request file or folder"
    )
    options = add(query)
    options.add_argument(
        "name", choices=entry_points(), metavar="NAME", help="see `queries`"
    )
    options.add_argument("tables", help="the folder of input tables")
    options.add_argument(
        "--output", help="a new folder for the result; without it, it is shown"
    )
    add(queries)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    args.command(args)
