"""Command-line interface. Run `python -m loanlens COMMAND`, or pass this file to `spark-submit`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from loanlens.jobs import monitoring, own_columns, scoring, stages, study
from loanlens.models.trained import load_model
from loanlens.models.training import CANDIDATES
from loanlens.operators.cleaning import nan_to_null
from loanlens.plans.catalog import discover_queries
from loanlens.runtime import get_session
from loanlens.schema import FIELDS, LABEL
from loanlens.settings import Settings, load_settings
from loanlens.sources.csv import Leniency, read_csv
from loanlens.sources.requests import read_requests
from loanlens.sources.storage import is_parquet, require_path, write_table
from loanlens.sources.tables import read_parquet, stream_table
from loanlens.streaming.audit import audit_requests, read_audit_trail
from loanlens.streaming.runner import await_all

Command = Callable[[SparkSession, argparse.Namespace, Settings], DataFrame]


def run(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> DataFrame:
    """Clean, explore, derive features, train and evaluate, resuming an earlier run."""
    return stages.run_stages(spark, args.input, args.output, settings, args.until)


def train(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Train and evaluate on a labelled table with an arbitrary schema."""
    job_args = (
        _read_input(spark, args, "input"),
        args.label,
        args.output,
        settings,
        args.unused,
    )
    if args.only:
        own_columns.train_as_given(args.only, *job_args)
        return spark.read.parquet(f"{args.output}/clean/roles")
    return own_columns.train_on_table(*job_args).report["comparison"]


def run_study(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Compare both models on a raw export, with payment features."""
    return study.run_study(spark, args.input, args.output, settings)


def score(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Score JSON requests, typed applications or CSV records with a saved model."""
    if args.csv:
        scoring_args = settings.threshold, _get_csv_leniency(args, "csv")
        return scoring.score_csv(
            spark, args.model, args.csv, args.output, *scoring_args
        )
    model = load_model(spark, args.model)
    if args.requests:
        requests = read_requests(spark, args.requests)
        return scoring.score_requests(model, requests, args.output, settings.threshold)
    applications = read_parquet(spark, args.applications, "applications")
    return scoring.score_applications(
        model, applications, args.output, settings.threshold
    )


def audit(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Log a saved logistic model's per-field contributions for incoming requests."""
    requests = stream_table(spark, args.data, "scoring_requests")
    await_all(audit_requests(args.model, requests, args.output, args.interval))
    return read_audit_trail(spark, args.output)


def monitor(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Write a drift and data quality report comparing a table to a baseline."""
    baseline, current = (
        _read_input(spark, args, name) for name in ("baseline", "current")
    )
    has_application_fields = set(FIELDS) <= set(current.columns)
    columns = FIELDS if has_application_fields else current.columns
    return monitoring.monitor(baseline, current, args.output, columns)["drift"]


def query(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Run a built-in batch or streaming query on a data directory and write its `result`."""
    query_fn = discover_queries()[args.name]
    options = {"output": args.output, "settings": settings, "interval": args.interval}
    accepted = options.keys() & inspect.signature(query_fn).parameters.keys()
    if unused := [
        name for name in options.keys() - accepted - {"output"} if vars(args)[name]
    ]:
        raise ValueError(f"{args.name} takes no --{unused[0]}")
    result = query_fn(spark, args.data, **{name: options[name] for name in accepted})
    return write_table(result, args.output, "result")


def _read_input(
    spark: SparkSession, args: argparse.Namespace, option: str
) -> DataFrame:
    path = vars(args)[option]
    if is_parquet(path):
        return nan_to_null(spark.read.parquet(require_path(spark, path, "table")))
    return read_csv(spark, path, leniency=_get_csv_leniency(args, option))


def _get_csv_leniency(args: argparse.Namespace, option: str) -> Leniency:
    return Leniency(
        args.pad_short, f"{args.output}/unread/{option}" if args.skip_broken else None
    )


def _add_csv_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    flags = {
        "--pad-short": "read the fields that a CSV record lacks at its end as missing",
        "--skip-broken": "set broken CSV records aside under OUTPUT/unread instead of failing",
    }
    for flag, help_text in flags.items():
        parser.add_argument(flag, action="store_true", help=help_text)
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser and its subcommands."""
    parser = argparse.ArgumentParser(
        prog="loanlens", description="Loan-default analytics on Spark"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument(
            "--output", required=True, help="folder for the tables written"
        )
        subparser.add_argument("--settings", help="TOML, JSON or YAML file of settings")
        subparser.add_argument("--verbose", action="store_true", help="log progress")
        subparser.set_defaults(command=command)
        return subparser

    export_help = "folder of CSV files, or a .parquet table of their lines"
    subparser = add_command("run", run)
    subparser.add_argument("--input", required=True, help=export_help)
    subparser.add_argument(
        "--until", choices=stages.STAGES, default="evaluate", help="last stage"
    )

    subparser = _add_csv_options(add_command("train", train))
    subparser.add_argument(
        "--input", required=True, help="labelled table, as .parquet or CSV"
    )
    subparser.add_argument(
        "--label", default=LABEL, help="column that says who defaulted"
    )
    subparser.add_argument(
        "--unused", nargs="+", default=(), help="columns not to learn from"
    )
    subparser.add_argument(
        "--only", choices=CANDIDATES, help="fit this model on the rows as given"
    )

    add_command("study", run_study).add_argument(
        "--input", required=True, help=export_help
    )

    subparser = _add_csv_options(add_command("score", score))
    subparser.add_argument(
        "--model", required=True, help="model store, or a .parquet scorecard"
    )
    source = subparser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--requests", help="JSON bodies, one per line or in a .parquet table"
    )
    source.add_argument("--applications", help="Parquet table of typed applications")
    source.add_argument(
        "--csv", help="CSV files with the columns that `train` was given"
    )

    subparser = add_command("audit", audit)
    subparser.add_argument("--model", required=True, help="model store")
    subparser.add_argument(
        "--data", required=True, help="folder in which scoring_requests arrive"
    )
    subparser.add_argument(
        "--interval", help="keep the stream running, such as '1 minute'"
    )

    subparser = _add_csv_options(add_command("monitor", monitor))
    subparser.add_argument(
        "--baseline", required=True, help="training data, as .parquet or CSV"
    )
    subparser.add_argument(
        "--current", required=True, help="production data, as .parquet or CSV"
    )

    subparser = add_command("query", query)
    subparser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of %(choices)s"
    )
    subparser.add_argument(
        "--data", required=True, help="folder of the lender's Parquet tables"
    )
    subparser.add_argument(
        "--interval", help="keep a stream running, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result, and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loanlens").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    try:
        settings = load_settings(args.settings) if args.settings else Settings()
        spark = SparkSession.getActiveSession() or get_session()
        args.command(spark, args, settings).show(truncate=60)
    except (OSError, ValueError, PySparkException) as error:
        print(f"loanlens: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
