"""Command-line interface for running the weekly job, streaming jobs and named queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import SparkSession

from cratecast.jobs import review
from cratecast.jobs.weekly import WeeklyRun, catch_up
from cratecast.models.tuning import DEFAULT_TRIALS
from cratecast.monitoring import registry
from cratecast.plans import catalog
from cratecast.reports.backtest import compute_metric_trend
from cratecast.session import build_session
from cratecast.sources import uploads
from cratecast.sources.history import histories_under, merge_delivery
from cratecast.sources.runs import RunFolder, list_run_folders
from cratecast.sources.tables import read_table
from cratecast.streaming.hits import PredictionHits
from cratecast.streaming.ingest import HistoryIngest
from cratecast.streaming.sales import DailyCategoryTotals, WeeklyPairTotals

MAX_DISPLAY_ROWS = 100
QUERY_OPTIONS = ("output_dir", "run_date", "trials", "trained_run", "recall_floor")

# Maps each streaming job's name to its class and the static tables it joins.
STREAMS = {
    HistoryIngest.NAME: (HistoryIngest, ()),
    WeeklyPairTotals.NAME: (WeeklyPairTotals, ()),
    DailyCategoryTotals.NAME: (DailyCategoryTotals, ("products",)),
    PredictionHits.NAME: (PredictionHits, ("past_predictions",)),
}


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master, dict(args.conf))


def _parse_conf_entry(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, found {text!r}")
    return key, value


def list_queries(args: argparse.Namespace) -> None:
    """List the named queries."""
    for topic in catalog.TOPICS:
        print(topic)
        for name, query in catalog.queries_of(topic).items():
            print(f"  {name:30}{inspect.getdoc(query).splitlines()[0]}")


def run_query(args: argparse.Namespace) -> None:
    """Run a named query, and show or save its result."""
    query = catalog.all_queries()[args.name]
    options = {
        name: vars(args)[name] for name in QUERY_OPTIONS if vars(args)[name] is not None
    }
    if unsupported := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no {', '.join(sorted(unsupported))}")
    result = query(_create_session(args), args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=40)


def upload_batch(args: argparse.Namespace) -> None:
    """Validate the files in a folder and upload the accepted ones to a run."""
    validation_df = uploads.deliver_folder(
        _create_session(args), args.folder, RunFolder(args.root, args.date)
    )
    validation_df.show(MAX_DISPLAY_ROWS, truncate=False)


def seed_history(args: argparse.Namespace) -> None:
    """Merge a Parquet table of past purchases into the stored history."""
    merge_delivery(_create_session(args), args.root, args.purchases)


def run_weekly_job(args: argparse.Namespace) -> None:
    """Run or resume the weekly job for one date."""
    if record := WeeklyRun(
        _create_session(args), RunFolder(args.root, args.date), args.trials
    ).execute():
        print(json.dumps(asdict(record), default=str))


def run_pending_jobs(args: argparse.Namespace) -> None:
    """Run the weekly job for every unfinished date, oldest first."""
    catch_up(_create_session(args), args.root, args.trials).show(MAX_DISPLAY_ROWS)


def show_metrics(args: argparse.Namespace) -> None:
    """Show the test metrics of the model that each run used."""
    spark = _create_session(args)
    history = registry.metrics_history(
        registry.index_runs(spark, list_run_folders(spark, args.root))
    )
    history.orderBy("run_date", ascending=False).show(MAX_DISPLAY_ROWS)


def show_status(args: argparse.Namespace) -> None:
    """Show the status of each run."""
    review.run_status(_create_session(args), args.root).orderBy(
        "run_date", ascending=False
    ).show(MAX_DISPLAY_ROWS, truncate=False)


def run_backtest(args: argparse.Namespace) -> None:
    """Evaluate each run's recommendations against the next batch of purchases."""
    predictions, batches = review.lists_and_outcomes(_create_session(args), args.root)
    if args.save_tables:
        predictions.write.parquet(f"{args.save_tables}/past_predictions.parquet")
        batches.write.parquet(f"{args.save_tables}/purchase_batches.parquet")
    compute_metric_trend(predictions, batches).orderBy(
        "batch_date", ascending=False
    ).show(MAX_DISPLAY_ROWS)


def compact(args: argparse.Namespace) -> None:
    """Compact the stored history into a single increment after many small merges."""
    for history in histories_under(_create_session(args), args.root):
        history.table.compact()


def run_stream(args: argparse.Namespace) -> None:
    """Ingest batch files from a folder, once or continuously."""
    job_class, static_tables = STREAMS[args.job]
    if static_tables and not args.data:
        raise SystemExit(
            f"{args.job} needs --data, the folder that holds {', '.join(static_tables)}"
        )
    spark = _create_session(args)
    job = job_class(
        spark,
        args.root,
        *(read_table(spark, args.data, name) for name in static_tables),
    )
    job.start(args.inbox, args.every).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="cratecast", description="Weekly purchase forecasts on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit sets"
    )
    parser.add_argument(
        "--conf",
        type=_parse_conf_entry,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may repeat",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], root: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        if root:
            subparser.add_argument(
                "--root",
                required=True,
                help="folder of the stored tables and the dated runs",
            )
        return subparser

    add_command("list", list_queries, root=False)

    query_parser = add_command("query", run_query, root=False)
    query_parser.add_argument("name", choices=catalog.all_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument("--save", help="new folder for the result as Parquet")
    query_parser.add_argument(
        "--output-dir", help="folder for the files that the query itself writes"
    )
    query_parser.add_argument(
        "--run-date", type=date.fromisoformat, help="date under which those files go"
    )
    query_parser.add_argument("--trials", type=int, help="number of settings to try")
    query_parser.add_argument(
        "--trained-run",
        help="folder of the run whose model to use instead of the table model_nodes",
    )
    query_parser.add_argument(
        "--recall-floor",
        type=float,
        help="share of the bought pairs that a list should hold",
    )

    add_command("seed", seed_history).add_argument(
        "purchases", help="Parquet file or folder of either layout"
    )
    upload_parser = add_command("upload", upload_batch)
    run_parser = add_command("run", run_weekly_job)
    upload_parser.add_argument(
        "folder",
        help="folder with outlets.parquet, products.parquet and purchases.parquet",
    )
    for subparser in (upload_parser, run_parser):
        subparser.add_argument(
            "--date",
            required=True,
            type=date.fromisoformat,
            help="the run's date, as YYYY-MM-DD",
        )
    for subparser in (run_parser, add_command("catch-up", run_pending_jobs)):
        subparser.add_argument(
            "--trials",
            type=int,
            default=DEFAULT_TRIALS,
            help="number of settings to try when retraining",
        )
    add_command("status", show_status)
    add_command("metrics", show_metrics)
    add_command("backtest", run_backtest).add_argument(
        "--save-tables",
        help="folder in which to put the lists and deliveries for the evaluation queries",
    )
    add_command("compact", compact)

    stream_parser = add_command("stream", run_stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which batch files arrive"
    )
    stream_parser.add_argument("--data", help="folder of the tables that the job joins")
    stream_parser.add_argument(
        "--every", help="keep running and look for files this often, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cratecast").setLevel(logging.INFO)
    args = build_parser().parse_args(argv)
    args.handler(args)
