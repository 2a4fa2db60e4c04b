"""Command-line interface. Run with ``python -m firstrung <command>`` or ``spark-submit``."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firstrung.functions.dates import (
    checked_date_format,
    checked_stamp,
    current_timestamp_string,
)
from firstrung.jobs import analysis, cleaning, ingest
from firstrung.jobs.refresh import full_refresh
from firstrung.jobs.takedown import take_down
from firstrung.operators.lineage import stage
from firstrung.plans.reports.published import leaderboards
from firstrung.rules import CleaningRules
from firstrung.session import build_session
from firstrung.sources import csv_types, schemas
from firstrung.sources.batch_files import read_batch_folder
from firstrung.sources.csv_files import (
    CLEAN_CSV,
    MASTER_CSV,
    MISSING_TOKENS,
    CsvLayout,
    CsvOptions,
)
from firstrung.sources.tables import read_landing_stream
from firstrung.sources.workspace import Workspace
from firstrung.streaming import figures, postings

# The packages that have a ``queries`` module.
QUERY_PACKAGES = (
    "jobs",
    "plans.ingest",
    "plans.cleaning",
    "plans.reports",
    "plans.pay",
    "plans.lifetimes",
    "plans.skills",
    "plans.roles",
    "streaming",
    "models",
)

RESPONSE_STREAMS = {
    "master": postings.live_master,
    "fetch-health": figures.live_fetch_health,
}
OBSERVATION_STREAMS = {
    "clean": lambda stream, ws: postings.live_clean_table(stream, ws.master.read(), ws),
    "monthly-report": lambda stream, ws: figures.live_monthly_report(
        stream, ws.master.read(), ws
    ),
    "newcomers": lambda stream, ws: postings.live_new_postings(
        stream, ws.master.read(), ws
    ),
    "pay-alerts": lambda stream, ws: postings.live_pay_alerts(
        stream, analysis.read_timeframe_report(ws), ws
    ),
    "pay-changes": postings.live_pay_changes,
    "daily-activity": figures.live_daily_activity,
}

EXPORTS = {
    "master": lambda ws: ws.export("master", ws.master.read(), MASTER_CSV),
    "clean": lambda ws: cleaning.export_clean_table(ws, best_paid_first=True),
    "report": lambda ws: ws.exports("timeframe_report").location(),
    "monthly-report": lambda ws: analysis.export_monthly_report(
        analysis.get_layer_table(ws, "gold.monthly_output").read(), ws
    ),
}

# Maximum number of rows to print when a result is shown instead of written.
MAX_DISPLAY_ROWS = 40


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes a Spark session and a directory of input tables."""
    modules = (
        importlib.import_module(f"firstrung.{package}.queries")
        for package in QUERY_PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("firstrung").setLevel(logging.INFO)
    try:
        args.run(args)
    except (FileNotFoundError, FileExistsError) as exc:
        raise SystemExit(str(exc)) from None


def _refresh(args: argparse.Namespace) -> None:
    """Ingest landed responses, clean, rebuild the layers and export the report."""
    workspace = _get_workspace(args)
    seed = _read_table(args.seed, MASTER_CSV, args)
    full_refresh(
        _read_responses(args),
        workspace,
        args.stamp,
        args.as_of,
        seed,
        _build_cleaning_rules(args),
    )
    print(EXPORTS["report"](workspace))


def _ingest(args: argparse.Namespace) -> None:
    """Validate landed responses, archive each batch and upsert the master."""
    ingest.ingest_responses(
        _read_responses(args),
        _get_workspace(args),
        _read_table(args.seed, MASTER_CSV, args),
    )


def _ingest_csv(args: argparse.Namespace) -> None:
    """Upsert a directory of CSV files into the master and quarantine invalid records."""
    files = read_batch_folder(_get_spark(), args.folder, "*.csv")
    ingest.ingest_files(
        files,
        _get_workspace(args),
        _read_table(args.seed, MASTER_CSV, args),
        _build_csv_options(args),
    )


def _load_csv(args: argparse.Namespace) -> None:
    """Read a directory of CSV files of any layout as one table, with inferred types."""
    files = read_batch_folder(_get_spark(), args.folder, "*.csv")
    _write_or_show(
        csv_types.typed_table(files, csv_types.infer_column_types(files)), args
    )


def _takedown(args: argparse.Namespace) -> None:
    """Remove confirmed scams from the saved tables, blocklist them and republish the report."""
    summary = take_down(
        _get_spark().read.schema(schemas.REVIEW).parquet(args.reviews),
        _get_workspace(args),
        args.as_of,
    )
    _write_or_show(summary.filter("blocking_review_id IS NOT NULL"), args)


def _restore(args: argparse.Namespace) -> None:
    """Create the master from a directory of archived batch CSV files."""
    ingest.restore_master(
        read_batch_folder(_get_spark(), args.folder), _get_workspace(args)
    )


def _clean(args: argparse.Namespace) -> None:
    """Snapshot the clean table and rebuild it from the master."""
    workspace = _get_workspace(args)
    cleaning.refresh_clean_table(
        workspace.master.read(), workspace, args.stamp, _build_cleaning_rules(args)
    )


def _analyse(args: argparse.Namespace) -> None:
    """Rebuild the bronze, silver and gold tables and export the report."""
    workspace = _get_workspace(args)
    clean_df = (
        _read_table(args.rows, CLEAN_CSV, args) if args.rows else workspace.clean.read()
    )
    analysis.analyse(clean_df, workspace, args.as_of)
    print(EXPORTS["report"](workspace))


def _export(args: argparse.Namespace) -> None:
    """Export a dataset as CSV and print the output directory."""
    print(EXPORTS[args.dataset](_get_workspace(args)))


def _leaderboards(args: argparse.Namespace) -> None:
    """Show the highest-paying roles in the exported report."""
    _write_or_show(
        leaderboards(
            analysis.read_timeframe_report(_get_workspace(args)),
            args.as_of,
            args.timeframe,
        ),
        args,
    )


def _sql(args: argparse.Namespace) -> None:
    """Run a SQL statement on the layer tables."""
    analysis.register_layers(_get_workspace(args))
    _write_or_show(_get_spark().sql(args.statement), args)


def _stream(args: argparse.Namespace) -> None:
    """Stream files from a landing directory into a live table."""
    schema = schemas.RESPONSE if args.table in RESPONSE_STREAMS else schemas.OBSERVATION
    stream = read_landing_stream(
        _get_spark(), args.landing, schema, args.format, args.files_per_delivery
    )
    live_table = {**RESPONSE_STREAMS, **OBSERVATION_STREAMS}[args.table](
        stream, _get_workspace(args)
    )
    live_table.start(args.every).awaitTermination()


def _query(args: argparse.Namespace) -> None:
    """Run a named query on a directory of input tables."""
    query = get_named_queries()[args.name]
    options = {
        name: value
        for name, value in (("root", args.root), ("as_of", args.as_of))
        if value
    }
    if unsupported := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' or '.join(sorted(unsupported))}")
    _write_or_show(query(_get_spark(), args.data, **options), args)


def _superseded(args: argparse.Namespace) -> None:
    """List the old versions that may be expired once no job is reading them."""
    for path in _get_workspace(args).superseded():
        print(path)


def _list(args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:28}{inspect.getdoc(query)}")


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_workspace(args: argparse.Namespace) -> Workspace:
    return Workspace(_get_spark(), args.root, getattr(args, "buckets", None))


def _read_responses(args: argparse.Namespace) -> DataFrame:
    return (
        _get_spark()
        .read.schema(schemas.RESPONSE)
        .format(args.format)
        .load(args.landing)
    )


def _build_cleaning_rules(args: argparse.Namespace) -> CleaningRules:
    return CleaningRules(date_formats=tuple(args.date_format))


def _build_csv_options(args: argparse.Namespace) -> CsvOptions:
    return CsvOptions(
        args.by_name,
        (*(MISSING_TOKENS if args.usual_null_tokens else ()), *args.null_token),
    )


def _read_table(
    path: str | None, layout: CsvLayout, args: argparse.Namespace
) -> DataFrame | None:
    """Read an optional input table: as CSV with ``layout`` if the path ends in .csv, otherwise as Parquet."""
    if path is None:
        return None
    if path.endswith(".csv"):
        # Multiline CSV files are not splittable, so stage the result to parse the file only once.
        return layout.with_lists(
            stage(layout.read(_get_spark(), path, _build_csv_options(args)))
        )
    return _get_spark().read.parquet(path)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_option_parser(*names: str, **kwargs) -> argparse.ArgumentParser:
    """Build a single-argument parent parser that several commands can share."""
    parent = argparse.ArgumentParser(add_help=False)
    parent.add_argument(*names, **kwargs)
    return parent


def _build_parser() -> argparse.ArgumentParser:
    root = _build_option_parser("--root", required=True, help="the workspace folder")
    landing = _build_option_parser(
        "--landing", required=True, help="the folder where input files land"
    )
    file_format = _build_option_parser(
        "--format", choices=("parquet", "json"), default="parquet", help="their format"
    )
    seed = _build_option_parser(
        "--seed",
        help="a master, as Parquet or .csv, to start from if the workspace has none",
    )
    buckets = _build_option_parser(
        "--buckets",
        type=int,
        help="store tables updated by uuid in this many hash buckets",
    )
    timestamp = _build_option_parser(
        "--stamp",
        type=checked_stamp,
        default=current_timestamp_string(),
        help="the run's yyyy-MM-dd_HH-mm-ss",
    )
    as_of = _build_option_parser(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the reporting date",
    )
    output = _build_option_parser(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    date_formats = _build_option_parser(
        "--date-format",
        type=checked_date_format,
        action="append",
        default=[],
        help="a further one, as dd/MM/yyyy",
    )
    csv_options = [
        _build_option_parser(
            "--by-name",
            action="store_true",
            help="match CSV columns by their header, in any order",
        ),
        _build_option_parser(
            "--usual-null-tokens",
            action="store_true",
            help="read N/A, NA, null and the like in CSV as missing",
        ),
        _build_option_parser(
            "--null-token",
            action="append",
            default=[],
            help="read this CSV field as missing",
        ),
    ]
    csv_dir = _build_option_parser("folder", help="the folder of CSV files")
    commands = {
        _refresh: [
            root,
            landing,
            file_format,
            seed,
            buckets,
            timestamp,
            as_of,
            date_formats,
            *csv_options,
        ],
        _ingest: [root, landing, file_format, seed, buckets, *csv_options],
        _ingest_csv: [root, csv_dir, seed, buckets, *csv_options],
        _load_csv: [csv_dir, output],
        _takedown: [
            root,
            as_of,
            output,
            _build_option_parser(
                "--reviews", required=True, help="all moderators' reviews"
            ),
        ],
        _restore: [
            root,
            buckets,
            _build_option_parser(
                "folder", help="the folder of batch_<stamp>.csv files"
            ),
        ],
        _clean: [root, timestamp, date_formats],
        _analyse: [
            root,
            as_of,
            *csv_options,
            _build_option_parser(
                "--rows", help="clean rows, as Parquet or .csv, to use instead"
            ),
        ],
        _export: [root, _build_option_parser("dataset", choices=EXPORTS)],
        _leaderboards: [
            root,
            as_of,
            output,
            _build_option_parser("--timeframe", help="only this timeframe"),
        ],
        _sql: [root, output, _build_option_parser("statement")],
        _stream: [
            root,
            landing,
            file_format,
            buckets,
            _build_option_parser(
                "table", choices=[*RESPONSE_STREAMS, *OBSERVATION_STREAMS]
            ),
            _build_option_parser(
                "--every",
                help='keep running and look for files at this interval, such as "5 minutes"',
            ),
            _build_option_parser(
                "--files-per-delivery", type=int, help="the most files to take at once"
            ),
        ],
        _query: [
            _build_option_parser("name", choices=get_named_queries(), metavar="name"),
            _build_option_parser(
                "--data", required=True, help="the folder of input tables"
            ),
            _build_option_parser(
                "--root", help="the workspace folder, for queries that save something"
            ),
            _build_option_parser(
                "--as-of",
                type=date.fromisoformat,
                help="the reporting date, for queries that have one",
            ),
            output,
        ],
        _superseded: [root],
        _list: [],
    }
    parser = argparse.ArgumentParser(
        prog="firstrung", description="Junior job-market analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in commands.items():
        name = handler.__name__.removeprefix("_").replace("_", "-")
        subparsers.add_parser(
            name, parents=options, help=handler.__doc__, description=handler.__doc__
        ).set_defaults(run=handler)
    return parser
