"""Run the reports, jobs and streams from the command line."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from fleetgauge.catalog import REPORTS, STREAMS, REPORT_MODULES, discover_reports
from fleetgauge.errors import LoadError, SourceError, StoreError
from fleetgauge.fleet import Fleet
from fleetgauge.jobs import backfill, compute, current, daily, history, lake, storage
from fleetgauge.schemas import HOST_FILE_SCHEMA, SCHEMAS_BY_SYSTEM, VM_FILE_SCHEMA
from fleetgauge.session import build_session
from fleetgauge.sinks.jdbc import JdbcTarget
from fleetgauge.sinks.reload import StoreTarget, Target
from fleetgauge.sinks.store import Store, Table
from fleetgauge.sources.bulk import read_bulk
from fleetgauge.sources.delimited import DEFAULT_FORMAT, SEPARATORS, read_delimited
from fleetgauge.sources.lake import read_lake
from fleetgauge.sources.settings import Settings
from fleetgauge.sources.stored import run_query_file
from fleetgauge.streaming.runner import (
    DEFAULT_BATCH_BYTES,
    read_landing_stream,
    start_stream,
)

_LAYOUTS = {"hosts": HOST_FILE_SCHEMA, "vms": VM_FILE_SCHEMA}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.run(args)
    except (SourceError, StoreError, LoadError) as error:
        print(f"fleetgauge: {error}", file=sys.stderr)
        return 1
    return 0


def _list(args: argparse.Namespace) -> None:
    """List the reports."""
    lines = []
    for subject, module in REPORT_MODULES.items():
        lines += [
            subject,
            *(
                f"  {name:<30}{report.__doc__}"
                for name, report in discover_reports(module).items()
            ),
        ]
    sys.stdout.write("\n".join(lines) + "\n")


def _report(args: argparse.Namespace) -> None:
    """Run one report."""
    _output_result(REPORTS[args.name](build_session(), args.sources), args.name, args)


def _extract(args: argparse.Namespace) -> None:
    """Run the query in a SQL file on one source system."""
    _output_result(
        run_query_file(
            _open_fleet(args).source(args.system), args.file, args.split_column
        ),
        "extract",
        args,
    )


def _read(args: argparse.Namespace) -> None:
    """Read delimited files of any size and layout as one table, with inferred types."""
    scan = read_delimited(build_session(), args.path, args.input_format)
    _output_result(scan.rows, "rows", args)
    if refused := scan.rejects.count():
        print(
            f"fleetgauge: {refused} records were refused; see rejects", file=sys.stderr
        )
    if refused or args.output:
        _output_result(scan.rejects, "rejects", args)


def _daily(args: argparse.Namespace) -> None:
    """Publish the compute and storage outputs at fixed paths, for readers outside this library."""
    daily.run_daily_job(_open_fleet(args), args.output, args.run_date)


def _compute(args: argparse.Namespace) -> None:
    """Publish the capacity report with its audit, cleaned feed, feed quarantine and tag export."""
    compute.run_compute_job(_open_fleet(args), args.output, args.run_date)


def _feed(args: argparse.Namespace) -> None:
    """Publish only the cleaned feed and its quarantine."""
    compute.run_feed_job(_open_fleet(args), args.output)


def _storage(args: argparse.Namespace) -> None:
    """Stage the cluster storage report as CSV and reload the reporting table from it."""
    if args.load_only:
        storage.load_staged_report(Store(build_session(), args.staging), _target(args))
    else:
        storage.run_storage_job(
            _open_fleet(args), args.staging, _target(args), args.run_date
        )


def _backfill(args: argparse.Namespace) -> None:
    """Rebuild the cluster storage report for past snapshots."""
    limits = (args.first_day, args.last_day, args.days_per_commit, args.max_commits)
    print(
        f"{len(backfill.run_backfill(_open_fleet(args), args.output, *limits))} days written"
    )


def _history(args: argparse.Namespace) -> None:
    """Replace the table of allocations with validity intervals."""
    history.run_history_job(_open_fleet(args), args.output)


def _merge(args: argparse.Namespace) -> None:
    """Merge the warehouse's facts into the table of newest figures."""
    current.run_merge_job(_open_fleet(args), args.output, args.batches, args.since)


def _lake(args: argparse.Namespace) -> None:
    """Import delimited files, with a list of the files and records that are refused."""
    lake.run_lake_import(
        read_lake(build_session(), args.path, args.format, _LAYOUTS.get(args.layout)),
        args.output,
    )


def _bulk(args: argparse.Namespace) -> None:
    """Import one large delimited file in parallel, with a list of the lines that are refused."""
    lake.run_lake_import(
        read_bulk(build_session(), args.path, args.format, _LAYOUTS.get(args.layout)),
        args.output,
    )


def _stream(args: argparse.Namespace) -> None:
    """Keep a table up to date from Parquet files that land in a folder."""
    job, fleet = STREAMS[args.name], _open_fleet(args)
    arrivals = read_landing_stream(
        fleet.spark, job.arriving, args.landing, args.batch_bytes
    )
    start_stream(
        job, arrivals, fleet, args.output, args.interval, args.landing
    ).awaitTermination()


def _tables(args: argparse.Namespace) -> None:
    """Show where the current files of each published table are."""
    snapshot = _open_published_store(args).snapshot()
    for name in snapshot.names():
        for folder in snapshot.folders(name):
            print(f"{name}\t{folder}")


def _superseded(args: argparse.Namespace) -> None:
    """List the data folders that no published table uses any more."""
    for folder in _open_published_store(args).superseded_folders():
        print(folder)


def _compact(args: argparse.Namespace) -> None:
    """Gather a table's many small appends into few files. Stop its stream first."""
    with _open_published_store(args).transaction() as change:
        change.compact(args.table)


def _open_fleet(args: argparse.Namespace) -> Fleet:
    return Fleet.open(build_session(), args.sources)


def _open_published_store(args: argparse.Namespace) -> Store:
    store = Store(build_session(), args.folder)
    if not store.version():
        raise StoreError(f"Nothing has been published in {args.folder}")
    return store


def _target(args: argparse.Namespace) -> Target:
    if args.target_folder:
        return StoreTarget(
            Store(build_session(), args.target_folder), storage.REPORT_NAME
        )
    database = Settings(args.sources).database(build_session(), "reporting")
    return JdbcTarget(database, args.target_table)


def _output_result(rows: DataFrame, name: str, args: argparse.Namespace) -> None:
    if not args.output:
        rows.show(truncate=False)
        return
    with Store(rows.sparkSession, args.output).transaction() as change:
        change.replace(Table(name, file_format=args.format), rows)
    print(*change.folders(name))


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError(
            f"expected a whole number above 0, not {text!r}"
        )
    return int(text)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetgauge", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[argparse.Namespace], None], *parents: argparse.ArgumentParser
    ):
        name = run.__name__.lstrip("_")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    reads, writes, delivers, dated, published = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    reads.add_argument(
        "--sources",
        required=True,
        help="a settings file (.ini) or a folder of Parquet tables",
    )
    writes.add_argument("--output", required=True, help="the folder to publish in")
    delivers.add_argument(
        "--output", help="the folder to publish in; without it the first rows are shown"
    )
    delivers.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    dated.add_argument(
        "--run-date", type=date.fromisoformat, help="YYYY-MM-DD; today by default"
    )
    published.add_argument("folder", help="a folder that a job has published in")

    command(_list)
    command(_report, reads, delivers).add_argument(
        "name", choices=REPORTS, metavar="NAME", help="see 'list'"
    )
    extract = command(_extract, reads, delivers)
    extract.add_argument("system", choices=SCHEMAS_BY_SYSTEM)
    extract.add_argument("file")
    extract.add_argument(
        "--split-column", help="a result column on which to divide a database read"
    )
    read = command(_read, delivers)
    read.add_argument("path", help="a file, a folder or a glob pattern")
    read.add_argument("--input-format", choices=SEPARATORS, default=DEFAULT_FORMAT)

    command(_daily, reads, writes, dated)
    command(_compute, reads, writes, dated)
    command(_feed, reads, writes)
    reload = command(_storage, reads, dated)
    reload.add_argument("--staging", required=True, help="the folder for the CSV files")
    reload.add_argument(
        "--load-only",
        action="store_true",
        help="load the files that are already staged",
    )
    target = reload.add_mutually_exclusive_group(required=True)
    target.add_argument(
        "--target-folder", help="keep the table as Parquet in this folder"
    )
    target.add_argument(
        "--target-table",
        help="a table in the database of the settings' [reporting] section",
    )

    days = command(_backfill, reads, writes)
    days.add_argument("--first-day", type=date.fromisoformat, default=date.min)
    days.add_argument("--last-day", type=date.fromisoformat, default=date.max)
    days.add_argument(
        "--days-per-commit", type=_positive, default=backfill.DAYS_PER_COMMIT
    )
    days.add_argument(
        "--max-commits", type=_positive, help="stop early; the next run carries on"
    )
    command(_history, reads, writes)
    merge = command(_merge, reads, writes)
    merge.add_argument("--batches", type=_positive, default=current.DEFAULT_BATCHES)
    merge.add_argument(
        "--since",
        type=date.fromisoformat,
        help="only facts loaded on or after this UTC day",
    )

    for importer, takes in (
        (_lake, "a file, a folder or a glob pattern"),
        (_bulk, "a file with one record per line"),
    ):
        files = command(importer, writes)
        files.add_argument("path", help=takes)
        files.add_argument("--format", choices=SEPARATORS, default=DEFAULT_FORMAT)
        files.add_argument("--layout", choices=_LAYOUTS, help="inferred by default")
    stream = command(_stream, reads, writes)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="the folder in which new files arrive"
    )
    stream.add_argument(
        "--interval",
        help="such as '5 minutes'; without it the stream stops once caught up",
    )
    stream.add_argument(
        "--batch-bytes",
        type=_positive,
        default=DEFAULT_BATCH_BYTES,
        help="input per micro-batch",
    )

    command(_tables, published)
    command(_superseded, published)
    command(_compact, published).add_argument("table")
    return parser
