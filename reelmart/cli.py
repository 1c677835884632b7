"""Run the warehouse's jobs, streams and queries from the command line."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from reelmart.jobs.dashboard import Dashboard
from reelmart.jobs.serving import CHARTS, serve_report
from reelmart.jobs.warehouse import Warehouse
from reelmart.operators.merge import compact
from reelmart.plans.catalog import discover_queries
from reelmart.plans.export import LAYERS, Scope
from reelmart.reports.selection import Selection
from reelmart.schemas import METADATA_LOADS
from reelmart.session import build_session
from reelmart.sources.loads import LoadTable
from reelmart.sources.run_log import job_states
from reelmart.sources.stored import StoredTable
from reelmart.sources.swap import SwappedFolder
from reelmart.streaming import lookups, revenues
from reelmart.streaming.file_stream import FileStream

_STREAMS = {
    "feed": revenues.ingest_feed,
    "revenues": revenues.upsert_revenues,
    "daily-revenue": revenues.track_daily_revenue,
    "new-titles": lookups.queue_new_titles,
    "metadata": lookups.upsert_metadata,
    "quota": lookups.track_quota,
}

# How a query parameter is read from the command line, by the type of its default.
_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    bool: json.loads,
    tuple: json.loads,
}


def _build_warehouse(options: Namespace) -> Warehouse:
    overrides = (
        json.loads(options.settings.read_text("utf-8")) if options.settings else {}
    )
    return Warehouse(build_session(), options.root, overrides)


def _build_selection(options: Namespace) -> Selection:
    return Selection(*(getattr(options, field.name) for field in fields(Selection)))


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=60)


def _run(options: Namespace) -> None:
    """Run the given jobs, or all of them in dependency order."""
    print(json.dumps(_build_warehouse(options).run(*options.jobs), indent=2))


def _withdraw(options: Namespace) -> None:
    """Take one bad load out of silver and gold for good, and show what changed."""
    _write_or_show(
        _build_warehouse(options).withdraw(options.stamp, options.job), options
    )


def _status(options: Namespace) -> None:
    """Show each job's last run, last success and watermark."""
    _write_or_show(
        job_states(_build_warehouse(options).log.read()).orderBy("job_id"), options
    )


def _reconcile(options: Namespace) -> None:
    """Show the rows, titles and revenue of every table."""
    _write_or_show(_build_warehouse(options).reconcile(), options)


def _table(options: Namespace) -> None:
    """Show the table that a job writes, or copy it elsewhere."""
    _write_or_show(_build_warehouse(options).read(options.job), options)


def _superseded(options: Namespace) -> None:
    """List the folders that stored tables or dashboards no longer use."""
    for table in options.tables:
        for folder in SwappedFolder(build_session(), table).superseded():
            print(folder)


def _compact(options: Namespace) -> None:
    """Rewrite merged tables into few files, after many small batches."""
    for table in options.tables:
        print(f"{table}: {compact(StoredTable(build_session(), table))} rows")


def _dashboard(options: Namespace) -> None:
    """Store every dashboard report for one selection, and show the headline figures."""
    warehouse = _build_warehouse(options)
    dashboard = Dashboard(
        warehouse.spark, options.target or f"{warehouse.root}/dashboard"
    )
    dashboard.refresh(warehouse.star(), _build_selection(options))
    dashboard.reports()["kpi_summary"].show(vertical=True)


def _report(options: Namespace) -> None:
    """Compute one dashboard report from the stored gold tables alone."""
    rows = serve_report(
        build_session(), options.gold, options.name, _build_selection(options)
    )
    _write_or_show(rows, options)


def _stream(options: Namespace) -> None:
    """Keep a table current from a folder of arriving files."""
    spark = build_session()
    files = FileStream(*(getattr(options, field.name) for field in fields(FileStream)))
    arguments = [spark, files, options.target]
    if options.name == "new-titles":
        if not options.metadata:
            raise SystemExit("the new-titles stream needs --metadata")
        arguments.append(LoadTable(spark, options.metadata, METADATA_LOADS).read())
    _STREAMS[options.name](*arguments).awaitTermination()


def _query(options: Namespace) -> None:
    """Run a ready-made query over a warehouse or a folder of landed tables."""
    query = discover_queries()[options.name]
    parameters = inspect.signature(query).parameters
    defaults = {
        name: one.default
        for name, one in parameters.items()
        if one.default is not one.empty
    }
    if "scope" in parameters:
        defaults |= dict.fromkeys(Scope.__annotations__)
    arguments = {"layer": options.layer} if options.layer else {}
    for assignment in options.set:
        name, _, text = assignment.partition("=")
        arguments[name] = _PARSERS.get(type(defaults.get(name)), str)(text)
    if _build_selection(options) != Selection():
        arguments["selection"] = _build_selection(options)
    if arguments.keys() - defaults.keys():
        raise SystemExit(
            f"{options.name} takes only these parameters: {list(defaults)}"
        )
    _write_or_show(query(build_session(), options.data_dir, **arguments), options)


def _queries(_: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name:28} {query.__doc__.splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    warehouse = ArgumentParser(add_help=False)
    warehouse.add_argument("root", help="the warehouse's folder or URI")
    warehouse.add_argument(
        "--settings", type=Path, help="a JSON file of settings by job id"
    )
    result = ArgumentParser(add_help=False)
    result.add_argument("--rows", type=int, default=20, help="how many rows to show")
    result.add_argument(
        "--output", help="write all rows to this new Parquet folder instead"
    )
    filters = ArgumentParser(add_help=False)
    filters.add_argument("--enriched-only", action="store_true")
    filters.add_argument("--first-day", type=date.fromisoformat)
    filters.add_argument("--last-day", type=date.fromisoformat)
    filters.add_argument("--distributor")
    filters.add_argument("--genre")

    parser = ArgumentParser("reelmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        name = action.__name__.lstrip("_")
        purpose = action.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(action=action)
        return added

    command(_run, warehouse).add_argument("jobs", nargs="*", metavar="JOB")
    command(_status, warehouse, result)
    command(_reconcile, warehouse, result)
    command(_table, warehouse, result).add_argument("job")
    command(_superseded).add_argument("tables", nargs="+", metavar="TABLE")
    command(_compact).add_argument("tables", nargs="+", metavar="TABLE")

    withdraw = command(_withdraw, warehouse, result)
    withdraw.add_argument("stamp", type=int, help="the load's time in epoch seconds")
    withdraw.add_argument(
        "--job", default="silver_revenues", help="the job that merged the load"
    )

    dashboard = command(_dashboard, warehouse, filters)
    dashboard.add_argument(
        "--target", help="where to store the reports; ROOT/dashboard by default"
    )

    report = command(_report, result, filters)
    report.add_argument("gold", help="the folder of the gold tables, usually ROOT/gold")
    report.add_argument("name", choices=CHARTS, metavar="NAME")

    stream = command(_stream)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument("source")
    stream.add_argument("target")
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--interval", help="keep running, with batches such as '5 minutes' apart"
    )
    stream.add_argument("--metadata", help="for new-titles, the bronze metadata table")

    query = command(_query, result, filters)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("data_dir")
    query.add_argument(
        "--layer", choices=LAYERS, help="by default silver if stored, else bronze"
    )
    query.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    command(_queries)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command line and carry out its command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.action(options)
