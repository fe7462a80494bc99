"""Command-line interface for schedulable jobs. Locations can be any path accessible to Spark."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starwright.customers.cleaning import clean_customer_files
from starwright.flights import (
    daily_summary,
    dashboard,
    ingest,
    loading,
    reports,
    upkeep,
    warehouse_audits,
)
from starwright.flights.database import append_to_database
from starwright.flights.database_load import load_files_into_database
from starwright.flights.schema import DATE_ROLES, open_warehouse
from starwright.flights.slicers import Slicers
from starwright.functions.missing import MISSING_MARKERS
from starwright.models import delay_risk, demand, segments, ticket_price
from starwright.models import postings as posting_models
from starwright.models.training import EVALUATION
from starwright.operators.categories import SYNONYM_COLUMNS
from starwright.plans.catalog import register_database
from starwright.plans.maintenance import compact, deduplicate_members
from starwright.plans.warehouse import Warehouse
from starwright.postings.cleaning import CLEANED_TABLE, clean_posting_files
from starwright.postings.dashboard import refresh_from_star
from starwright.postings.star import append_postings, load_postings
from starwright.session import build_session
from starwright.sources.csv_files import read_csv
from starwright.sources.jdbc import Database
from starwright.sources.store import TableStore
from starwright.sources.tables import create_literal_df, string_schema
from starwright.streaming import deduplication, kpis, lateness, unknown_members
from starwright.streaming.loading import start_warehouse_load
from starwright.streaming.runtime import read_ticket_stream

MAX_DISPLAY_ROWS = 100

STREAMS = {
    "load": start_warehouse_load,
    "monthly-kpis": kpis.start_monthly_kpis,
    "delay-windows": kpis.start_delay_windows,
    "deduplicate": deduplication.start_deduplication,
    "lateness": lateness.start_lateness_watch,
    "unknown-members": unknown_members.start_member_watch,
}

# Maps each model to its training function and summary table.
MODELS = {
    "delay-risk": (delay_risk.delay_risk, EVALUATION),
    "ticket-price": (ticket_price.expected_fares, EVALUATION),
    "demand": (demand.destination_demand, EVALUATION),
    "segments": (segments.passenger_segments, segments.CENTROIDS_TABLE),
    "salary": (posting_models.expected_salaries, EVALUATION),
    "displacement-risk": (posting_models.displacement_ratings, EVALUATION),
}


def _build_load_report(warehouse: Warehouse, args: Namespace) -> list[DataFrame]:
    if args.database:
        register_database(warehouse, args.database)
    return [reports.table_row_counts(warehouse.spark, warehouse)]


def _ingest(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Ingest ticket CSV files into a staging table and quarantine malformed lines."""
    return [
        ingest.ingest_files(spark, args.files, args.output, args.markers).read(
            ingest.BAD_LINES_TABLE
        )
    ]


def _load_tickets(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Load CSV files with the 24 ticket columns into a warehouse."""
    return _build_load_report(
        loading.load_ticket_files(spark, args.files, args.warehouse), args
    )


def _load_deliveries(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Load ticket CSV files that include row_id, batch_no and received_at, and write an audit copy."""
    options = {
        "strict": args.strict,
        "multiline": args.multiline,
        "audit_output": args.audit_output,
    }
    return _build_load_report(
        loading.load_delivery_files(spark, args.files, args.warehouse, **options), args
    )


def _load_pending(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Incrementally load new batches from a folder's raw_flights table into the warehouse."""
    return _build_load_report(
        loading.build_warehouse(spark, args.folder, args.warehouse), args
    )


def _repair(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Deduplicate dimension rows by natural key and update the fact table's foreign keys."""
    return _build_load_report(
        deduplicate_members(open_warehouse(spark, args.warehouse), args.output), args
    )


def _compact(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Compact tables fragmented by many small loads."""
    return _build_load_report(compact(open_warehouse(spark, args.warehouse)), args)


def _correct(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Correct departure times in the fact table from CSV files with row_id and likely_departure."""
    corrections_df = read_csv(spark, args.files, upkeep.CORRECTION_SCHEMA)
    return _build_load_report(
        upkeep.correct_departures(spark, args.warehouse, corrections_df), args
    )


def _archive(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Move facts with a departure before the given year, and their dimension rows, to an archive warehouse."""
    active_warehouse, _ = upkeep.archive_years(
        spark, args.warehouse, args.archive, int(args.year)
    )
    return _build_load_report(active_warehouse, args)


def _superseded(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """List output folders that the latest revision no longer references."""
    print(*TableStore.open(spark, args.output).superseded_folders(), sep="\n")
    return []


def _check(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Audit all primary, natural and foreign keys."""
    warehouse = open_warehouse(spark, args.warehouse)
    uniqueness_df = warehouse_audits.check_unique_keys(spark, warehouse, args.output)
    return [uniqueness_df, warehouse_audits.check_foreign_keys(spark, warehouse)]


def _reports(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Publish the standard reports and listings."""
    return [
        reports.publish_reports(spark, args.warehouse, args.output).orderBy(
            "report", "place"
        )
    ]


def _dashboard(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Refresh the flight dashboard with the given slicers, optionally loading a batch first."""
    slicers = Slicers(
        args.airlines,
        args.destinations,
        args.months,
        args.year,
        DATE_ROLES[args.date_role],
    )
    if args.load:
        return [
            dashboard.deliver_to_dashboard(
                spark, args.load, args.warehouse, args.output, slicers
            )
        ]
    return [
        dashboard.refresh_dashboard(
            spark, args.warehouse, args.output, slicers
        ).orderBy("visual", "label")
    ]


def _summary(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Merge newly loaded facts into the daily summary."""
    return [
        daily_summary.build_daily_summary(spark, args.warehouse, args.output).orderBy(
            "fecha", ascending=False
        )
    ]


def _sql(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Run a Spark SQL query on a warehouse's tables."""
    return [open_warehouse(spark, args.warehouse).sql(args.query)]


def _export(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Append a warehouse to a SQL database over JDBC."""
    return [
        append_to_database(
            open_warehouse(spark, args.warehouse),
            _database_from_args(args),
            sized=args.sized,
        )
    ]


def _load_database(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Load ticket CSV files with row ids into an empty SQL database that generates the surrogate keys."""
    options = {"strict": args.strict, "multiline": args.multiline}
    return [
        load_files_into_database(
            spark, args.files, _database_from_args(args), args.output, **options
        )
    ]


def _database_from_args(args: Namespace) -> Database:
    return Database(
        args.url, json.loads(args.properties.read_text()) if args.properties else {}
    )


def _customers(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Clean customer CSV files and preview five rows before and after cleaning."""
    store = clean_customer_files(
        spark, args.files, args.output, multiline=args.multiline
    )
    return [store.read("preview_before"), store.read("preview_after")]


def _postings(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Clean job-posting CSV files, load them into a star schema and refresh its dashboard."""
    schema = string_schema(SYNONYM_COLUMNS)
    synonyms_df = (
        read_csv(spark, args.synonyms, schema)
        if args.synonyms
        else create_literal_df(spark, [], schema)
    )
    postings_df = clean_posting_files(
        spark, args.files, synonyms_df, f"{args.output}/cleaned"
    ).read(CLEANED_TABLE)
    warehouse = (append_postings if args.append else load_postings)(
        postings_df, f"{args.output}/star"
    )
    return [
        refresh_from_star(warehouse, f"{args.output}/dashboard").orderBy(
            "visual", "label"
        )
    ]


def _stream(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Run a streaming job on a folder of incoming ticket files."""
    options = {"interval": args.interval}
    if args.job == "unknown-members":
        options["warehouse"] = open_warehouse(spark, args.warehouse)
    tickets_df = read_ticket_stream(spark, args.inbox, file_format=args.format)
    STREAMS[args.job](tickets_df, args.output, **options).awaitTermination()
    return []


def _train(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Train a model on a flight warehouse or a folder of postings."""
    train, summary_table = MODELS[args.model]
    train(spark, args.source, args.output)
    return [TableStore.open(spark, args.output).read(summary_table)]


def _show(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Show the first rows of a job's output table."""
    return [TableStore.open(spark, args.output).read(args.table)]


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="starwright", description=__doc__)
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], list[DataFrame]],
        *positional: str,
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for argument in positional:
            command.add_argument(
                argument, choices={"job": STREAMS, "model": MODELS}.get(argument)
            )
        return command

    command = add_command("ingest", _ingest, "files", "output")
    command.add_argument(
        "--markers",
        nargs="*",
        default=MISSING_MARKERS,
        help="the cells that mean no value",
    )

    deliveries_command = add_command(
        "load-deliveries", _load_deliveries, "files", "warehouse"
    )
    database_command = add_command(
        "load-database", _load_database, "files", "url", "output"
    )
    for command in (deliveries_command, database_command):
        command.add_argument(
            "--strict",
            action="store_true",
            help="fail instead of quarantining a ticket",
        )
    deliveries_command.add_argument(
        "--audit-output",
        help="where the cleaned copy goes; by default inside the warehouse",
    )
    for command in (
        deliveries_command,
        add_command("load-tickets", _load_tickets, "files", "warehouse"),
        add_command("load-pending", _load_pending, "folder", "warehouse"),
        add_command("repair", _repair, "warehouse", "output"),
        add_command("compact", _compact, "warehouse"),
        add_command("correct", _correct, "files", "warehouse"),
        add_command("archive", _archive, "warehouse", "archive", "year"),
    ):
        command.add_argument(
            "--database", help="also keep the tables in this database of the catalog"
        )

    add_command("check", _check, "warehouse", "output")
    add_command("reports", _reports, "warehouse", "output")
    add_command("summary", _summary, "warehouse", "output")
    add_command("sql", _sql, "warehouse", "query")

    command = add_command("dashboard", _dashboard, "warehouse", "output")
    command.add_argument("--airlines", nargs="+", metavar="NAME")
    command.add_argument("--destinations", nargs="+", metavar="CODE")
    command.add_argument("--months", nargs=2, type=int, metavar=("FIRST", "LAST"))
    command.add_argument("--year", type=int)
    command.add_argument("--date-role", choices=DATE_ROLES, default="departure")
    command.add_argument(
        "--load", metavar="FILES", help="CSV files of numbered tickets to load first"
    )

    export_command = add_command("export", _export, "warehouse", "url")
    export_command.add_argument(
        "--sized",
        action="store_true",
        help="create text columns with their declared lengths",
    )
    for command in (export_command, database_command):
        command.add_argument(
            "--properties",
            type=Path,
            help="a JSON file of JDBC options, such as user and password",
        )

    for command in (
        deliveries_command,
        database_command,
        add_command("customers", _customers, "files", "output"),
    ):
        command.add_argument(
            "--multiline", action="store_true", help="quoted cells may hold line breaks"
        )

    command = add_command("postings", _postings, "files", "output")
    command.add_argument(
        "--synonyms", help="a CSV file of column_name, spelling and canonical"
    )
    command.add_argument(
        "--append",
        action="store_true",
        help="add to the stored star instead of replacing it",
    )

    command = add_command("stream", _stream, "job", "inbox", "output")
    command.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    command.add_argument(
        "--interval",
        help='such as "1 minute"; without it, take what has arrived and stop',
    )
    command.add_argument(
        "--warehouse",
        default=".",
        help="the warehouse that unknown-members compares with",
    )

    add_command("train", _train, "model", "source", "output")
    add_command("show", _show, "output", "table")
    add_command("superseded", _superseded, "output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of each result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starwright").setLevel(logging.INFO)
    for result_df in args.run(
        SparkSession.getActiveSession() or build_session(args.master), args
    ):
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
