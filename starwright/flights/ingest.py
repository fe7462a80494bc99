"""Ingest ticket CSV files that may contain malformed lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.flights.schema import TICKET_COLUMNS
from starwright.functions.missing import MISSING_MARKERS
from starwright.operators.reshaping import union_all
from starwright.sources.csv_files import read_header_columns, read_lines, split_lines
from starwright.sources.scratch import new_scratch_path, staging_area
from starwright.sources.store import TableStore, publish_tables
from starwright.sources.tables import read_table, repartition_small_input

STAGING_TABLE = "staged_tickets"
BAD_LINES_TABLE = "bad_lines"


def select_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that were successfully parsed into ticket columns."""
    return records.filter(F.isnull("bad_line")).drop("bad_line")


def select_malformed_lines(records: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their source file name."""
    return records.filter(F.isnotnull("bad_line")).select("file_name", "bad_line")


def read_ticket_files(
    spark: SparkSession,
    input_path: str,
    missing_markers: Sequence[str] = MISSING_MARKERS,
    *,
    whole_paths: bool = False,
) -> DataFrame:
    """Read a folder of CSV files with headers, returning one record per line, including malformed lines.

    Columns may be in any order and extra columns are allowed, as long as all files have the same header.
    """
    header = read_header_columns(spark, input_path, TICKET_COLUMNS)
    column_names = [
        name if name in TICKET_COLUMNS else f"unused_{position}"
        for position, name in enumerate(header)
    ]
    lines = read_lines(spark, input_path, whole_paths=whole_paths)
    return split_lines(lines, column_names, missing_markers).select(
        "file_name", "bad_line", *TICKET_COLUMNS
    )


def stage_records(records: DataFrame, output: str) -> TableStore:
    """Write valid records to a staging table of string columns, and malformed lines to a quarantine table."""
    with staging_area(records.sparkSession) as stage:
        staged = stage(records)
        return publish_tables(
            records.sparkSession,
            output,
            {
                STAGING_TABLE: select_valid_records(staged),
                BAD_LINES_TABLE: select_malformed_lines(staged),
            },
        )


def ingest_files(
    spark: SparkSession,
    input_path: str,
    output: str,
    missing_markers: Sequence[str] = MISSING_MARKERS,
) -> TableStore:
    """Read a folder of CSV files with headers and stage their records."""
    return stage_records(read_ticket_files(spark, input_path, missing_markers), output)


def read_ticket_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw CSV lines in the folder's ``ticket_lines`` table, skipping each file's header."""
    lines = read_table(
        spark, folder, "ticket_lines", ("line_id", "file_name", "line_no", "line_text")
    )
    return repartition_small_input(lines, "line_id").filter("line_no != 1")


def ingest_ticket_lines(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    missing_markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Ingest the folder's ticket lines and return the union of the quarantine and staging tables."""
    records = split_lines(
        read_ticket_lines(spark, folder), TICKET_COLUMNS, missing_markers
    )
    store = stage_records(records, output or new_scratch_path(spark, "ingest"))
    return union_all([store.read(BAD_LINES_TABLE), store.read(STAGING_TABLE)])
