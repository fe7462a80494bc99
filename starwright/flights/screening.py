"""Validate tickets against the warehouse schema, quarantining invalid ones instead of dropping or truncating them.

A ticket is rejected for a malformed price, which would understate revenue if it were loaded as null,
or for a string that exceeds the length limit of its warehouse column.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.errors import DataQualityError
from starwright.flights.cleaning import (
    PRICE_COLUMNS,
    impute_ages,
    fill_defaults,
    has_bad_price,
    parse_columns,
)
from starwright.flights.schema import FLIGHT_STAR, TICKET_COLUMNS, read_tickets
from starwright.functions.missing import is_missing
from starwright.sources.scratch import new_scratch_path, staging_area
from starwright.sources.store import TableStore, publish_tables
from starwright.sources.tables import require_columns

QUARANTINE_TABLE = "rejected_tickets"
ACCEPTED_TABLE = "accepted_tickets"

_VALIDATION_COLUMNS = ("rejected", "offences", "as_written")

# Cleaning expands an n-byte character to at most 2n - 1 characters, so short raw values cannot exceed the limit.
_LENGTH_PRECHECK_SQL = (
    "(2 * octet_length({0}) > {1} AND 2 * octet_length({0}) - length({0}) > {1})"
)


def validate_tickets(raw_tickets: DataFrame) -> DataFrame:
    """Clean the ticket columns and flag invalid tickets as ``rejected``.

    Rejected tickets keep their violations in ``offences`` and their raw values in ``as_written``. Ages aren't imputed yet.
    """
    require_columns(raw_tickets, TICKET_COLUMNS)
    length_limits = FLIGHT_STAR.text_limits()
    # Keep a copy of the raw values during cleaning only for the few tickets that might be rejected.
    may_be_rejected = has_bad_price() | F.expr(
        " OR ".join(
            _LENGTH_PRECHECK_SQL.format(*column_limit)
            for column_limit in length_limits.items()
        )
    )
    tickets = parse_columns(
        raw_tickets.withColumn(
            "as_written", F.when(may_be_rejected, F.struct(*TICKET_COLUMNS))
        )
    )
    too_long_conditions = {
        column: f"length({column}) > {limit}" for column, limit in length_limits.items()
    }
    violations = [
        F.expr(
            f"IF({condition}, {_build_violation_sql(column, 'too_long', column)}, NULL)"
        )
        for column, condition in too_long_conditions.items()
    ]
    for column in PRICE_COLUMNS:
        raw_column = f"as_written.{column}"
        is_malformed = F.isnull(column) & ~is_missing(F.col(raw_column))
        violations.append(
            F.when(
                is_malformed,
                F.expr(_build_violation_sql(column, "malformed", raw_column)),
            )
        )

    is_rejected = F.expr(
        f"(as_written IS NOT NULL AND ({' OR '.join(['bad_price', *too_long_conditions.values()])})) IS TRUE"
    )
    rejection_details = {
        "offences": F.array_compact(F.array(*violations)),
        "as_written": F.col("as_written"),
    }
    validation_exprs = {
        "rejected": is_rejected,
        **{
            name: F.when(is_rejected, value)
            for name, value in rejection_details.items()
        },
    }
    return fill_defaults(tickets.withColumns(validation_exprs))


def _build_violation_sql(column: str, reason: str, value_sql: str) -> str:
    return f"named_struct('column_name', '{column}', 'reason', '{reason}', 'cell', {value_sql})"


def select_accepted(validated: DataFrame) -> DataFrame:
    """Return the cleaned tickets that passed validation."""
    return validated.filter("NOT rejected").drop(*_VALIDATION_COLUMNS)


def select_rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected tickets with their raw values and ``offences``, so they can be corrected and resubmitted."""
    passthrough_columns = [
        column
        for column in validated.columns
        if column not in (*TICKET_COLUMNS, *_VALIDATION_COLUMNS, "bad_price")
    ]
    return validated.filter("rejected").select(
        *passthrough_columns, "as_written.*", "offences"
    )


def fail_on_rejects(validated: DataFrame) -> None:
    """Raise :class:`DataQualityError` with an example violation if any ticket is rejected."""
    violation = (
        validated.filter("rejected").select("row_id", F.inline("offences")).first()
    )
    if violation:
        raise DataQualityError(
            f"Ticket {violation.row_id} is rejected: {violation.column_name} is {violation.reason}"
        )


def write_validated_tickets(
    raw_tickets: DataFrame, output: str, *, strict: bool = False
) -> TableStore:
    """Write accepted and rejected tickets to separate tables. With ``strict``, any rejection raises before publishing."""
    with staging_area(raw_tickets.sparkSession) as stage:
        validated = stage(validate_tickets(raw_tickets))
        if strict:
            fail_on_rejects(validated)
        tables = {
            ACCEPTED_TABLE: select_accepted(impute_ages(validated)),
            QUARANTINE_TABLE: select_rejected(validated).hint("rebalance"),
        }
        return publish_tables(raw_tickets.sparkSession, output, tables)


def get_accepted_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the folder's cleaned tickets that conform to the warehouse's types and length limits."""
    return select_accepted(impute_ages(validate_tickets(read_tickets(spark, folder))))


def report_rejected_tickets(
    spark: SparkSession, folder: str, output: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Validate and write the folder's tickets, then return one row per violation in the quarantine table."""
    store = write_validated_tickets(
        read_tickets(spark, folder),
        output or new_scratch_path(spark, "screening"),
        strict=strict,
    )
    return store.read(QUARANTINE_TABLE).select("row_id", F.inline("offences"))
