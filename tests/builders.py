"""Helpers for building small test inputs. All names and codes are synthetic."""

import csv
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.flights.schema import DELIVERY_SCHEMA

VALID_TICKET = {
    "airline_code": "A1",
    "airline_name": "Alpha Air",
    "flight_number": "A1100",
    "origin_airport": "AAA",
    "destination_airport": "BBB",
    "departure_datetime": "2024-03-04 10:00:00",
    "arrival_datetime": "2024-03-04 12:00:00",
    "booking_datetime": "2024-02-01 09:30:00",
    "duration_min": "120",
    "delay_min": "5",
    "status": "ON_TIME",
    "aircraft_type": "T1",
    "cabin_class": "Economy",
    "seat": "1A",
    "passenger_id": "P1",
    "passenger_gender": "F",
    "passenger_age": "30",
    "passenger_nationality": "XA",
    "sales_channel": "Web",
    "payment_method": "Card",
    "ticket_price": "780,00",
    "ticket_price_usd_est": "100.00",
    "bags_total": "2",
    "bags_checked": "1",
}


def make_ticket(
    row_id: int,
    batch_no: int = 1,
    received_at: datetime = datetime(2024, 6, 1),
    **cells: str | None
) -> dict:
    """Build a valid raw ticket record, overriding the columns given in ``cells``."""
    return {
        "row_id": row_id,
        "batch_no": batch_no,
        "received_at": received_at,
        **VALID_TICKET,
        **cells,
    }


def make_arrow_table(rows: Sequence[Mapping | Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession,
    rows: Sequence[Mapping | Sequence],
    schema: str = DELIVERY_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(
    path: Path, rows: Sequence[Mapping | Sequence], schema: str = DELIVERY_SCHEMA
) -> str:
    """Write a single Parquet file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path.parent)


def write_csv_file(path: Path, rows: Sequence[Mapping]) -> str:
    """Write a CSV file with a header and Excel-style CRLF line endings, and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, list(rows[0]))
        writer.writeheader()
        writer.writerows(rows)
    return str(path.parent)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
