"""Copies of the sample tables with skew and edge cases, within their key constraints. All corrupted text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starwright.flights.schema import FLIGHT_STAR

RAW_TABLES = (
    "raw_flights",
    "ticket_lines",
    "raw_customers",
    "raw_jobs",
    "category_synonyms",
)
TABLES = (*RAW_TABLES, *(table.name for table in FLIGHT_STAR.tables))
PROTECTED_COLUMNS = {
    "row_id",
    "batch_no",
    "received_at",
    "line_id",
    "file_name",
    "line_no",
}

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "\u00a0\t",
    "NA",
    " NA",
    "nan",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "\ufeffmark",
    "zero\u200bwidth",
    "😀 smile",
    "￮",
    "Ünï-cödé o'x",
    "дом",
    "#1",
    "x" * 150,
    "Unknown",
]
EDGE_CASE_NUMBERS = [
    "1e3",
    "-,5",
    "7.",
    "+12,50",
    " 8 ",
    "1e999",
    "1e-999",
    "inf",
    "12d",
    "0x10",
    "1.234,50",
    "٣",
    "2147483648",
    "-2147483647.9",
    "2020,0",
    "TRUE",
]
EDGE_CASE_DATES = [
    "2024-03-10 02:30:00",
    "11/3/2024 1:30 am",
    "29/02/2023",
    "2/29/2024 12:00 AM",
    "1-2-2024T12:05:09.5 pm",
    "1678-01-01",
    "2261/12/31 23:59:59",
    "1677-12-31",
    "2024-01/02",
    "2024-01-02 24:00:00",
    "1/2/2024 13:00 PM",
]
EDGE_CASE_CSV_LINES = [
    None,
    " \t",
    "only",
    ",,,",
    '"a""b","",c"d',
    '"open,end',
    '"a"b,c',
    "," * 23,
    "," * 24,
    '"NA",NA, NA',
    'a,"b\\",c',
    "airline_code,airline_name",
    "#N/A,Aerovelmar",
]
EDGE_CASES_BY_TYPE = {
    pa.float64(): [None, 0.0, -0.0, -12.5, 0.123456789, 1e12],
    pa.int64(): [None, -7, 2**62],
    pa.int32(): [None, 0, 2**31 - 1],
}

# Columns skewed by copying the first row's values into about a third of the rows. None duplicates the whole row.
SKEWED_COLUMNS = {
    "raw_flights": ["passenger_id", "departure_datetime"],
    "raw_customers": ["nombre", "ciudad"],
    "raw_jobs": None,
    "fact_vuelos": ["id_pasajero", "id_fecha_salida"],
    "dim_pasajero": ["passenger_id"],
}


def _get_edge_case_values(table_name: str, field: pa.Field) -> list:
    if table_name == "dim_tiempo":
        return [None, "7:05:00", "07:05:00 "] if field.name == "hora" else [None]
    if field.type != pa.string():
        return EDGE_CASES_BY_TYPE[field.type]
    if table_name == "ticket_lines":
        return EDGE_CASE_CSV_LINES
    return (
        [*EDGE_CASE_STRINGS, *EDGE_CASE_NUMBERS, *EDGE_CASE_DATES]
        if table_name in RAW_TABLES
        else EDGE_CASE_STRINGS
    )


def write_edge_case_tables(source_dir: Path, target_dir: Path, seed: int = 0) -> None:
    """Copy the tables, injecting a hot key into about a third of the rows and edge cases into unprotected columns."""
    rng = random.Random(seed)
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        fields = [
            field
            for field in list(table.schema)[name not in RAW_TABLES :]
            if field.name not in PROTECTED_COLUMNS
        ]
        skewed_columns = SKEWED_COLUMNS.get(name, [])
        hot_values = {
            column: rows[0][column]
            for column in (
                table.column_names if skewed_columns is None else skewed_columns
            )
        }
        for row in rows:
            if rng.random() < 1 / 3:
                row.update(hot_values)
            for field in fields:
                if rng.random() < 0.03:
                    row[field.name] = rng.choice(_get_edge_case_values(name, field))
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def write_empty_tables(source_dir: Path, target_dir: Path) -> None:
    """Write empty tables with the same schemas as the source tables."""
    for name in TABLES:
        pq.write_table(
            pq.read_schema(source_dir / f"{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
