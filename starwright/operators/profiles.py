"""Data profiling for the string columns of arbitrary tables. Each profile takes one full scan per table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.datetimes import parse_timestamp
from starwright.functions.missing import is_missing_marker, is_missing
from starwright.functions.numbers import parse_number
from starwright.functions.text import PADDING_PATTERN, is_blank, strip
from starwright.functions.totals import distinct_sketch
from starwright.operators.reshaping import union_all, with_null_row

Tables = Mapping[str, DataFrame]

_CELL_TYPES = ("integers", "decimals", "booleans", "datetimes", "texts")


def _text_columns(tables: Tables) -> list[tuple[str, str]]:
    return [
        (name, column)
        for name, rows in tables.items()
        for column, sql_type in rows.dtypes
        if sql_type == "string"
    ]


def _unpivot_text_columns(tables: Tables) -> DataFrame:
    """Unpivot string columns into ``cell`` and ``column_no``, which is cheaper to group by than table and column names.

    Every column gets one extra null cell, so that empty tables are profiled too.
    """
    unpivoted_dfs, column_offset = [], 0
    for name, rows in tables.items():
        columns = [column for table, column in _text_columns(tables) if table == name]
        cells = with_null_row(rows).select(F.posexplode(F.array(*columns)))
        unpivoted_dfs.append(
            cells.selectExpr(f"pos + {column_offset} AS column_no", "col AS cell")
        )
        column_offset += len(columns)
    return union_all(unpivoted_dfs)


def _aggregate_per_column(
    tables: Tables, rows: DataFrame, **aggregates: Column
) -> DataFrame:
    profile = rows.groupBy("column_no").agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    table_name, column_name = (
        F.get(F.lit(list(names)), "column_no") for names in zip(*_text_columns(tables))
    )
    return profile.select(
        table_name.alias("table_name"), column_name.alias("column_name"), *aggregates
    )


def missing_cells(tables: Tables) -> DataFrame:
    """Count each column's nulls, blanks and missing-value markers such as N/A."""
    cell = F.col("cell")
    return _aggregate_per_column(
        tables,
        _unpivot_text_columns(tables),
        row_count=F.count("*") - 1,
        null_cells=F.count_if(F.isnull(cell)) - 1,
        blank_cells=F.count_if(is_blank(cell)),
        marker_cells=F.count_if(is_missing_marker(cell)),
    )


def _infer_cell_type(cell: Column) -> Column:
    def matches_ignoring_padding(pattern: str) -> Column:
        return cell.rlike(rf"\A{PADDING_PATTERN}{pattern}{PADDING_PATTERN}\z")

    return (
        F.when(is_missing(cell), None)
        .when(matches_ignoring_padding(r"[+-]?\d{1,18}+"), "integers")
        .when(F.isnotnull(parse_number(cell)), "decimals")
        .when(matches_ignoring_padding("(?i:true|false)"), "booleans")
        .when(F.isnotnull(parse_timestamp(cell)), "datetimes")
        .otherwise("texts")
    )


def infer_column_types(tables: Tables) -> DataFrame:
    """Count each column's values by type and infer the narrowest type that fits them all, ignoring missing values."""
    # Count distinct values first: most columns have low cardinality, and counting is much cheaper than classifying.
    value_counts = (
        _unpivot_text_columns(tables)
        .groupBy("column_no", "cell")
        .count()
        .withColumn("kind", _infer_cell_type(F.col("cell")))
    )
    type_counts = _aggregate_per_column(
        tables,
        value_counts,
        **{
            cell_type: F.expr(f"sum(IF(kind = '{cell_type}', count, 0))")
            for cell_type in _CELL_TYPES
        },
    )
    non_missing_count = F.expr(" + ".join(_CELL_TYPES))
    inferred_type = (
        F.when(non_missing_count == 0, "string")
        .when(non_missing_count == F.col("integers"), "bigint")
        .when(non_missing_count == F.col("integers") + F.col("decimals"), "double")
        .when(non_missing_count == F.col("booleans"), "boolean")
        .when(non_missing_count == F.col("datetimes"), "timestamp")
        .otherwise("string")
    )
    return type_counts.withColumn("inferred_type", inferred_type)


def with_inferred_types(rows: DataFrame) -> DataFrame:
    """Cast each string column to the type from :func:`infer_column_types`, provided the cast is lossless.

    Integers of 19 digits become bigint if they fit. Numbers that exceed double precision remain strings,
    as do timestamps with sub-microsecond precision.
    """
    parsers = {
        "bigint": [_parse_exact_integer],
        "double": [_parse_exact_integer, _parse_exact_double],
        "boolean": [lambda cell: strip(cell).try_cast("boolean")],
        "timestamp": [_parse_exact_timestamp],
    }
    inferred_types = (
        infer_column_types({"rows": rows})
        .select("column_name", "inferred_type")
        .collect()
    )
    casts = [
        (name, parse(F.col(name)))
        for name, sql_type in inferred_types
        for parse in parsers.get(sql_type, [])
    ]
    failure_counts = [
        F.count_if(F.isnull(value) & ~is_missing(F.col(name))) for name, value in casts
    ]
    lossless_casts = [
        cast
        for cast, failures in zip(
            casts, rows.agg(F.count("*"), *failure_counts).first()[1:]
        )
        if not failures
    ]
    return rows.withColumns(dict(reversed(lossless_casts)))


def _parse_exact_integer(cell: Column) -> Column:
    return F.regexp_substr(strip(cell), F.lit(r"\A[+-]?\d+\z")).try_cast("bigint")


def _parse_exact_double(cell: Column) -> Column:
    def significant_digits(number: Column) -> Column:
        return F.btrim(F.regexp_replace(number, r"[eE].*|\D", ""), F.lit("0"))

    value = parse_number(cell)
    return F.when(
        (F.length(significant_digits(cell)) <= 15)
        | (significant_digits(cell) == significant_digits(value.cast("string"))),
        value,
    )


def _parse_exact_timestamp(cell: Column) -> Column:
    fraction = F.rtrim(F.regexp_extract(cell, r":\d\d[.,](\d+)", 1), F.lit("0"))
    value = F.timestamp_add(
        "MICROSECOND", F.rpad(fraction, 6, "0").cast("int"), parse_timestamp(cell)
    )
    return F.when(F.length(fraction) <= 6, value)


def profile_cardinality(tables: Tables) -> DataFrame:
    """Return each column's non-null count, maximum length and approximate distinct count."""
    return _aggregate_per_column(
        tables,
        _unpivot_text_columns(tables),
        cells=F.count("cell"),
        max_length=F.max(F.length("cell")),
        distinct_values=F.hll_sketch_estimate(distinct_sketch("cell")),
    )
