"""I/O for UTF-8 CSV files with a header row. Double quotes inside a quoted field are escaped by doubling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starwright.functions.missing import MISSING_MARKERS, nullify_missing_markers
from starwright.sources.tables import require_columns

DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Fail the job on an unexpected header or a record that doesn't match its header.
STRICT_READ_OPTIONS = {**DIALECT, "enforceSchema": "false", "mode": "FAILFAST"}
# Write options for ``.csv.gz`` files. Reading needs no extra options, but gzip files aren't splittable.
COMPRESSION_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}

# Multiline CSV files aren't splittable, so keep output files small.
RECORDS_PER_FILE = 500_000

_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def read_header_columns(
    spark: SparkSession, location: str, required_columns: Sequence[str]
) -> list[str]:
    """Return the column names from one file's header, in file order. Raise if a required column is missing."""
    df = spark.read.options(**DIALECT).csv(location)
    require_columns(df, required_columns)
    return df.columns


def read_csv(
    spark: SparkSession, location: str, schema: str, *, multiline: bool = False
) -> DataFrame:
    """Read the columns in ``schema``, matched by name. Empty fields become null and whitespace is preserved.

    Set ``multiline`` only if quoted fields contain line breaks: each file is then read by a single task.
    """
    declared_fields = {field.name: field for field in StructType.fromDDL(schema)}
    header_columns = read_header_columns(spark, location, list(declared_fields))
    file_schema = StructType(
        [
            declared_fields.get(name, StructField(name, StringType()))
            for name in header_columns
        ]
    )
    return (
        spark.read.schema(file_schema)
        .options(**STRICT_READ_OPTIONS, multiLine=multiline)
        .csv(location)
        .select(*declared_fields)
    )


def write_csv(df: DataFrame, location: str, **options: str) -> None:
    """Write CSV files to a new directory, preserving quotes, commas, line breaks and surrounding whitespace."""
    df.write.options(
        **DIALECT, lineSep="\n", maxRecordsPerFile=RECORDS_PER_FILE, **options
    ).csv(location)


def read_lines(
    spark: SparkSession, location: str, *, whole_paths: bool = False
) -> DataFrame:
    """Read each physical line after the header as ``file_name`` (a full path if ``whole_paths``) and ``line_text``.

    The CSV source skips headers and splits large files across tasks. Using the line feed, which no
    line contains, as both delimiter and quote character makes it read each line as a single field.
    """
    whole_line_options = dict.fromkeys(["lineSep", "sep", "quote"], "\n")
    lines_df = (
        spark.read.schema("line_text string")
        .options(header=True, **whole_line_options)
        .csv(location)
    )
    file_column = "_metadata.file_path" if whole_paths else "_metadata.file_name"
    return lines_df.select(
        F.url_decode(F.replace(file_column, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.rtrim("line_text", F.lit("\r")).alias("line_text"),
    )


def split_lines(
    lines_df: DataFrame,
    columns: Sequence[str],
    markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Split each non-blank ``line_text`` into ``columns`` by position, keeping ``file_name``.

    Short lines are padded with nulls; empty fields and missing-value markers become null. A line with
    too many fields or malformed quoting is kept in ``bad_line``, with null data columns. Spark's CSV
    parser would instead accept the malformed quoting and flag the short lines.
    """
    line = F.col("line_text")
    is_well_formed = line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{0,{len(columns) - 1}}}+\z")
    unquoted = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1),
        _unquote,
    )
    fields = F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))
    flagged_df = lines_df.filter(line.rlike(r"[^ \t]")).withColumn(
        "bad_line", F.when(~is_well_formed, line)
    )
    split_df = flagged_df.withColumn("fields", F.when(F.isnull("bad_line"), fields))
    column_exprs = [
        f"get(fields, {position}) AS {column}"
        for position, column in enumerate(columns)
    ]
    records_df = split_df.selectExpr("file_name", "bad_line", *column_exprs)
    return nullify_missing_markers(records_df, columns, markers)


def _unquote(field: Column) -> Column:
    quote = F.lit('"')
    inner_text = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        F.startswith(field, quote), F.replace(inner_text, F.lit('""'), quote)
    ).otherwise(field)
