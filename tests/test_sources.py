"""Tests for file sources, output stores and databases. Malformed lines and corrupted text are synthetic."""

import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from starwright.errors import DataQualityError
from starwright.flights.ingest import read_ticket_files
from starwright.profiling.files import scan_csv
from starwright.session import session_settings
from starwright.sources import csv_files, scratch
from starwright.sources.store import TableStore, publish_tables
from starwright.sources.tables import read_table
from tests.builders import (
    VALID_TICKET,
    make_df,
    collect_sorted,
    write_csv_file,
    write_parquet,
)


def test_read_table_raises_on_missing_required_column(spark, tmp_path):
    path = write_parquet(tmp_path / "t.parquet", [(1,)], "a int")
    with pytest.raises(DataQualityError, match="absent from the input: b"):
        read_table(spark, path, "t", ["a", "b"])


def test_csv_round_trip_preserves_special_characters(spark, output):
    rng = random.Random(0)
    tokens = ["a", " ", '"', ",", "\n", "\r", "\\", "\t", "é", "#", "😀", "NaN"]
    rows = [
        (i, "".join(rng.choices(tokens, k=rng.randrange(5))) or None)
        for i in range(2000)
    ]
    csv_files.write_csv(make_df(spark, rows, "no int, cell string"), output)
    assert (
        collect_sorted(
            csv_files.read_csv(spark, output, "no int, cell string", multiline=True)
        )
        == rows
    )


def test_read_csv_resolves_schema_columns_by_name(spark, tmp_path):
    path = write_csv_file(tmp_path / "1.csv", [{"b": 1, "no. (extra)": "x", "a": 2}])
    assert collect_sorted(csv_files.read_csv(spark, path, "a int, b string")) == [
        (2, "1")
    ]
    with pytest.raises(DataQualityError, match="absent from the input: c"):
        csv_files.read_csv(spark, path, "a int, c string")

    write_csv_file(tmp_path / "2.csv", [{"a": 1, "no. (extra)": "x", "b": 2}])
    with pytest.raises(Py4JJavaError, match="header"):
        csv_files.read_csv(spark, path, "a int, b string").collect()


def test_ticket_files_allow_reordered_and_extra_columns(spark, tmp_path):
    path = write_csv_file(
        tmp_path / "t.csv",
        [{"seller's note": "a, b", **dict(reversed(VALID_TICKET.items()))}],
    )
    assert read_ticket_files(spark, path).first().asDict() == {
        "file_name": "t.csv",
        "bad_line": None,
        **VALID_TICKET,
    }


def test_read_lines_skips_header_only_in_first_file_split(spark, tmp_path):
    lines = [f'{i},"x' for i in range(3000)] + [
        "a,b",
        "#N/A,x",
        "\0a,\0",
        ' "" ',
        '""',
        "\\",
        "a\rb",
    ]
    (tmp_path / "a+b 1.csv").write_bytes("\r\n".join(["\ufeffa,b", *lines]).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines_df = csv_files.read_lines(spark, str(tmp_path))
        assert lines_df.rdd.getNumPartitions() > 1
        assert collect_sorted(lines_df) == sorted(("a+b 1.csv", line) for line in lines)


def test_lines_are_parsed_padded_or_flagged_as_malformed(spark):
    valid = {
        'x,"y,""z""", w ': ("x", 'y,"z"', " w "),
        'x"y,"\\",': ('x"y', "\\", None),
        '"NA",""': (None, None, None),
        ' "x,y"': (' "x', 'y"', None),
    }
    malformed = ["1,2,3,", '"open', '"x"y,z', '"x" ,y', 'x,"y""']
    blank = [None, "", " \t"]
    lines_df = make_df(
        spark,
        [(line, line) for line in [*valid, *malformed, *blank]],
        "file_name string, line_text string",
    )
    parsed = {
        name: tuple(rest)
        for name, *rest in csv_files.split_lines(lines_df, ["a", "b", "c"]).collect()
    }
    assert parsed == {line: (None, *fields) for line, fields in valid.items()} | {
        line: (line, *[None] * 3) for line in malformed
    }


def test_scan_csv_infers_schema_and_parses_nulls(spark, tmp_path):
    rows = [
        {"n": "1", "price (U.S.)": "2,5", "at": "1/2/2024", "ok": "true", "t": "x"},
        {"n": "NA", "t": "7"},
    ]
    df = scan_csv(spark, write_csv_file(tmp_path / "t.csv", rows))
    assert df.columns == list(rows[0])
    assert collect_sorted(df) == [
        (None, None, None, None, "7"),
        (1, 2.5, datetime(2024, 1, 2), True, "x"),
    ]


def test_schema_inference_preserves_precision(spark, tmp_path):
    columns = {
        "id": ["1234567890123456789", "1234567890123456790"],
        "longer": ["12345678901234567890", "1"],
        "precise": ["0.12345678901234567891", "1"],
        "double": ["0.30000000000000004", "1e3"],
        "at": ["2024-01-02 03:04:05.678", "2024-01-02 03:04:05.999"],
        "nanos": ["2024-01-02 03:04:05.123456789", "2024-01-02"],
    }
    rows = [dict(zip(columns, row)) for row in zip(*columns.values())]
    df = scan_csv(spark, write_csv_file(tmp_path / "t.csv", rows))
    timestamps = [
        datetime(2024, 1, 2, 3, 4, 5, micros) for micros in (678_000, 999_000)
    ]
    typed_columns = {
        "id": [1234567890123456789, 1234567890123456790],
        "double": [0.1 + 0.2, 1000.0],
        "at": timestamps,
    }
    assert df.orderBy("id").toArrow().to_pydict() == columns | typed_columns


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_staging_area_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    with scratch.staging_area(spark) as stage:
        assert all(
            str(checkpoint_dir) in file for file in stage(spark.range(3)).inputFiles()
        )
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_publish_tables_is_atomic(spark, output):
    initial = publish_tables(spark, output, {"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(2).select(F.raise_error("lost").cast("bigint").alias("id"))
    with pytest.raises((SparkRuntimeException, Py4JJavaError), match="lost"):
        publish_tables(spark, output, {"a": spark.range(2), "b": failing_df})
    assert TableStore.open(spark, output).read("a").count() == 1

    publish_tables(spark, output, {"a": spark.range(3)})
    latest = TableStore.open(spark, output)
    assert (
        latest.read("a").count(),
        latest.read("b").count(),
        initial.read("a").count(),
    ) == (3, 1, 1)


def test_second_concurrent_commit_fails(spark, output):
    first_revision, second_revision = (
        TableStore.open(spark, output).revise() for _ in range(2)
    )
    first_revision.commit(writer="one")
    with pytest.raises(FileExistsError):
        second_revision.commit(writer="other")
    assert TableStore.open(spark, output).progress == {"writer": "one"}


def test_merge_rewrites_only_affected_partitions(spark, output):
    def merge(df):
        revision = TableStore.open(spark, output).revise()
        revision.merge(
            "t",
            df,
            F.col("id") % 3,
            lambda existing_df, changes_df: existing_df.union(changes_df),
        )
        return revision.commit()

    before = merge(spark.range(3))
    after = merge(spark.range(4, 5))
    assert len(set(before.folders("t")) & set(after.folders("t"))) == 2
    assert set(after.superseded_folders()) == set(before.folders("t")) - set(
        after.folders("t")
    )
    assert collect_sorted(merge(spark.range(0)).read("t")) == [(0,), (1,), (2,), (4,)]
