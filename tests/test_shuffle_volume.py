"""Tests for shuffle volume when tables are too large to broadcast."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from starwright.flights import dashboard, dimensions
from starwright.flights.cleaning import clean
from starwright.flights.schema import CHANNELS, FACTS, FLIGHT_STAR, FOREIGN_KEYS
from starwright.operators.joins import Lookup, look_up, look_up_by_row_id
from starwright.plans import integrity
from starwright.session import session_settings
from starwright.sources.scratch import checkpoint
from tests.builders import make_ticket, collect_sorted, write_csv_file
from tests.comparison import get_query_plan

TICKETS = [make_ticket(2), make_ticket(1, passenger_id=None, arrival_datetime=None)]


def count_shuffles_with_column(df, column):
    """Count the shuffles that include the column, either directly or packed into ``_row``."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(df)
    )
    return sum(
        bool(re.search(rf"\b({column}|_row)#", columns)) for columns in exchange_inputs
    )


@pytest.fixture
def group_counts(monkeypatch):
    """Record the number of groups in each ``groupBy`` call, a lower bound on the rows it shuffles."""
    counts, original_group_by = [], DataFrame.groupBy

    def record_group_count(df, *keys):
        counts.append(original_group_by(df, *keys).count().count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(DataFrame, "groupBy", record_group_count)
    return counts


@pytest.mark.parametrize("row_id", ["id", "nullif(id, 7)", "id DIV 2"])
def test_lookup_by_row_id_matches_chained_joins(spark, row_id):
    key_exprs = [
        "IF(id % 2 = 0, 4, id) AS a",
        "nullif(id % 9, 0) AS b",
        "id % 5 AS c",
        "id % 4 AS d",
    ]
    df = spark.range(3000).selectExpr(
        f"{row_id} AS no", *key_exprs, "nullif(id % 3, 0) AS load"
    )
    large_df, small_df = (
        spark.range(size).selectExpr("id", "nullif(string(id), '1')")
        for size in (2000, 3)
    )
    lookup_dfs = {"c": small_df, "a": large_df, "b": large_df, "d": small_df}
    lookups = [
        Lookup(lookup_df.toDF(key, f"of_{key}"), [key])
        for key, lookup_df in lookup_dfs.items()
    ]
    columns = ["no", "load", "of_a", "of_b", "of_c", "of_d"]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert collect_sorted(
            look_up_by_row_id(df, lookups, "no", columns)
        ) == collect_sorted(look_up(df, lookups, ["no"]), *columns)


def test_large_lookup_table_with_few_referenced_keys_is_not_shuffled(spark):
    df = spark.range(30_000).selectExpr(
        "id AS no", "nullif(id % 50, 0) * 1000 AS few", "id AS a", "id + 7 AS b"
    )
    lookup_df = spark.range(40_000).selectExpr("id", "string(id)")
    lookups = [
        Lookup(lookup_df.toDF(key, f"of_{key}"), [key]) for key in ("few", "a", "b")
    ]
    columns = ["no", "of_few", "of_a", "of_b"]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        result_df = look_up_by_row_id(df, lookups, "no", columns)
        assert not re.search(r"\) Exchange\nInput .*of_few#", get_query_plan(result_df))
        assert collect_sorted(result_df) == collect_sorted(
            look_up(df, lookups, ["no"]), *columns
        )


def test_row_id_uniqueness_check_does_not_shuffle_every_id(
    spark, as_if_large, group_counts
):
    df = spark.range(6400).selectExpr("id AS no", "id AS a", "id AS b")
    lookups = [Lookup(df.selectExpr(key, f"no AS of_{key}"), [key]) for key in "ab"]
    look_up_by_row_id(df, lookups, "no", ["no", "of_a", "of_b"])
    assert group_counts[0] == 100


def test_load_audit_shuffles_individual_ids_only_to_count_violations(
    spark, group_counts
):
    ids_df = spark.range(-99, 6301, numPartitions=1)
    last_ids = {table.name: 300 for table in FLIGHT_STAR.tables}
    dfs = {table: ids_df.toDF(table.id) for table in FLIGHT_STAR.dimensions}
    dfs[FACTS] = ids_df.selectExpr(
        *[f"id AS {column}" for column in (FACTS.id, *FOREIGN_KEYS)]
    )

    def run_audit(tables):
        return {
            row[0]: row[1:]
            for row in integrity.audit_load(FLIGHT_STAR, tables, last_ids).collect()
        }

    baseline = run_audit(dfs)
    assert baseline[CHANNELS.name] == (400, 6000, 6300, 6000, 0, 0)
    assert max(group_counts) < 1000
    invalid_df = ids_df.selectExpr(
        f"IF(id IN (319, 327), id + 2, nullif(id, 383)) AS {CHANNELS.id}"
    )
    assert run_audit({**dfs, CHANNELS: invalid_df}) == {
        **baseline,
        CHANNELS.name: (401, 5999, 6300, 6000, 3, 3),
    }


def test_dashboard_load_can_gzip_audit_copy(spark, tmp_path, output):
    path = write_csv_file(tmp_path / "in" / "delivery.csv", TICKETS)
    dashboard.deliver_to_dashboard(
        spark, path, str(tmp_path / "warehouse"), output, gzip_audit=True
    )
    assert {
        file.suffix for file in tmp_path.glob("warehouse/audit/cleaned_tickets/part-*")
    } == {".gz"}
