"""Test flight warehouse loads, covering the stored data and the state after a failure.

Malformed lines and corrupted values are synthetic.
"""

import pytest
from pyspark.sql import functions as F

from starwright.errors import DataQualityError
from starwright.flights import screening
from starwright.flights.cleaning import clean
from starwright.flights.passengers import (
    upsert_latest_attributes,
    extract_passenger_observations,
)
from starwright.flights.schema import AIRLINES, FACTS, PASSENGERS, open_warehouse
from starwright.plans.integrity import key_violations
from starwright.plans.maintenance import deduplicate_members
from starwright.sources.scratch import checkpoint
from tests.builders import make_df, make_ticket, collect_sorted


@pytest.fixture
def new_warehouse(spark, output):
    return open_warehouse(spark, output, allow_new=True)


def test_open_warehouse_raises_on_missing_path(spark, output):
    with pytest.raises(FileNotFoundError):
        open_warehouse(spark, output)


def test_clean_matches_hand_computed_values(spark):
    dirty = {
        "origin_airport": "\tgua\u00a0",
        "passenger_gender": " masculino",
        "airline_name": " o'vel AIR-3x",
    }
    invalid = {
        "passenger_age": "old",
        "passenger_gender": "N/A",
        "airline_name": " ",
        "ticket_price": "1.234,50",
    }
    raw_df = make_df(
        spark,
        [
            make_ticket(1, **dirty, bags_total="2,9"),
            make_ticket(2, **invalid),
            make_ticket(3, passenger_age="39"),
        ],
    )
    assert collect_sorted(
        clean(raw_df), "row_id", *dirty, "passenger_age", "bags_total", "bad_price"
    ) == [
        (1, "GUA", "M", " O'Vel Air-3X", 30.0, 2, False),
        (2, "AAA", "Unknown", "Unknown", 34.5, 2, True),
        (3, "AAA", "F", "Alpha Air", 39.0, 2, False),
    ]
    with pytest.raises(DataQualityError, match="seat"):
        clean(raw_df.drop("seat"))


def test_validates_length_after_cleaning_and_quarantines_raw_rows(spark, output):
    invalid_ticket = make_ticket(3, origin_airport="ßßßßßß", ticket_price="$5")
    raw_df = make_df(
        spark,
        [
            make_ticket(1, origin_airport=" " * 20 + "aaa"),
            make_ticket(2, seat="😀" * 10),
            invalid_ticket,
        ],
    )
    store = screening.write_validated_tickets(raw_df, output)
    assert collect_sorted(store.read(screening.ACCEPTED_TABLE), "row_id") == [
        (1,),
        (2,),
    ]
    (quarantined_row,) = store.read(screening.QUARANTINE_TABLE).collect()
    violations = [
        ("origin_airport", "too_long", "S" * 12),
        ("ticket_price", "malformed", "$5"),
    ]
    assert quarantined_row.asDict() == {**invalid_ticket, "offences": violations}


def test_deduplicate_members_keeps_one_row_per_key_and_is_idempotent(
    spark, tables, output
):
    first_run = deduplicate_members(open_warehouse(spark, tables), output)
    assert key_violations(first_run).filter("NOT has_null").isEmpty()
    second_run = deduplicate_members(first_run, output)
    for table in (AIRLINES, FACTS):
        assert collect_sorted(second_run.read(table)) == collect_sorted(
            first_run.read(table)
        )


def test_upsert_is_idempotent_and_leaves_source_warehouse_unchanged(
    spark, tables, output
):
    source_warehouse = open_warehouse(spark, tables)
    before = collect_sorted(source_warehouse.read(PASSENGERS))
    updates_df = extract_passenger_observations(
        clean(make_df(spark, [make_ticket(2, passenger_age="31"), make_ticket(1)]))
    )
    merged = upsert_latest_attributes(
        upsert_latest_attributes(source_warehouse.copy(output), updates_df), updates_df
    )
    assert collect_sorted(merged.read(PASSENGERS)) == [
        *before,
        (before[-1][0] + 1, "P1", "F", 31, "XA"),
    ]
    assert collect_sorted(open_warehouse(spark, tables).read(PASSENGERS)) == before
