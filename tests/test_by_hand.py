"""Test reports on a small warehouse against hand-computed results."""

from datetime import date

import pytest

from starwright.flights import kpis, reports, slicers, ticket_audits, warehouse_audits
from starwright.flights.schema import (
    AIRLINES,
    AIRPORTS,
    CABINS,
    CHANNELS,
    FACTS,
    PASSENGERS,
    TIMES,
)
from starwright.flights.slicers import Slicers
from tests.builders import make_ticket, collect_sorted, write_parquet

DAYS = [date(2023, 3, 1), date(2024, 3, 1), date(2024, 4, 1), date(2024, 2, 10)]
DIMENSION_ROWS = {
    AIRLINES: [(1, "A1", "Alpha"), (2, "B2", "Beta"), (3, "A1", "Alpha")],
    PASSENGERS: [(1, "P1", "F", 30, "XA"), (2, "P2", None, 40, None)],
    CABINS: [(1, "Economy", "T1", "1A")],
    CHANNELS: [(1, "Web", "Card")],
    AIRPORTS: [(1, "AAA"), (2, "BBB"), (3, "CCC"), (4, "AAA")],
    TIMES: [
        (i, day, day.year, 1, day.month, day.day, "08:00:00")
        for i, day in enumerate(DAYS, 1)
    ],
}
# Foreign keys (airline, passenger, cabin, channel, origin, destination, departure, arrival, booking),
# followed by flight number, status and measures.
FLIGHTS = [
    (1, 1, 1, 1, 1, 3, 1, None, 1, "a", "ON_TIME", 100.0, 60.0, 10.0, 1, 1),
    (1, 1, None, 1, 1, 2, 2, None, 4, "a", "DELAYED", 60.0, 60.0, 30.0, 2, 0),
    (3, 2, 1, 1, 4, 2, 2, None, 4, "a", "DELAYED", 40.0, 60.0, 20.0, 1, 1),
    (1, 9, 1, None, 1, 3, 3, None, 4, "b", "cancelled ", 500.0, 0.0, None, 0, 0),
    (2, 1, 1, 1, 1, None, 3, None, None, "c", "ON_TIME", None, 60.0, -10.0, 0, 0),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("by-hand")
    for table, rows in {
        **DIMENSION_ROWS,
        FACTS: [(i, *flight) for i, flight in enumerate(FLIGHTS)],
    }.items():
        write_parquet(path / f"{table.name}.parquet", rows, table.schema)
    anomalies = {
        "airline_code": "Z9",
        "origin_airport": "bbb",
        "passenger_age": "121",
        "bags_checked": "N/A",
    }
    return write_parquet(
        path / "raw_flights.parquet", [make_ticket(1), make_ticket(2, **anomalies)]
    )


def test_top_destinations_breaks_ties_by_code_and_excludes_unresolved(spark, folder):
    assert reports.top_destinations(spark, folder).collect() == [("BBB", 2), ("CCC", 2)]


def test_top_routes_breaks_ties_by_airport_and_excludes_cancellations(spark, folder):
    expected = [("Alpha", "AAA", "BBB", 100, 2, 1), ("Alpha", "AAA", "CCC", 100, 1, 2)]
    assert reports.top_routes_per_airline(spark, folder).collect() == expected


def test_gender_shares(spark, folder):
    assert collect_sorted(kpis.gender_share(spark, folder)) == [
        *[("all", "all", None, 1, 1 / 4), ("all", "all", "F", 3, 3 / 4)],
        *[("class", "Economy", None, 1, 1 / 3), ("class", "Economy", "F", 2, 2 / 3)],
        *[
            ("destination", "BBB", None, 1, 1 / 2),
            ("destination", "BBB", "F", 1, 1 / 2),
        ],
        *[("destination", "CCC", "F", 1, 1), ("nationality", "XA", "F", 3, 1)],
    ]


def test_monthly_year_over_year_comparison(spark, folder):
    assert collect_sorted(kpis.year_over_year(spark, folder)) == [
        ("Alpha", 2023, 3, 1, 100, None, None, None, 100),
        ("Alpha", 2024, 3, 2, 100, 1, 100, 2, 100),
        ("Alpha", 2024, 4, 1, 500, None, None, None, 600),
        ("Beta", 2024, 4, 1, None, None, None, None, None),
    ]


def test_yearly_delay_with_and_without_slicers(spark, folder):
    expected_unfiltered = [
        (2023, "Alpha", 1, 10, 1),
        (2024, "Alpha", 3, 50, 1.25),
        (2024, "Beta", 1, -10, -0.25),
    ]
    assert (
        collect_sorted(kpis.delay_by_year_and_airline(spark, folder))
        == expected_unfiltered
    )
    filtered_df = kpis.delay_by_year_and_airline(
        spark, folder, Slicers(destinations=["CCC"])
    )
    assert collect_sorted(filtered_df) == [
        (2023, "Alpha", 1, 10, 1),
        (2024, "Alpha", 1, None, None),
    ]


def test_slicer_option_counts_are_cross_filtered(spark, folder):
    assert collect_sorted(
        slicers.get_slicer_options(
            spark, folder, Slicers(airlines=["Alpha"], year=2024)
        )
    ) == [
        *[("airline", "Alpha", 3, True), ("airline", "Beta", 1, False)],
        *[("destination", "BBB", 2, False), ("destination", "CCC", 1, False)],
        *[
            ("month", "3", 2, False),
            ("month", "4", 1, False),
            ("year", "2023", 1, False),
            ("year", "2024", 3, True),
        ],
    ]


def test_booking_lead_time_is_bucketed_by_week(spark, folder):
    expected = [("Web", "Card", 0, 1, 100, 1, 1), ("Web", "Card", 2, 2, 50, 3, 1)]
    assert collect_sorted(kpis.booking_lead_time(spark, folder)) == expected


def test_punctuality_counts_departures_not_tickets(spark, folder):
    expected = [
        ("Alpha", 2023, 1, 0, 1, 10),
        ("Alpha", 2024, 2, 1, 0, 30),
        ("Beta", 2024, 1, 0, 1, -10),
    ]
    assert collect_sorted(kpis.airline_punctuality(spark, folder)) == expected


def test_duplicate_airline_and_airport_keys_cause_fanout_of_four(spark, folder):
    assert collect_sorted(warehouse_audits.compute_lookup_fanout(spark, folder)) == [
        (1, 1, 1, 100, 100),
        (4, 1, 4, 100, 400),
    ]


def test_plausibility_rules_count_only_testable_rows(spark, folder):
    counts = {
        rule: rest
        for _, rule, *rest in ticket_audits.count_implausible_tickets(
            spark, folder
        ).collect()
    }
    overrides = {
        "returns_to_origin": [2, 1],
        "impossible_age": [2, 1],
        "more_bags_checked_than_carried": [1, 0],
    }
    assert counts == dict.fromkeys(ticket_audits.PLAUSIBILITY_RULES, [2, 0]) | overrides
