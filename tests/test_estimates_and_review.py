"""Test results that have no exact SQL equivalent against exact values and their stated error bounds."""

import csv
from collections import Counter, defaultdict
from math import ceil, floor

import pytest

from starwright.duckdb_sql import render_statement
from starwright.flights import estimates, network
from starwright.profiling import columns, readings
from tests.comparison import run_sql


def run_exact_query(input_dir, query, source):
    return [
        tuple(row.values())
        for row in run_sql(
            query.format(f"({render_statement(source)})"), input_dir
        ).to_pylist()
    ]


def test_price_quantiles_are_within_rank_error_bounds(spark, tables):
    query = """SELECT nombre_aerolinea, list(ticket_price_usd_est ORDER BY ticket_price_usd_est) FROM {}
               WHERE has_airline AND ticket_price_usd_est IS NOT NULL GROUP BY 1"""
    prices_by_airline = dict(run_exact_query(tables, query, "flights/labelled_facts"))
    actual = estimates.estimate_price_quantiles(spark, tables).collect()
    assert len(actual) == len(prices_by_airline) * len(estimates.PERCENTILES)
    for airline, pct, ticket_count, price in actual:
        prices = prices_by_airline[airline]
        min_rank = floor((pct / 100 - 0.002) * len(prices))
        max_rank = ceil((pct / 100 + 0.002) * len(prices) + 1)
        assert ticket_count == len(prices)
        assert (
            prices[max(min_rank, 1) - 1]
            <= price
            <= prices[min(max_rank, len(prices)) - 1]
        )


def assert_approx_counts_match(actual_df, expected):
    exact_counts = {row[:-1]: row[-1] for row in expected}
    assert {row[:-1]: row[-1] for row in actual_df.collect()} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_distinct_passenger_estimates_are_within_tolerance_per_period(spark, tables):
    query = """SELECT nombre_aerolinea, anio, mes, count(*), count(DISTINCT passenger_id) FROM {}
               WHERE COLUMNS('^(nombre_aerolinea|anio|mes|passenger_id)$') IS NOT NULL
               GROUP BY nombre_aerolinea, ROLLUP (anio, mes)"""
    expected = run_exact_query(tables, query, "flights/labelled_facts")
    assert_approx_counts_match(
        estimates.estimate_distinct_passengers(spark, tables), expected
    )


@pytest.mark.parametrize("source", ["tables", "empty_tables"])
def test_column_cardinality_estimates_are_within_tolerance(spark, request, source):
    input_dir = request.getfixturevalue(source)
    query = "SELECT table_name, column_name, count(cell), max(length(cell)), count(DISTINCT cell) FROM {} GROUP BY ALL"
    assert_approx_counts_match(
        columns.cardinality_report(spark, input_dir),
        run_exact_query(input_dir, query, "profiling/raw_cells"),
    )


def test_airport_pagerank_converges_to_fixed_point(spark, tables):
    query = "SELECT origin, destination FROM {} WHERE origin IS NOT NULL AND destination IS NOT NULL"
    routes = run_exact_query(tables, query, "flights/labelled_facts")
    scores = dict(network.compute_airport_pagerank(spark, tables).collect())
    out_degree = Counter(origin for origin, _ in routes)
    inflow = defaultdict(float)
    for origin, destination in routes:
        inflow[destination] += scores[origin] / out_degree[origin]
    airports = {airport for route in routes for airport in route}
    dangling_mass = sum(scores[airport] for airport in airports - set(out_degree))
    expected = {
        airport: (0.15 + 0.85 * dangling_mass) / len(airports) + 0.85 * inflow[airport]
        for airport in airports
    }
    assert scores == pytest.approx(expected, abs=1e-10)


def test_inferred_timestamps_match_declared_formats_where_applicable(spark, tables):
    query = f"""SELECT DISTINCT column_name, cell, ({render_statement("functions/timestamp_readings", "cell")}) AS read
                FROM ({render_statement("profiling/raw_cells")}) WHERE regexp_matches(column_name, 'datetime|fecha')"""
    report_rows = readings.free_form_date_report(spark, tables).collect()
    inferred = {(row.column_name, row.raw_value): row.local_time for row in report_rows}
    for column, raw_value, parsed in (
        row.values() for row in run_sql(query, tables).to_pylist()
    ):
        if parsed and parsed["month_first"]:
            assert (
                inferred[column, raw_value]
                == parsed["day_first" if column == "fecha_registro" else "month_first"]
            )
