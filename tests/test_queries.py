"""Tests for slicers, ad hoc SQL and report query plans."""

import re
from collections import Counter

from pyspark.sql import functions as F

from starwright.flights import cleaning, dashboard, reports, screening, slicers
from starwright.flights.schema import ARRIVAL, CABIN, open_warehouse, scan_tickets
from starwright.flights.slicers import Slicers
from starwright.operators.categories import SYNONYM_COLUMNS
from starwright.postings import cleaning as postings
from starwright.session import session_settings
from starwright.sources.scratch import checkpoint
from starwright.sources.tables import string_schema
from tests.builders import make_df, make_ticket, collect_sorted, write_parquet
from tests.comparison import assert_same_rows, get_query_plan, run_sql


def get_scanned_columns(df):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(df))
    ]


def test_measures_support_custom_grouping_and_date_role(spark, tables):
    filters = Slicers(months=(2, 5), date_role=ARRIVAL)
    result_df = slicers.compute_sliced_measures(
        spark, tables, filters, ["flights"], clase=CABIN["clase"]
    )
    expected_sql = """SELECT clase, count(*) AS flights FROM fact_vuelos JOIN dim_cabina USING (id_cabina)
                  JOIN dim_tiempo ON id_tiempo = id_fecha_llegada WHERE mes BETWEEN 2 AND 5 GROUP BY clase"""
    assert_same_rows(result_df.toArrow(), run_sql(expected_sql, tables))


def test_unset_slicer_keeps_all_facts_and_refresh_overwrites_previous_output(
    spark, tables, output
):
    def refresh_flight_count(filters):
        dashboard_df = dashboard.refresh_dashboard(spark, tables, output, filters)
        return collect_sorted(
            dashboard_df.filter("visual = 'card' AND label = 'flights'"), "amount"
        )

    assert refresh_flight_count(Slicers()) == collect_sorted(
        reports.fact_count(spark, tables)
    )
    assert refresh_flight_count(Slicers(airlines=[])) == [(0,)]


def test_ad_hoc_sql_preserves_names_and_row_order(spark, tables):
    query = """WITH paid AS (SELECT id_hecho, '{x}' AS tag FROM Fact_Vuelos WHERE ticket_price_usd_est > 500)
               SELECT * FROM paid ORDER BY id_hecho DESC;"""
    assert_same_rows(
        open_warehouse(spark, tables).sql(query).toArrow(),
        run_sql(query, tables),
        ordered=True,
    )


def test_route_ranking_prunes_fact_columns_and_limits_before_shuffle(spark, tables):
    ranking_df = reports.top_routes_per_airline(spark, tables)
    expected = {
        "id_aerolinea",
        "id_aeropuerto_origen",
        "id_aeropuerto_destino",
        "status",
        "ticket_price_usd_est",
    }
    assert expected in get_scanned_columns(ranking_df)
    assert re.search(r"row_number\(\), 3, Partial", get_query_plan(ranking_df))


def test_slicer_filter_is_pushed_down_and_unused_dimensions_are_not_scanned(
    spark, tables
):
    cards_df = slicers.cards_for_year(spark, tables, 2023)
    assert "EqualTo(anio,2023)" in get_query_plan(cards_df)
    assert len(get_scanned_columns(cards_df)) == 2


def test_cleaning_avoids_shuffle_and_prunes_unused_columns(spark, tables):
    seats_df = cleaning.clean_columns(scan_tickets(spark, tables)).select("seat")
    assert get_scanned_columns(seats_df) == [{"seat"}]
    assert "Exchange" not in get_query_plan(seats_df)


def test_ticket_validation_uses_only_two_projections(spark, tmp_path):
    # Uppercasing expands the Greek letter to three characters and the German sharp s to two.
    origins = [
        "A" * 10,
        "A" * 11,
        " " * 30 + "A",
        "\u0390" * 3,
        "\u0390" * 4,
        "ß" * 5,
        "ß" * 5 + "a",
    ]
    rows = [make_ticket(i, origin_airport=origin) for i, origin in enumerate(origins)]
    validated_df = screening.validate_tickets(
        spark.read.parquet(write_parquet(tmp_path / "in" / "1.parquet", rows))
    )
    assert get_query_plan(validated_df, "simple").count("Project [") == 2
    assert collect_sorted(
        screening.select_rejected(validated_df), "row_id", "origin_airport"
    ) == [(i, origins[i]) for i in (1, 4, 6)]


def test_airline_and_destination_slicers_apply_before_first_shuffle(spark, tables):
    plan = get_query_plan(slicers.compute_sliced_measures(spark, tables), "simple")
    pre_shuffle_plan = plan.rpartition("Exchange hashpartitioning")[2]
    assert (
        len(re.findall(r"BroadcastHashJoin \[id_aero.*LeftSemi", pre_shuffle_plan)) == 2
    )


def test_hot_job_id_variants_are_cleaned_across_partitions(
    spark, as_if_large, monkeypatch
):
    partition_sizes = Counter()
    original_clean = postings.clean

    def record_partition_sizes(df, synonyms_df):
        partition_sizes.update(
            row[0] for row in df.select(F.spark_partition_id()).collect()
        )
        return original_clean(df, synonyms_df)

    column_exprs = [
        f"string(id) AS {column}" for column in postings.POSTING_COLUMNS[1:]
    ]
    raw_df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, 'N/A', string(id DIV 3)) AS job_id", *column_exprs
    )
    monkeypatch.setattr(postings, "clean", record_partition_sizes)
    with session_settings(
        spark, {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    ):
        report_df = postings.repeated_ids(
            raw_df, make_df(spark, [], string_schema(SYNONYM_COLUMNS))
        )
    assert collect_sorted(report_df.filter("row_count > 2")) == [
        ("N/A", 3000, 3000, 3000)
    ]
    assert max(partition_sizes.values()) < 2000
