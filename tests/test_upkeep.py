"""Tests for star schema maintenance: corrections, archiving and incremental loads."""

import pytest

from starwright.flights import upkeep
from starwright.flights.schema import FACTS, FLIGHT_STAR, open_warehouse
from starwright.flights.ticket_audits import find_swapped_departures
from starwright.plans.archiving import locate_rows
from starwright.plans.integrity import key_violations
from starwright.postings import dashboard
from starwright.postings.cleaning import POSTING_COLUMNS, cast_columns
from starwright.postings.star import INDUSTRY, append_postings, open_star
from starwright.sources.store import Revision
from starwright.sources.tables import string_schema
from tests.builders import make_df, collect_sorted
from tests.comparison import assert_matches_sql


def test_archiving_recovers_from_interruption_between_commits(
    spark, tables, output, monkeypatch
):
    original_commit = Revision.commit

    def commit_then_interrupt(revision, **progress):
        original_commit(revision, **progress)
        raise InterruptedError

    warehouse = open_warehouse(spark, tables).copy(f"{output}/live")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Revision, "commit", commit_then_interrupt)
        upkeep.archive_and_report_rows(spark, tables, output)
    assert not open_warehouse(spark, f"{output}/archive").read(FACTS).isEmpty()

    live, archive = upkeep.archive_years(spark, warehouse, f"{output}/archive", 2024)
    assert_matches_sql(locate_rows(live, archive), "flights/archived_rows", tables)
    assert key_violations(archive).filter("key_kind = 'primary'").isEmpty()
    assert live.last_ids() == warehouse.last_ids()
    for table in FLIGHT_STAR.tables[-2:]:
        assert collect_sorted(
            live.read(table).union(archive.read(table)).distinct()
        ) == collect_sorted(warehouse.read(table))


def test_incremental_postings_load_is_idempotent(spark, tmp_path, output):
    def make_batch(*postings):
        rows = [
            dict(zip(("posting_year", "industry", "salary"), posting))
            for posting in postings
        ]
        return cast_columns(make_df(spark, rows, string_schema(POSTING_COLUMNS)))

    path = str(tmp_path / "star")
    append_postings(make_batch(("2024", "Tech", "100")), path)
    second_batch_df = make_batch(
        ("2025", "Tech", "400"), ("2025", "Tech", "400"), (None, "Arts", "50")
    )
    metrics = set(
        collect_sorted(dashboard.append_and_compare(second_batch_df, path, output))
    )
    assert {
        ("salary_by_industry", "Tech", 100, 300),
        ("jobs_by_year", "2025", None, 2),
    } <= metrics
    assert {
        ("card", "jobs", 1, 4),
        ("members", "date", 1, 2),
        ("members", "company", 0, 0),
    } <= metrics

    star = open_star(spark, path)
    assert append_postings(second_batch_df, path).store == star.store
    assert collect_sorted(star.read(INDUSTRY.dimension)) == [(1, "Tech"), (2, "Arts")]
    assert collect_sorted(star.facts(), "fact_id") == [(1,), (2,), (3,), (4,)]
    assert collect_sorted(dashboard.salary_by_industry(spark, path)) == [
        ("Arts", 50),
        ("Tech", 300),
    ]
    assert collect_sorted(dashboard.kpi_cards(spark, star), "jobs") == [(4,)]
