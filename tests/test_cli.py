"""End-to-end CLI tests, from input files to printed tables. All people and companies are fictional."""

import pytest

from starwright.cli import main
from starwright.customers.cleaning import CUSTOMER_COLUMNS
from starwright.postings.cleaning import POSTING_COLUMNS
from starwright.postings.star import FACTS, load_postings
from starwright.sources.store import TableStore
from tests.builders import (
    VALID_TICKET,
    make_ticket,
    collect_sorted,
    write_csv_file,
    write_parquet,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*argv):
        main(argv)
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_builds_dashboard_from_ticket_files(run, tmp_path, output):
    csv_path = write_csv_file(
        tmp_path / "in" / "t.csv",
        [VALID_TICKET, {**VALID_TICKET, "destination_airport": "ccc"}],
    )
    warehouse_dir = str(tmp_path / "warehouse")
    assert "|Dim_Aeropuerto|3|" in run("load-tickets", csv_path, warehouse_dir)
    assert "|200.0|" in run(
        "sql", warehouse_dir, "SELECT sum(ticket_price_usd_est) FROM fact_vuelos"
    )
    slicer_args = [
        "--destinations",
        "CCC",
        "--months",
        "2",
        "2",
        "--date-role",
        "booking",
    ]
    assert "|card|flights|1.0|" in run("dashboard", warehouse_dir, output, *slicer_args)
    assert "|CCC|1|" in run("show", output, "top_destinations")


def test_warehouse_load_maintenance_and_analytics_commands(run, tmp_path, output):
    csv_path = write_csv_file(
        tmp_path / "in" / "t.csv", [make_ticket(1), make_ticket(2)]
    )
    landing_dir = write_parquet(
        tmp_path / "landing" / "raw_flights.parquet", [make_ticket(1), make_ticket(2)]
    )
    warehouse_dir = str(tmp_path / "warehouse")
    repaired_dir = str(tmp_path / "repaired")
    assert "|Fact_Vuelos|2|" in run(
        "load-deliveries", csv_path, warehouse_dir, "--strict"
    )
    assert "|Fact_Vuelos|2|" in run("load-pending", landing_dir, warehouse_dir)
    assert "|Fact_Vuelos|2|" in run("repair", warehouse_dir, repaired_dir)
    assert "|Fact_Vuelos|2|" in run("compact", repaired_dir)
    assert "false" not in run("check", repaired_dir, output)
    assert "|2024-03-04|AlphaAir|2|200.0|" in run("summary", repaired_dir, output)
    assert "baseline_error" in run("train", "demand", repaired_dir, output)


def test_batch_and_streaming_ingestion(run, tmp_path, output):
    csv_path = write_csv_file(tmp_path / "in" / "t.csv", [make_ticket(1, seat="?")])
    run("ingest", csv_path, output, "--markers", "?")
    assert "|Economy|NULL|P1|" in run("show", output, "staged_tickets")
    run("stream", "monthly-kpis", csv_path, output, "--format", "csv")
    assert "|A1|2024|3|1|100.0|" in run("show", output, "monthly_kpis")


def test_prints_customers_before_and_after_cleaning(run, tmp_path, output):
    rows = [
        dict(zip(CUSTOMER_COLUMNS, [i, "ANA", "F", "1,5", "", "3/4/2024", "X"]))
        for i in range(7)
    ]
    stdout = run("customers", write_csv_file(tmp_path / "in" / "c.csv", rows), output)
    assert (
        stdout.count("|ANA|F|1,5|NULL|3/4/2024|X|")
        == stdout.count("|Ana|f|1.5|Desconocido|2024-04-03|x|")
        == 5
    )


def test_builds_dashboard_from_posting_files(spark, run, tmp_path, output):
    posting = {
        **dict.fromkeys(POSTING_COLUMNS),
        "job_id": "J1",
        "industry": "i\nt",
        "salary": "100",
    }
    csv_path = write_csv_file(
        tmp_path / "in" / "p.csv",
        [posting, {**posting, "industry": "TECH", "salary": "300"}],
    )
    synonym = {"column_name": "industry", "spelling": "IT", "canonical": "Tech"}
    synonyms_path = write_csv_file(tmp_path / "synonyms" / "s.csv", [synonym])
    assert "|salary_by_industry|Tech|200.0|" in run(
        "postings", csv_path, output, "--synonyms", synonyms_path
    )

    cleaned_store = TableStore.open(spark, f"{output}/cleaned")
    assert collect_sorted(cleaned_store.read("repeated_ids")) == [("J1", 2, 2, 2)]
    assert ("city", 2) in collect_sorted(
        cleaned_store.read("missing_cells"), "column_name", "null_cells"
    )
    rebuilt_warehouse = load_postings(
        cleaned_store.read("postings").filter("salary = 300"), f"{output}/star"
    )
    assert collect_sorted(rebuilt_warehouse.read(FACTS), FACTS.id, "salary") == [
        (1, 300.0)
    ]
