"""Customer cleaning and entity resolution tests. All records, including their typos, are synthetic."""

from datetime import date

from starwright.customers import cleaning, identity
from starwright.sources.store import TableStore
from starwright.sources.tables import string_schema
from tests.builders import make_df, collect_sorted, write_parquet

SCHEMA = string_schema(cleaning.CUSTOMER_COLUMNS)


def test_deduplicates_before_normalizing(spark):
    ana = ("1", " ana-maría ", "F ", "1,015", None, "03/04/2024", "HOGAR")
    rows = [
        ana,
        ana[:4] + ("N/A",) + ana[5:],
        ("1", "ANA-MARÍA", *ana[2:]),
        ("2", "  ", "m", "junk", " ", "", None),
    ]
    rows += [("NA", "No Id", "f"), ("3", "", "f"), ("4", "No Gender", None)]
    clean_ana = ("1", "Ana-María", "f", 1.01, "Desconocido", date(2024, 4, 3), "hogar")
    blank_name_row = ("2", "", "m", 0.0, "", None, None)
    assert collect_sorted(cleaning.clean(make_df(spark, rows, SCHEMA))) == [
        clean_ana,
        clean_ana,
        blank_name_row,
    ]


def test_fuzzy_match_resolves_identities_and_builds_master_records(
    spark, tmp_path, output
):
    people = {
        "1": [
            ("1", "Mirna Toledo", "F", "Altavia", "2021-01-01"),
            ("2", "MIRNA TOLÉDO", "Femenino", "altavia", "2022-01-01"),
            ("2", "Mirna Toledo", "f", "Bajamar", "2023-01-01"),
            ("3", "Mirna Tolledo", "f", "Bajamar", "2024-01-01"),
            ("3", "Cliente de Mostrador", "f", "Bajamar", "2025-01-01"),
        ],
        "4": [("4", "Mirna Toledo", "f", "Cerrado", "2021-01-01")],
        "5": [("5", "Mirno Toledo", "m", "Altavia", "2021-01-01")],
        "6": [("6", "Cliente de Mostrador", "f", "Bajamar", "2021-01-01")],
        "7": [("7", "Cliente de Mostradr", "f", "Bajamar", "2021-01-01")],
        "8": [("8", "Runa Pales", "f", None, "2021-01-01")],
        "9": [("9", "Runa Pales", "f", None, "2021-01-01")],
    }
    people |= {
        f"x{i}": [(f"x{i}", "Venta Rapida", "fm"[i % 2], "Altavia", "2021-01-01")]
        for i in range(20)
    }
    rows = [
        (*record[:3], "1", *record[3:], None)
        for records in people.values()
        for record in records
    ]
    input_dir = write_parquet(tmp_path / "raw_customers.parquet", rows, SCHEMA)
    matched_df = identity.fuzzy_match(
        spark, input_dir, output, [*identity.PLACEHOLDER_NAMES, "Venta Rápida"]
    )

    expected = [
        (person_key, len(records), record[0])
        for person_key, records in people.items()
        for record in records
    ]
    assert collect_sorted(matched_df, "person_key", "records", "id_cliente") == sorted(
        expected
    )
    master_rows = collect_sorted(
        TableStore.open(spark, output).read(identity.MASTER_TABLE),
        "person_key",
        "nombre",
        "ciudad",
    )
    assert [row[0] for row in master_rows] == sorted(people)
    assert master_rows[0] == ("1", "Mirna Toledo", "Bajamar")


def test_matching_ignores_gender_spelling_and_same_name_in_other_cities(spark):
    people = [
        ("a", "mujer", "Altavia"),
        ("b", "F", "Altavia"),
        ("c", "M", "Altavia"),
        ("d", "maybe", "Altavia"),
    ]
    people += [(f"x{i}", "fm"[i % 2], f"City {i}") for i in range(1000)]
    rows = [
        (customer_id, "Alex Mora", gender, "1", city, None, None)
        for customer_id, gender, city in people
    ]
    matched_df = identity.match_records(cleaning.clean(make_df(spark, rows, SCHEMA)))
    assert collect_sorted(
        matched_df.filter("records > 1"), "id_cliente", "person_key"
    ) == [("a", "a"), ("b", "a")]
