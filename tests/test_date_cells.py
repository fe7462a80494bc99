"""Test parsing of a column with mixed date formats."""

import random
from datetime import datetime, timedelta

from starwright.profiling.readings import date_parse_report
from tests.builders import collect_sorted, write_parquet


def read(spark, input_dir, texts, *columns, **options):
    write_parquet(
        input_dir / "raw_dates.parquet",
        list(enumerate(texts)),
        "cell_id bigint, date_text string",
    )
    return [
        row[1:]
        for row in collect_sorted(
            date_parse_report(spark, str(input_dir), **options), "cell_id", *columns
        )
    ]


def test_formatted_timestamps_round_trip(spark, tmp_path):
    formats = [
        "%B %d, %Y %I:%M %p",
        "%d-%b-%y %H:%M",
        "%d.%m.%Y %H:%M",
        "%d/%b/%Y %H:%M",
        "%Y%m%dT%H%M%S",
        "%a, %d %b %Y %H:%M:%S GMT",
        "%A, %B %d, %Y at %H:%M",
        "%Y-%m-%dT%H:%M:%S-06:00",
    ]
    rng = random.Random(0)
    timestamps = [
        datetime(1970, 1, 1) + timedelta(minutes=rng.randrange(50_000_000))
        for _ in range(800)
    ]
    texts = [
        rng.choice([str, str.upper, str.lower])(ts.strftime(rng.choice(formats)))
        for ts in timestamps
    ]
    assert read(spark, tmp_path, texts, "local_time") == [(ts,) for ts in timestamps]


def test_weekday_disambiguates_day_and_month(spark, tmp_path):
    march_4 = datetime(2024, 3, 4)
    april_3 = datetime(2024, 4, 3)
    cases = {
        "03/04/2024": (march_4, april_3, None),
        "3.4.24": (april_3, march_4, None),
        "Mon 03/04/2024": (march_4, None, True),
        "miércoles 03/04/2024": (april_3, None, True),
        "Fri 03/04/2024": (march_4, april_3, False),
        "Friday, March 4th, 2024": (march_4, None, False),
        "2024-03-04": (march_4, None, None),
        "04/04/2024": (datetime(2024, 4, 4), None, None),
        "25/04/2024": (datetime(2024, 4, 25), None, None),
        "Sat 01/07/2023": (datetime(2023, 1, 7), datetime(2023, 7, 1), True),
        "Monday": (None, None, None),
    }
    assert read(
        spark, tmp_path, cases, "local_time", "other_reading", "weekday_agrees"
    ) == list(cases.values())


def test_reports_parse_outcome_for_every_value(spark, tmp_path):
    cases = {
        None: ("missing", None),
        "N/A": ("missing", None),
        "31 de abril de 2025": ("unreadable", None),
        "03/04/2024 23:30-06:00": ("valid", datetime(2024, 4, 4, 5, 30)),
    }
    assert read(spark, tmp_path, cases, "outcome", "utc_time", day_first=True) == list(
        cases.values()
    )
    assert read(spark, tmp_path / "empty", [], "outcome") == []


def test_sample_data_has_low_parse_failure_rate(spark, data_dir):
    outcome_counts = dict(
        date_parse_report(spark, str(data_dir / "sf0.01"))
        .groupBy("outcome")
        .count()
        .collect()
    )
    assert outcome_counts["unreadable"] < 0.03 * outcome_counts["valid"]
