"""Tests for model performance against baselines on held-out years and for behavior with minimal training data."""

import shutil
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from starwright.flights.schema import AIRLINES, AIRPORTS, FACTS, TIMES, open_warehouse
from starwright.models import delay_risk, demand, postings, segments, ticket_price
from starwright.models.training import EVALUATION, load_model
from starwright.sources.store import TableStore
from tests.builders import make_df, collect_sorted, write_parquet

MONTHS = [(year, month) for year in (2022, 2023, 2024) for month in range(1, 13)]


@pytest.fixture
def sample(data_dir):
    return str(data_dir / "sf0.01")


def read_evaluation(spark, output):
    return TableStore.open(spark, output).read(EVALUATION)


def write_warehouse(path, facts):
    """Write a warehouse with the given facts, two airlines, two airports and one time dimension row per month."""
    time_rows = [
        (i, date(year, month, 1), year, 1, month, 1, "08:00:00")
        for i, (year, month) in enumerate(MONTHS)
    ]
    write_parquet(path / f"{TIMES.name}.parquet", time_rows, TIMES.schema)
    write_parquet(
        path / f"{AIRLINES.name}.parquet",
        [(0, "A", "Prompt"), (1, "B", "Tardy")],
        AIRLINES.schema,
    )
    write_parquet(
        path / f"{AIRPORTS.name}.parquet", [(0, "AAA"), (1, "BBB")], AIRPORTS.schema
    )
    fact_rows = [{FACTS.id: i, **fact} for i, fact in enumerate(facts)]
    return write_parquet(path / f"{FACTS.name}.parquet", fact_rows, FACTS.schema)


def test_delay_risk_trains_on_earlier_years_only(spark, tmp_path, output):
    facts = [
        {
            "id_aerolinea": airline,
            "id_fecha_salida": month,
            "status": "delayed " if flight < num_delayed else "ON_TIME",
        }
        for airline, num_delayed in ((0, 1), (1, 7), (None, 4), (99, 4))
        for month in range(len(MONTHS))
        for flight in range(10)
    ]
    path = write_warehouse(tmp_path / "true", facts)
    scores = dict(
        collect_sorted(
            delay_risk.delay_risk(spark, path, output), FACTS.id, "probability"
        )
    )
    row_count, loss, baseline = read_evaluation(spark, output).first()
    assert row_count == len(scores) == len(facts) / 3
    assert loss < 0.9 * baseline

    features_df = delay_risk.flight_features(open_warehouse(spark, path)).filter(
        "anio = 2024"
    )
    saved_model_scores_df = delay_risk.score_flights(
        features_df, load_model(spark, output)
    )
    assert (
        dict(collect_sorted(saved_model_scores_df, FACTS.id, "probability")) == scores
    )

    relabeled_facts = [
        {**fact, "status": "DELAYED"} if i in scores else fact
        for i, fact in enumerate(facts)
    ]
    rescored_df = delay_risk.delay_risk(
        spark, write_warehouse(tmp_path / "altered", relabeled_facts)
    )
    assert dict(collect_sorted(rescored_df, FACTS.id, "probability")) == pytest.approx(
        scores
    )


def test_no_model_is_saved_without_training_rows(spark, tmp_path, output):
    path = write_warehouse(
        tmp_path / "w",
        [{"id_fecha_salida": 0, "status": "DELAYED", "ticket_price_usd_est": 9.0}],
    )
    assert collect_sorted(delay_risk.delay_risk(spark, path, output)) == [
        (0, True, 0.5)
    ]
    assert collect_sorted(ticket_price.expected_fares(spark, path)) == [(0, 9.0, None)]
    with pytest.raises(FileNotFoundError):
        load_model(spark, output)


def test_single_training_row_produces_valid_predictions(spark, tmp_path):
    train_row = {
        "id_fecha_salida": 0,
        "status": "ON_TIME",
        "ticket_price_usd_est": 50.0,
    }
    holdout_row = {
        "id_fecha_salida": 30,
        "status": "DELAYED",
        "ticket_price_usd_est": 70.0,
        "duration_min": 1e300,
    }
    path = write_warehouse(tmp_path, [train_row, holdout_row, {}])
    assert 0 < delay_risk.delay_risk(spark, path).first().probability < 1
    assert collect_sorted(ticket_price.expected_fares(spark, path)) == [
        (1, 70.0, 50.0),
        (2, None, 50.0),
    ]


@pytest.mark.parametrize(
    "job", [ticket_price.expected_fares, postings.expected_salaries]
)
def test_regression_models_halve_median_baseline_mae(spark, sample, output, job):
    predictions = job(spark, sample, output).collect()
    assert all(0 < row.predicted < float("inf") for row in predictions)
    assert any(row[-2] is None for row in predictions)
    _, mae, baseline = read_evaluation(spark, output).first()
    assert mae == pytest.approx(
        np.mean([abs(row[-2] - row.predicted) for row in predictions if row[-2]])
    )
    assert mae < 0.5 * baseline
    assert len(load_model(spark, output).stages) == 3


def test_displacement_ratings_beat_majority_class_baseline(spark, sample, output):
    ratings = collect_sorted(
        postings.displacement_ratings(spark, sample, output),
        "displacement_risk",
        "predicted",
    )
    assert {predicted for rating, predicted in ratings if rating is None} == set(
        postings.RISK_LEVELS
    )
    counts = read_evaluation(spark, output).collect()
    correct_count = sum(
        count for rating, predicted, count in counts if rating == predicted
    )
    majority_count = max(
        sum(count for rating, _, count in counts if rating == level)
        for level in postings.RISK_LEVELS
    )
    assert correct_count - majority_count > 0.25 * sum(count for *_, count in counts)


def test_single_training_class_is_predicted_for_all_rows(spark, sample, tmp_path):
    shutil.copy(f"{sample}/category_synonyms.parquet", tmp_path)
    schema = ", ".join(
        f"{name} string" for name in pq.read_schema(f"{sample}/raw_jobs.parquet").names
    )
    rows = [
        {"posting_year": year, "displacement_risk": "low"} for year in ("2020", "2021")
    ] + [{}]
    ratings_df = postings.displacement_ratings(
        spark, write_parquet(tmp_path / "raw_jobs.parquet", rows, schema)
    )
    assert collect_sorted(ratings_df, "year", "predicted") == [
        (None, "Low"),
        (2021, "Low"),
    ]


def test_segments_form_compact_clusters(spark, sample, output):
    rows = segments.passenger_segments(spark, sample, output).collect()
    points = np.array(
        [[np.log(row.flights), np.log(row.avg_price), row.avg_bags] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row.segment - 1 for row in rows])
    centroids = np.array(
        [
            row[2:]
            for row in collect_sorted(
                TableStore.open(spark, output).read(segments.CENTROIDS_TABLE)
            )
        ]
    )
    assert centroids == pytest.approx(
        np.array([points[labels == segment].mean(axis=0) for segment in range(5)])
    )
    assert ((points - centroids[labels]) ** 2).sum() < 0.5 * (points**2).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() > 0.95


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 5])
def test_up_to_k_distinct_points_get_separate_segments(spark, distinct_points):
    prices = [100.0, 100.1, 100.2, 100.3, 9e9][:distinct_points]
    rows = [(1, price, 0.0) for price in prices + prices[:1] * 300]
    assigned_df = segments.assign_segments(
        make_df(spark, rows, "flights bigint, avg_price double, avg_bags double"), 5, 0
    )
    pairs = set(collect_sorted(assigned_df, "avg_price", "segment"))
    assert len(pairs) == len({segment for _, segment in pairs}) == distinct_points


def test_forecast_captures_seasonality_and_includes_zero_demand_months(
    spark, tmp_path, output
):
    facts = [{"id_aeropuerto_destino": 1, "id_fecha_salida": 3}]
    for i, (year, month) in enumerate(MONTHS):
        facts += [{"id_aeropuerto_destino": 0, "id_fecha_salida": i}] * (
            (year - 2012) * (4 if month == 7 else 1)
        )
    forecast = collect_sorted(
        demand.destination_demand(spark, write_warehouse(tmp_path / "w", facts), output)
    )
    actual_demand = [
        ("AAA", 2024, month, 48 if month == 7 else 12) for month in range(1, 13)
    ]
    assert [row[:4] for row in forecast] == actual_demand + [
        ("BBB", 2024, month, 0) for month in range(1, 13)
    ]
    assert all(row[4] >= 0 for row in forecast)
    _, error, baseline = read_evaluation(spark, output).first()
    assert error < 0.5 * baseline


@pytest.mark.parametrize(
    ("train", "at_most"),
    [(delay_risk.delay_risk, 0.97), (demand.destination_demand, 0.9)],
)
def test_delay_and_demand_models_beat_baselines_on_largest_sample(
    spark, data_dir, output, train, at_most
):
    train(spark, str(data_dir / "sf0.1"), output)
    _, error, baseline = read_evaluation(spark, output).first()
    assert error <= at_most * baseline


def test_forecast_is_empty_for_empty_input(spark, empty_tables):
    assert demand.destination_demand(spark, empty_tables).isEmpty()
