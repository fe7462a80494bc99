"""The job-postings dashboard: six charts, the KPI cards, and a KPI breakdown by segment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.totals import mean, compute_partial_totals, row_count
from starwright.operators.grouping import cube_non_null_keys
from starwright.plans.integrity import row_counts
from starwright.plans.members import null_if_key_incomplete
from starwright.plans.visuals import CARD, union_visual_data
from starwright.plans.warehouse import Warehouse
from starwright.postings.cleaning import NUMERIC_COLUMNS, read_cleaned_postings
from starwright.postings.star import (
    FACTS,
    LABELS,
    append_postings,
    build_star,
    open_star,
)
from starwright.sources.scratch import checkpoint, new_scratch_path
from starwright.sources.store import publish_tables

# A chart's data source: an open warehouse, a warehouse location, or a folder of raw postings.
Source = Warehouse | str

KPIS = ("jobs", "avg_salary", "avg_ai_intensity", "avg_automation_risk")

# Each chart's label and measure.
CHARTS = {
    "jobs_by_year": ("year", "jobs"),
    "ai_by_seniority": ("seniority", "avg_ai_intensity"),
    "risk_by_industry": ("industry", "avg_automation_risk"),
    "salary_by_industry": ("industry", "avg_salary"),
    "jobs_by_region": ("region", "jobs"),
    "jobs_by_company_size": ("company_size", "jobs"),
}
SEGMENTS = ("year", "region", "industry", "seniority")


def kpi_aggregates(*names: str) -> list[Column]:
    """Build aggregate expressions that compute the given ``KPIS`` from partial aggregates."""
    return [
        (row_count() if name == "jobs" else mean(name.removeprefix("avg_"))).alias(name)
        for name in names
    ]


def _aggregate_chart(totals: DataFrame, chart_name: str) -> DataFrame:
    label, kpi = CHARTS[chart_name]
    return totals.dropna(subset=label).groupBy(label).agg(*kpi_aggregates(kpi))


def refresh_from_star(warehouse: Warehouse, output: str) -> DataFrame:
    """Overwrite every dashboard table from a single fact table scan and return all data points."""
    labels = {label: LABELS[label] for label, _ in CHARTS.values()}
    totals = checkpoint(
        warehouse.facts(**labels)
        .groupBy(*labels)
        .agg(*compute_partial_totals(NUMERIC_COLUMNS))
    )
    visuals = {name: _aggregate_chart(totals, name) for name in CHARTS} | {
        CARD: totals.agg(*kpi_aggregates(*KPIS))
    }
    return union_visual_data(publish_tables(warehouse.spark, output, visuals), CHARTS)


def refresh_dashboard(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from the postings in ``folder`` and refresh the dashboard, both under ``output``."""
    output = output or new_scratch_path(spark, "postings")
    return refresh_from_star(
        build_star(spark, folder, f"{output}/star"), f"{output}/dashboard"
    )


def append_and_compare(
    postings: DataFrame, location: str, output: str, batch_id: str | None = None
) -> DataFrame:
    """Append cleaned postings to an existing warehouse and refresh its dashboard.

    Returns every data point and each dimension's row count (``members``), with pre-load values in ``amount_before``.
    """

    def refresh_metrics(warehouse: Warehouse) -> DataFrame:
        dimension_counts = row_counts(warehouse).filter(
            F.col("table_name") != FACTS.name
        )
        member_metrics = dimension_counts.selectExpr(
            "'members'", "replace(table_name, 'dim_')", "double(row_count)"
        )
        return refresh_from_star(warehouse, output).union(member_metrics)

    before_df = refresh_metrics(
        open_star(postings.sparkSession, location)
    ).withColumnRenamed("amount", "amount_before")
    return before_df.join(
        refresh_metrics(append_postings(postings, location, batch_id)),
        ["visual", "label"],
        "right",
    )


def _load_partial_totals(
    spark: SparkSession, source: Source, *labels: str
) -> DataFrame:
    """Compute partial aggregates from a warehouse, or from raw postings with the labels a load would produce."""
    warehouse = (
        source
        if isinstance(source, Warehouse)
        else open_star(spark, source, allow_new=True)
    )
    if warehouse is source or warehouse.store.folders(FACTS.name):
        return warehouse.totals(**{label: LABELS[label] for label in labels})
    postings = read_cleaned_postings(spark, source)
    return postings.groupBy(
        *[null_if_key_incomplete(LABELS[label]).alias(label) for label in labels]
    ).agg(*compute_partial_totals(NUMERIC_COLUMNS))


def _load_chart(spark: SparkSession, source: Source, chart_name: str) -> DataFrame:
    label, _ = CHARTS[chart_name]
    return _aggregate_chart(_load_partial_totals(spark, source, label), chart_name)


def jobs_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Count postings per year."""
    return _load_chart(spark, source, "jobs_by_year")


def ai_by_seniority(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean AI intensity per seniority level."""
    return _load_chart(spark, source, "ai_by_seniority")


def risk_by_industry(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean automation risk per industry."""
    return _load_chart(spark, source, "risk_by_industry")


def salary_by_industry(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean salary per industry."""
    return _load_chart(spark, source, "salary_by_industry")


def jobs_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Count postings per region, excluding those with an incomplete location."""
    return _load_chart(spark, source, "jobs_by_region")


def jobs_by_company_size(spark: SparkSession, source: Source) -> DataFrame:
    """Count postings per company size, excluding those with a null company."""
    return _load_chart(spark, source, "jobs_by_company_size")


def kpi_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the posting count and the mean salary, AI intensity and automation risk."""
    return _load_partial_totals(spark, source).agg(*kpi_aggregates(*KPIS))


def segment_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a KPI cube over year, region, industry and seniority. Null marks a rollup across all values."""
    return cube_non_null_keys(
        _load_partial_totals(spark, source, *SEGMENTS), SEGMENTS, kpi_aggregates(*KPIS)
    )
