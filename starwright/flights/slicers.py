"""The dashboard's four slicers and the measures they filter."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.flights.schema import (
    AIRLINE,
    DELAY,
    DEPARTURE,
    DESTINATION,
    DURATION,
    FLIGHT_STAR,
    PRICE,
    Location,
    open_warehouse,
)
from starwright.functions.totals import (
    ROW_COUNT_COLUMN,
    mean,
    merge_partial_totals,
    row_count,
    total,
)
from starwright.operators.grouping import cube_non_null_keys
from starwright.plans.star import Label, Role
from starwright.plans.warehouse import Selection
from starwright.sources.scratch import new_scratch_path
from starwright.sources.store import publish_tables


@dataclass(frozen=True)
class Slicers:
    """Filters on the fact table. Values within a slicer are combined with OR, and slicers with AND.

    An unset slicer matches every fact. An active slicer excludes facts whose value for it is null.
    ``months`` is an inclusive range; both ``months`` and ``year`` apply to the date of ``date_role``.
    """

    airlines: Sequence[str] | None = None
    destinations: Sequence[str] | None = None
    months: tuple[int, int] | None = None
    year: int | None = None
    date_role: Role = DEPARTURE

    @property
    def labels(self) -> dict[str, Label]:
        """The dimension columns that the slicers filter on."""
        return {
            "airline": AIRLINE["nombre_aerolinea"],
            "destination": DESTINATION["airport_code"],
            "anio": self.date_role["anio"],
            "mes": self.date_role["mes"],
        }

    @property
    def selection(self) -> Selection:
        """The active slicers as (label, predicate) pairs that the warehouse can push down."""
        return [
            (self.labels[name], predicate) for name, predicate in self._tests().items()
        ]

    def conditions(self) -> dict[str, Column]:
        """Return the filter condition of each active slicer, for rows that already have the label columns."""
        return {
            name: predicate(F.col(name)) for name, predicate in self._tests().items()
        }

    def _tests(self) -> dict[str, Callable[[Column], Column]]:
        predicates = {}
        if self.airlines is not None:
            predicates["airline"] = lambda name: name.isin(list(self.airlines))
        if self.destinations is not None:
            predicates["destination"] = lambda code: code.isin(list(self.destinations))
        if self.year is not None:
            predicates["anio"] = lambda year: year == self.year
        if self.months is not None:
            predicates["mes"] = lambda month: month.between(*self.months)
        return predicates

    def passes(self, ignoring: str | None = None) -> Column:
        """Combine the active slicers' conditions with AND, optionally skipping the label named by ``ignoring``."""
        return reduce(
            and_,
            [
                condition
                for label, condition in self.conditions().items()
                if label != ignoring
            ],
            F.lit(True),
        )


NO_FILTERS = Slicers()

# The slicer panel's default selection: two large carriers at the main hubs, in high season.
MAIN_CARRIERS = Slicers(
    ("Aerovelmar", "Brumaval Air"), ("QAV", "XEL", "QOM"), months=(3, 10), year=2024
)

MEASURES = ("flights", "revenue", "avg_price", "total_delay", "avg_duration")

_SLICER_NAMES = {
    "airline": "airline",
    "destination": "destination",
    "mes": "month",
    "anio": "year",
}


def measures(*names: str) -> list[Column]:
    """Return the named ``MEASURES`` as aggregates over partial totals. Zeros imputed during cleaning are included."""
    definitions = {
        "flights": row_count(),
        "revenue": total(PRICE),
        "avg_price": mean(PRICE),
        "total_delay": total(DELAY),
        "avg_duration": mean(DURATION),
    }
    return [definitions[name].alias(name) for name in names]


def compute_sliced_measures(
    spark: SparkSession,
    location: Location,
    slicers: Slicers = MAIN_CARRIERS,
    measure_names: Sequence[str] = MEASURES,
    **group_by: Label,
) -> DataFrame:
    """Compute measures for the selected facts, grouped by the ``group_by`` labels or as one row of KPI cards.

    Only roles used for filtering or grouping are joined, and the joins drop only facts with no match in those roles.
    """
    group_labels = {f"by_{name}": label for name, label in group_by.items()}
    required_roles = [label.role for label in group_by.values()]
    totals = open_warehouse(spark, location).totals(
        required=required_roles, selection=slicers.selection, **group_labels
    )
    return (
        totals.groupBy(*group_labels)
        .agg(*measures(*measure_names))
        .toDF(*group_by, *measure_names)
    )


def cards_for_airlines(
    spark: SparkSession,
    location: Location,
    airlines: Sequence[str] = MAIN_CARRIERS.airlines,
) -> DataFrame:
    """Return the KPI cards for the given airline names."""
    return compute_sliced_measures(spark, location, Slicers(airlines=airlines))


def cards_for_destinations(
    spark: SparkSession,
    location: Location,
    airport_codes: Sequence[str] = MAIN_CARRIERS.destinations,
) -> DataFrame:
    """Return the KPI cards for flights to the given airports."""
    return compute_sliced_measures(spark, location, Slicers(destinations=airport_codes))


def cards_for_months(
    spark: SparkSession,
    location: Location,
    months: tuple[int, int] = MAIN_CARRIERS.months,
) -> DataFrame:
    """Return the KPI cards for a range of departure months, across all years."""
    return compute_sliced_measures(spark, location, Slicers(months=months))


def cards_for_year(
    spark: SparkSession, location: Location, year: int = MAIN_CARRIERS.year
) -> DataFrame:
    """Return the KPI cards for the given departure year."""
    return compute_sliced_measures(spark, location, Slicers(year=year))


def get_slicer_options(
    spark: SparkSession, location: Location, slicers: Slicers = MAIN_CARRIERS
) -> DataFrame:
    """Return each slicer's options, with flight counts cross-filtered by the other slicers."""
    totals = open_warehouse(spark, location).totals(**slicers.labels)
    base_counts = totals.groupBy(*slicers.labels).agg(*merge_partial_totals([]))
    conditions = slicers.conditions()
    option_structs = [
        F.struct(
            F.lit(slicer).alias("slicer"),
            F.col(label).cast("string").alias("choice"),
            conditions.get(label, F.lit(False)).alias("selected"),
            slicers.passes(ignoring=label).alias("shown"),
        )
        for label, slicer in _SLICER_NAMES.items()
    ]
    options = base_counts.select(
        ROW_COUNT_COLUMN, F.inline(F.array(*option_structs))
    ).dropna(subset="choice")
    option_counts = options.groupBy("slicer", "choice", "selected").agg(
        row_count(where=F.col("shown")).alias("flights")
    )
    return option_counts.select("slicer", "choice", "flights", "selected")


def build_slicer_cube(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Write a cube of measures for every combination of single slicer values, so the dashboard never scans the facts.

    A null in a slicer's column means that the slicer is unset.
    """
    labels = NO_FILTERS.labels
    base_totals = (
        open_warehouse(spark, location)
        .totals(**labels)
        .groupBy(*labels)
        .agg(*merge_partial_totals(FLIGHT_STAR.measures))
    )
    cube = cube_non_null_keys(base_totals, list(labels), measures(*MEASURES))
    return publish_tables(
        spark, output or new_scratch_path(spark, "dashboard"), {"slicer_cube": cube}
    ).read("slicer_cube")
