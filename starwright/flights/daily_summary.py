"""Summary by departure date and airline, updated incrementally without rescanning old facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.flights.schema import (
    AIRLINE,
    DELAY,
    DEPARTURE,
    FACTS,
    PRICE,
    Location,
    open_warehouse,
)
from starwright.flights.slicers import measures
from starwright.functions.totals import merge_partial_totals
from starwright.plans.warehouse import Warehouse
from starwright.sources.scratch import checkpoint, new_scratch_path
from starwright.sources.store import TableStore

SUMMARY_TABLE = "daily_summary"
_GROUP_COLUMNS = {
    "fecha": DEPARTURE["fecha"],
    "nombre_aerolinea": AIRLINE["nombre_aerolinea"],
}


def _merge_daily_totals(totals_df: DataFrame) -> DataFrame:
    return totals_df.groupBy(*_GROUP_COLUMNS).agg(*merge_partial_totals([PRICE, DELAY]))


def refresh_summary(
    warehouse: Warehouse, store: TableStore, max_fact_id: int
) -> TableStore:
    """Merge facts above the high-water mark, up to ``max_fact_id``. Late-arriving facts count toward their departure date.

    The high-water mark is committed with the totals, so an interrupted or repeated refresh never double-counts.
    """
    high_water_mark = store.progress.get("merged_through")
    is_new = F.col(FACTS.id) <= max_fact_id
    if high_water_mark is not None:
        if max_fact_id <= high_water_mark:
            return store
        is_new &= F.col(FACTS.id) > high_water_mark
    changes_df = checkpoint(
        _merge_daily_totals(warehouse.totals(where=is_new, **_GROUP_COLUMNS))
    )
    revision = store.revise()
    revision.merge(
        SUMMARY_TABLE,
        changes_df,
        F.zeroifnull(F.year("fecha")),
        lambda existing_df, new_df: _merge_daily_totals(
            existing_df.unionByName(new_df)
        ),
    )
    return revision.commit(merged_through=max_fact_id)


def read_summary(store: TableStore) -> DataFrame:
    """Compute final measures from the stored daily totals. Unknown dates and airlines form groups, so no fact is lost."""
    return (
        store.read(SUMMARY_TABLE)
        .groupBy(*_GROUP_COLUMNS)
        .agg(*measures("flights", "revenue", "avg_price", "total_delay"))
    )


def build_daily_summary(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Incrementally refresh the summary at ``output`` and return it.

    The backlog is processed in ``num_batches`` fact id ranges, so an interruption loses only the batch in progress.
    """
    warehouse = open_warehouse(spark, location)
    store = TableStore.open(spark, output or new_scratch_path(spark, "summary"))
    start_id = store.progress.get("merged_through", 0)
    end_id = warehouse.last_id(FACTS)
    for batch_number in range(1, num_batches + 1):
        store = refresh_summary(
            warehouse,
            store,
            min(end_id, start_id + (end_id - start_id) * batch_number // num_batches),
        )
    return read_summary(store)
