"""Monitor the ticket stream for airlines, airports and passengers missing from the warehouse dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starwright.flights.cleaning import clean_columns
from starwright.flights.schema import AIRLINES, AIRPORTS, PASSENGERS
from starwright.operators.joins import fits_broadcast
from starwright.operators.reshaping import union_all
from starwright.plans.warehouse import Warehouse
from starwright.sources.scratch import staging_area
from starwright.sources.store import TableStore
from starwright.streaming.runtime import start_increments

UNKNOWN_MEMBERS = "unknown_members"

_DIMENSIONS_BY_KIND = {
    "airline": AIRLINES,
    "airport": AIRPORTS,
    "passenger": PASSENGERS,
}
_MEMBER_KEY_COLUMNS = ["kind", "natural_key"]
_SCHEMA = "kind string, natural_key string, tickets bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"


def start_member_watch(
    tickets: DataFrame,
    output: str,
    warehouse: Warehouse,
    interval: str | None = None,
    compact_every: int = 50,
) -> StreamingQuery:
    """Start a query that tracks each unknown dimension member's ticket count and first and last seen times.

    Each micro-batch is aggregated by member before it is joined to the dimensions, so a hot passenger key
    cannot skew the join. The partial counts are appended and only compacted periodically, so read the
    table with :func:`read_unknown_members`. No state is stored for known members.
    """
    dimension_keys = union_all(
        warehouse.read(dimension)
        .select(F.lit(kind), *dimension.key)
        .toDF(*_MEMBER_KEY_COLUMNS)
        for kind, dimension in _DIMENSIONS_BY_KIND.items()
    )

    def process_batch(store: TableStore, batch_df: DataFrame, batch_id: int) -> None:
        revision = store.revise()
        with staging_area(store.spark) as stage:
            members = stage(
                _aggregate_by_member(
                    _extract_member_references(clean_columns(batch_df))
                )
            )
            # Broadcast a small batch to filter the dimensions during the scan and avoid shuffling them.
            known_keys = (
                dimension_keys.join(
                    F.broadcast(members), _MEMBER_KEY_COLUMNS, "left_semi"
                )
                if fits_broadcast(members)
                else dimension_keys
            )
            revision.append(
                UNKNOWN_MEMBERS,
                members.join(known_keys.distinct(), _MEMBER_KEY_COLUMNS, "left_anti"),
            )
        if len(revision.folders(UNKNOWN_MEMBERS)) > compact_every:
            revision.replace(
                UNKNOWN_MEMBERS, _aggregate_by_member(revision.read(UNKNOWN_MEMBERS))
            )
        revision.commit(increment=batch_id)

    return start_increments(tickets, output, process_batch, interval)


def read_unknown_members(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per unknown member, as of the last committed micro-batch."""
    return _aggregate_by_member(
        TableStore.open(spark, output).read(UNKNOWN_MEMBERS, _SCHEMA)
    )


def _extract_member_references(tickets: DataFrame) -> DataFrame:
    """Unpivot each ticket to one row per referenced member. An identical origin and destination count once."""
    stack_expr = (
        "stack(4, 'airline', airline_code, 'passenger', passenger_id, 'airport', origin_airport, "
        "'airport', nullif(destination_airport, origin_airport)) AS (kind, natural_key)"
    )
    return tickets.selectExpr(
        stack_expr,
        "1 AS tickets",
        "received_at AS first_seen",
        "received_at AS last_seen",
    ).dropna()


def _aggregate_by_member(df: DataFrame) -> DataFrame:
    return df.groupBy(*_MEMBER_KEY_COLUMNS).agg(
        F.sum("tickets").alias("tickets"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
