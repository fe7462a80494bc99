"""Streaming deduplication of tickets that sellers resend, however late the duplicates arrive."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starwright.flights.schema import TICKET_COLUMNS
from starwright.sources.tables import string_schema
from starwright.streaming.runtime import start

_NUM_SALT_BUCKETS = 1024
_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Tracking the total row count costs RocksDB an extra lookup for every new key.
_TRACK_TOTAL_ROWS_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def start_deduplication(
    tickets: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append each distinct ticket once. Tickets are duplicates if all their raw values are equal.

    Seen tickets are retained indefinitely as 32-byte fingerprints in an on-disk state store. On a stream,
    ``dropDuplicates`` shuffles every row, so all copies of a repeatedly resent ticket would go to one task.
    To avoid this skew, a first pass salts rows by a hash of ``row_id`` and keeps one copy per salt.
    """
    fingerprint = F.unhex(F.sha2(F.to_json(F.array(*TICKET_COLUMNS)), 256)).alias(
        "fingerprint"
    )
    salted_df = tickets.select(
        "row_id",
        *TICKET_COLUMNS,
        fingerprint,
        F.pmod(F.hash("row_id"), F.lit(_NUM_SALT_BUCKETS)).alias("salt"),
    )
    deduped_df = salted_df.dropDuplicates(["fingerprint", "salt"]).dropDuplicates(
        ["fingerprint"]
    )
    writer = (
        deduped_df.drop("fingerprint", "salt")
        .writeStream.format("parquet")
        .option("path", f"{output}/tickets")
    )
    with _use_rocksdb_state_store(tickets.sparkSession):
        return start(writer, output, interval)


def read_distinct_tickets(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated tickets from all committed micro-batches."""
    return spark.read.schema(f"row_id bigint, {string_schema(TICKET_COLUMNS)}").parquet(
        f"{output}/tickets"
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to the RocksDB state store without row count tracking. Explicit settings take precedence."""
    defaults = {
        _STATE_STORE_PROVIDER_CONF: _ROCKSDB_PROVIDER,
        _TRACK_TOTAL_ROWS_CONF: "false",
    }
    unset_keys = [key for key in defaults if not spark.conf.get(key, None)]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
