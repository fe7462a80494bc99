"""Deterministic bottom-k sampling: each row has a 64-bit hash, ``draw``, and the lowest hashes form the sample."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MIN_DRAW = -(2**63)


def compute_sampling_thresholds(
    hashed_rows: DataFrame, group_column: str, sample_size: int
) -> DataFrame:
    """Return an inclusive upper bound, ``ceiling``, on the ``sample_size`` lowest hashes in each group.

    The bound rarely admits more than twice that many distinct hashes, so filtering on it leaves few rows to sort
    regardless of the partition count. It only needs a histogram of hash bit lengths, with 64 counters per group.
    """
    bit_length = F.length(F.bin(F.col("draw").bitwiseXOR(_MIN_DRAW))).alias("bits")
    preceding_count = F.sum("count").over(
        Window.partitionBy(group_column).orderBy("bits")
    ) - F.col("count")
    sample_buckets = (
        hashed_rows.groupBy(group_column, bit_length)
        .count()
        .withColumn("lower", preceding_count)
        .filter(F.col("lower") < sample_size)
    )
    threshold = F.expr("shiftrightunsigned(-1L, 64 - max(bits))").bitwiseXOR(_MIN_DRAW)
    return sample_buckets.groupBy(group_column).agg(threshold.alias("ceiling"))
