"""Deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.ordering import top_per_group


def stratified_sample(
    df: DataFrame, strata: Sequence[str], row_id: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` rows uniformly from each stratum, keeping all rows of smaller strata.

    Adds ``stratum_rows`` and the ``weight`` that scales the sample to the population. The sample depends
    only on the row ids and the seed, not on how the input is partitioned.
    """
    keyed = df.withColumn("_stratum", F.struct(*strata))
    sample = top_per_group(
        keyed,
        ["_stratum"],
        [F.xxhash64(row_id, F.lit(seed)), row_id],
        sample_size,
        "_draw",
    )
    stratum_sizes = keyed.groupBy("_stratum").agg(F.count("*").alias("stratum_rows"))
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(sample_size))
    return sample.join(stratum_sizes, "_stratum").select(
        *df.columns, "stratum_rows", weight.alias("weight")
    )
