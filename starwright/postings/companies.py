"""Fuzzy matching of misspelled company names, which would otherwise split an employer across dimension members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.matching import (
    group_by_shared_key,
    one_edit_candidates,
    one_edit_keys,
    summarize_groups,
)
from starwright.postings.cleaning import read_cleaned_postings
from starwright.sources.scratch import staging_area
from starwright.sources.tables import repartition_small_input


def group_spellings(postings: DataFrame) -> DataFrame:
    """Cluster company names into connected components, linking names within one edit of each other, ignoring case.

    The spelling with the most postings is the group's ``canonical`` name.
    """
    counts = postings.groupBy("company").agg(F.count("*").alias("jobs"))
    with staging_area(postings.sparkSession) as stage:
        names = stage(
            counts.withColumn("node", F.monotonically_increasing_id())
        ).dropna(subset="company")
        lowercase_names = repartition_small_input(names, "node").withColumn(
            "name", F.lower("company")
        )
        match_keys = one_edit_keys(
            one_edit_candidates(lowercase_names, "node", "name"), "node", "name"
        )
        return summarize_groups(
            names,
            group_by_shared_key(match_keys),
            F.min(F.struct(F.negative("jobs"), "company"))["company"].alias(
                "canonical"
            ),
            F.count("*").alias("spellings"),
            F.sum("jobs").alias("group_jobs"),
        ).drop("node")


def spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company name in the cleaned postings from ``folder`` with its spelling group."""
    return group_spellings(read_cleaned_postings(spark, folder))
