"""AI impact metrics for job postings: yearly trends, skill demand and salary gaps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.text import strip
from starwright.operators.joins import Lookup, look_up
from starwright.operators.medians import group_medians
from starwright.operators.ordering import rank_descending
from starwright.postings.cleaning import read_cleaned_postings
from starwright.sources.scratch import checkpoint


def _fraction(condition: Column) -> Column:
    """Return the fraction of rows where ``condition`` is true, ignoring rows where it is null."""
    return F.avg(condition.cast("int"))


def ai_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of postings that mention AI, require reskilling or are high risk, per industry and year."""
    grouped_postings = read_cleaned_postings(spark, folder).groupBy("industry", "year")
    shares = grouped_postings.agg(
        F.count("*").alias("jobs"),
        _fraction(F.col("ai_mentioned")).alias("ai_share"),
        _fraction(F.col("reskilling_required")).alias("reskilling_share"),
        _fraction(F.col("displacement_risk") == "High").alias("high_risk_share"),
    )
    prior_year_window = (
        Window.partitionBy("industry").orderBy("year").rangeBetween(-1, -1)
    )
    return shares.dropna(subset=["industry", "year"]).withColumn(
        "prior_ai_share", F.max("ai_share").over(prior_year_window)
    )


def skill_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Rank AI skills by posting count within each year, with their share of postings and mean salary."""
    skills = F.transform(
        F.split(F.coalesce("ai_skills", F.lit("")), ","),
        lambda skill: F.lower(strip(skill)),
    )
    # Add an empty-string sentinel skill to every posting to compute yearly totals in the same pass.
    skill = F.explode(F.array_union(skills, F.array(F.lit("")))).alias("skill")
    posting_skills = read_cleaned_postings(spark, folder).select(
        "year", "salary", skill
    )
    counts = posting_skills.groupBy("year", "skill").agg(
        F.count("*").alias("jobs"), F.avg("salary").alias("avg_salary")
    )
    counts = checkpoint(counts).dropna(subset="year")

    yearly_totals = counts.filter("skill = ''").selectExpr("year", "jobs AS postings")
    ranked_skills = rank_descending(
        counts.filter("skill != ''"),
        "jobs",
        "rank",
        within=["year"],
        spread_by=["skill"],
    )
    return look_up(
        ranked_skills, [Lookup(yearly_totals, ["year"])], ["skill"]
    ).selectExpr(
        "year",
        "skill",
        "jobs",
        "jobs / postings AS share",
        "avg_salary",
        "int(rank) AS demand_rank",
    )


def ai_salary_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the exact median salary of postings with and without an AI mention, per industry and seniority."""
    keys = ["industry", "seniority", "ai_mentioned"]
    medians = group_medians(
        read_cleaned_postings(spark, folder).filter("salary > 0"), keys, "salary"
    ).dropna(subset=keys)
    pivoted_df = medians.groupBy("industry", "seniority").agg(
        F.expr("sum(IF(ai_mentioned, count, 0)) AS ai_jobs"),
        F.expr("sum(IF(ai_mentioned, 0, count)) AS other_jobs"),
        F.expr("max(IF(ai_mentioned, median, NULL)) AS ai_median"),
        F.expr("max(IF(ai_mentioned, NULL, median)) AS other_median"),
    )
    return pivoted_df.withColumn("pay_ratio", F.try_divide("ai_median", "other_median"))
