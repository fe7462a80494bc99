"""Customer spend aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.customers.cleaning import get_cleaned_customers
from starwright.functions.totals import mean, compute_partial_totals, row_count, total
from starwright.operators.reshaping import with_null_row


def summarize_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up spend by city and category, by city, and overall.

    Cleaning fills missing spend with 0, which lowers the average; the buyers-only average shows by how much.
    """
    is_buyer = F.col("gasto_q") > 0
    customers_df = get_cleaned_customers(spark, folder).withColumn(
        "buyer_spend", F.when(is_buyer, F.col("gasto_q"))
    )
    grouped = customers_df.groupBy("ciudad", "categoria", is_buyer.alias("is_buyer"))
    totals_df = with_null_row(
        grouped.agg(*compute_partial_totals(["gasto_q", "buyer_spend"]))
    )
    grain = (
        F.when(F.grouping("ciudad") == 1, "all")
        .when(F.grouping("categoria") == 1, "city")
        .otherwise("category")
    )
    metrics = {
        "customers": row_count(),
        "buyers": row_count(where=F.col("is_buyer")),
        "total_spend": total("gasto_q"),
        "avg_spend": mean("gasto_q"),
        "avg_buyer_spend": mean("buyer_spend"),
    }
    summary_df = totals_df.rollup("ciudad", "categoria").agg(
        grain.alias("grain"), *[metric.alias(name) for name, metric in metrics.items()]
    )
    return summary_df.filter("customers > 0 OR grain = 'all'").select(
        "grain", "ciudad", "categoria", *metrics
    )
