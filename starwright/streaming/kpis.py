"""Streaming KPI aggregations that are updated as tickets arrive.

Tickets can arrive days or months after their flight and must still be counted, so there is no watermark.
The state is one row per airline and month, or per airport and day, regardless of ticket volume.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starwright.flights.cleaning import clean_columns
from starwright.flights.schema import DELAY, DURATION, PRICE
from starwright.streaming.runtime import start_upserts

MONTHLY_KPIS = "monthly_kpis"
DELAY_WINDOWS = "delay_windows"


def start_monthly_kpis(
    tickets: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the dashboard KPIs per airline code and departure month. Null keys form their own groups."""
    month_columns = {
        "anio": F.year("departure_datetime"),
        "mes": F.month("departure_datetime"),
    }
    keys = ["airline_code", *month_columns]
    kpis_df = (
        clean_columns(tickets)
        .withColumns(month_columns)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("flights"),
            F.sum(PRICE).alias("revenue"),
            F.avg(PRICE).alias("avg_price"),
            F.sum(DELAY).alias("total_delay"),
            F.avg(DURATION).alias("avg_duration"),
        )
    )
    return start_upserts(
        kpis_df, output, MONTHLY_KPIS, keys, F.zeroifnull("anio"), interval
    )


def start_delay_windows(
    tickets: DataFrame, output: str, interval: str | None = None, days: int = 7
) -> StreamingQuery:
    """Upsert delay metrics per destination over sliding windows of ``days`` calendar days, with a one-day slide."""
    flights_df = clean_columns(tickets).selectExpr(
        "destination_airport", "date(departure_datetime) AS day", DELAY
    )
    exploded_df = flights_df.withColumn(
        "days_in", F.explode(F.lit(list(range(days))))
    ).dropna()
    keys = {
        "destination": F.col("destination_airport"),
        "window_start": F.date_sub("day", "days_in"),
    }
    grouped = exploded_df.withColumns(keys).groupBy(*keys)
    delays_df = grouped.agg(
        F.count("*").alias("tickets"),
        F.count_if(F.col(DELAY) > 0).alias("delayed"),
        F.sum(DELAY).alias("total_delay"),
        F.max(DELAY).alias("max_delay"),
    )
    return start_upserts(
        delays_df, output, DELAY_WINDOWS, list(keys), F.year("window_start"), interval
    )
