"""Daily units per product: what the coming weeks will probably bring.

The forecast for a day is the product's mean for that day of the week.  Where weekdays
differ no more than chance explains, it leans towards the product's overall mean: the
spread between weekdays is compared with the noise within them.  All of it follows from
sums and sums of squares per product and weekday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORECAST_DAYS = 28
HISTORY_WEEKS = 52


def daily_units(sales: DataFrame) -> DataFrame:
    """Units per product and UTC date, over sales with their ``units``."""
    return sales.groupBy("product_id", F.to_date("order_timestamp").alias("day")).agg(
        F.sum("units").alias("units"))


def weekday_rates(history: DataFrame, weeks: int = HISTORY_WEEKS) -> DataFrame:
    """``product_id`` and ``rates``: the units to expect on each day of the week, Monday
    first.  Days without a row count as 0."""
    day = F.weekday("day")
    sums = history.groupBy("product_id").agg(
        F.array(*[F.sum(F.when(day == d, F.col("units")).otherwise(0)) / weeks
                  for d in range(7)]).alias("means"),
        F.sum(F.col("units").cast("double") * F.col("units")).alias("squares"))

    def total(values):
        return F.reduce(values, F.lit(0.0), lambda a, x: a + x)

    mean = total(F.col("means")) / 7
    noise = (F.col("squares") - weeks * total(F.transform("means", lambda m: m * m))) / (
        7 * weeks - 7)
    spread = total(F.transform("means", lambda m: (m - F.col("mean")) ** 2)) / 6
    trust = F.when(F.col("spread") > 0, F.greatest(
        F.lit(0.0), 1 - F.greatest(noise, F.lit(0.0)) / weeks / F.col("spread"))).otherwise(0.0)
    return (sums.withColumn("mean", mean).withColumn("spread", spread).withColumn("trust", trust)
            .select("product_id", F.transform("means", lambda m: F.greatest(
                F.lit(0.0), F.col("mean") + F.col("trust") * (m - F.col("mean")))).alias("rates")))


def demand_forecast(sales: DataFrame, newest: dt.date | None, days: int = FORECAST_DAYS,
                    weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Forecast the ``days`` days up to ``newest`` from the ``weeks`` weeks before them,
    next to what was then sold: one row per day and product sold in those weeks."""
    last = F.lit(newest).cast("date")
    first = F.date_sub(last, days - 1)
    units = daily_units(sales.where(F.to_date("order_timestamp") >= F.date_sub(first, 7 * weeks)))
    rates = weekday_rates(units.where(F.col("day") < first), weeks)
    dates = rates.withColumn("day", F.explode(F.sequence(first, last)))
    return dates.join(units, ["product_id", "day"], "left").select(
        "product_id", F.col("day").alias("forecast_date"),
        F.get("rates", F.weekday("day")).alias("forecast_units"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("actual_units"))
