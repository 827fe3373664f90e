"""The four dashboards from totals that changes keep current.

A sale that is new counts once, one that was replaced counts minus once.  Summed per
store, customer and year, such changes update stored totals without reading the other
sales, and their running sums tell how the dashboards stood at the end of any month.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.cleansers import money, standardize_code
from lakeshore.operators.incremental import keep_latest, since_watermark
from lakeshore.plans.entities import CUSTOMERS, SALES, STORES, EntitySpec
from lakeshore.plans.reports import MONEY
from lakeshore.plans.silver import IS_VALID, judge, needed_columns, trim_keys
from lakeshore.session import materialize
from lakeshore.sources.store import Lakehouse

SALE_COLUMNS = ("store_id", "customer_id", "order_timestamp", "order_amount")
TOTALS_TABLE = "sales_totals"
TOP = 10


def summed(changes: DataFrame, *by: str) -> DataFrame:
    """``kind`` (store, customer or year), ``item``, ``revenue`` and ``order_count`` of
    sales with a ``sign``, 1 or -1."""
    items = F.array(*[F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("item"))
                      for kind, value in (("store", F.col("store_id")),
                                          ("customer", F.col("customer_id")),
                                          ("year", F.year("order_timestamp")))])
    return add_up(changes.select(
        *by, F.inline(items), (F.col("sign") * money("order_amount")).alias("revenue"),
        F.col("sign").cast("bigint").alias("order_count")), *by)


def add_up(totals: DataFrame, *by: str) -> DataFrame:
    return totals.groupBy(*by, "kind", "item").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("order_count").alias("order_count"))


def updated_totals(totals: DataFrame | None, silver: DataFrame | None, rows: DataFrame) -> DataFrame:
    """``totals`` of the sales in ``silver`` after ``rows`` were merged into it by
    ``order_id``.  Items without any sale left are dropped."""
    changes = rows.select(*SALE_COLUMNS, F.lit(1).alias("sign"))
    if silver is not None:
        replaced = silver.join(rows.select(*SALES.keys), list(SALES.keys), "left_semi")
        changes = changes.unionByName(replaced.select(*SALE_COLUMNS, F.lit(-1).alias("sign")))
        if totals is None:
            changes = changes.unionByName(silver.select(*SALE_COLUMNS, F.lit(1).alias("sign")))
    new = summed(changes)
    return add_up(new if totals is None else totals.unionByName(new)).where("order_count <> 0")


def follow_sales(lake: Lakehouse, silver: DataFrame | None, rows: DataFrame) -> dict[str, DataFrame]:
    """What a sales load passes as ``derive`` to keep the stored totals in step with
    silver: both become current at once, so a load that is started again counts no sale
    twice.  Only the sales it replaces are looked up."""
    return {TOTALS_TABLE: updated_totals(lake.read_table(TOTALS_TABLE), silver, rows)}


def dashboards(totals: DataFrame, customers: DataFrame, stores: DataFrame) -> DataFrame:
    """The dashboards of every ``month`` in ``totals``.  Customers and stores count for
    the months from ``since`` on and before ``until``."""
    def of(kind: str) -> DataFrame:
        return totals.where(F.col("kind") == kind).drop("kind")

    def named(rows: DataFrame, dim: DataFrame, key: str, *columns: str) -> DataFrame:
        known = dim.select(F.col(key).alias("_key"), *columns, "since", "until")
        return rows.join(known, (F.col("item") == F.col("_key")) & (F.col("month") >= F.col("since"))
                         & (F.col("until").isNull() | (F.col("month") < F.col("until"))), "left")

    def top(kind: str, dim: DataFrame, key: str, name: str) -> DataFrame:
        best = Window.partitionBy("month").orderBy(F.col("revenue").desc(), "item")
        ranked = of(kind).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP)
        return named(ranked, dim, key, name).withColumnRenamed(name, "item_name")

    provinces = (named(of("store"), stores, "store_id", "province")
                 .groupBy("month", standardize_code(F.col("province")).alias("item"))
                 .agg(F.sum("revenue").cast(MONEY).alias("revenue"),
                      F.sum("order_count").alias("order_count")))
    everything = F.sum("revenue").over(Window.partitionBy("month"))
    parts = {"sales_by_province": provinces.withColumn("revenue_share", F.col("revenue") / everything),
             "top_customers": top("customer", customers, "customer_id", "full_name"),
             "top_stores": top("store", stores, "store_id", "store_name"),
             "yearly_sales": of("year")}

    def own(rows: DataFrame, c: str, kind: str) -> Column:
        return (F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c)

    return reduce(DataFrame.unionByName, [
        rows.select("month", F.lit(name).alias("dashboard"), "item", own(rows, "item_name", "string"),
                    own(rows, "rank", "int"), "revenue", "order_count",
                    own(rows, "revenue_share", "double")) for name, rows in parts.items()])


def current_dashboards(totals: DataFrame, dim_customer: DataFrame, dim_store: DataFrame) -> DataFrame:
    """The dashboards from stored totals and the dimensions as they are."""
    now = F.lit(dt.date(1970, 1, 1))
    always = {"since": now, "until": F.lit(None).cast("date")}
    return dashboards(totals.withColumn("month", now), dim_customer.withColumns(always),
                      dim_store.withColumns(always)).drop("month")


def month_of(c: str) -> Column:
    return F.trunc(F.to_date(c), "month")


def month_end_rows(bronze: DataFrame, spec: EntitySpec, *columns: str) -> DataFrame:
    """The rows of a feed's silver table at the ends of months: each stood from the month
    ``since`` until before the month ``until``, in which a newer version landed.  Versions
    are reduced to the last of each month before they are put in order."""
    rows = trim_keys(since_watermark(bronze, None).select(
        *needed_columns(bronze, spec, columns)), spec).withColumn("since", month_of("ingestion_time"))
    latest = keep_latest(rows, [*spec.keys, "since"])
    until = F.lead("since").over(Window.partitionBy(*spec.keys).orderBy("since"))
    return (judge(latest.withColumn("until", until), spec).where(IS_VALID)
            .select(*columns, "since", "until"))


def dashboard_month_ends(sales: DataFrame, customers: DataFrame, stores: DataFrame) -> DataFrame:
    """The dashboards at the end of every month in which sales landed, from the raw feeds."""
    # One row per calendar month.
    landed = sorted(r[0] for r in sales.select(month_of("ingestion_time")).distinct().collect())
    months = F.array(*map(F.lit, landed)) if landed else F.array().cast("array<date>")
    change = F.array(F.struct(F.col("since").alias("month"), F.lit(1).alias("sign")),
                     F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")))
    changes = month_end_rows(sales, SALES, *SALE_COLUMNS).select(
        *SALE_COLUMNS, F.inline(change)).where("month IS NOT NULL")
    order = Window.partitionBy("kind", "item").orderBy("month")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    standing = (summed(changes, "month")
                .withColumns({"revenue": F.sum("revenue").over(running).cast(MONEY),
                              "order_count": F.sum("order_count").over(running),
                              "until": F.lead("month").over(order)})
                .where("order_count > 0")
                .withColumn("month", F.explode(F.filter(months, lambda m: (m >= F.col("month")) & (
                    F.col("until").isNull() | (m < F.col("until"))))))
                .drop("until"))
    return dashboards(materialize(standing, "month-end-totals"),
                      month_end_rows(customers, CUSTOMERS, "customer_id", "full_name"),
                      month_end_rows(stores, STORES, "store_id", "store_name", "province"))
