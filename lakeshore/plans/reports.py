"""Sales, customer and stock reports over the star schema.

Every function takes gold DataFrames and returns a report DataFrame.
Revenue is ``sum`` of each ``order_amount`` first cast to ``decimal(18,2)``
(half up), so totals are exact and independent of row order.  All groupings
aggregate map-side before the shuffle, so a hot key (the guest customer,
the web shop) is pre-reduced in every task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.cleansers import money, standardize_code
from lakeshore.session import materialize
from lakeshore.operators.ranking import count_below
from lakeshore.plans.gold import lookup, with_presence

MONEY = "decimal(18,2)"


def revenue(c: str = "order_amount") -> Column:
    return F.sum(money(c)).cast(MONEY)


def ratio_money(num: Column, den: Column) -> Column:
    """``num / den`` rounded half up to cents."""
    return F.round(num / den, 2).cast(MONEY)


def with_share(grouped: DataFrame, col: str = "revenue", out: str = "revenue_share") -> DataFrame:
    """Each group's share of the column total.  Only for reports with a
    bounded number of groups (provinces, loyalty states): the total is a
    window over the grouped rows, which run in one task."""
    total = F.sum(col).over(Window.partitionBy())
    return grouped.withColumn(out, (F.col(col) / total).cast("double"))


def yearly_sales(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(F.year("order_timestamp").cast("int").alias("year"))
            .agg(revenue().alias("revenue"), F.count(F.lit(1)).alias("order_count")))


def daily_sales(fact: DataFrame) -> DataFrame:
    """Revenue, orders and distinct buyers per UTC day of the order time."""
    return (fact.groupBy(F.to_date("order_timestamp").alias("order_date"))
            .agg(revenue().alias("revenue"), F.count(F.lit(1)).alias("order_count"),
                 F.countDistinct("customer_id").alias("buyers")))


def per_customer(fact: DataFrame) -> DataFrame:
    """Sales summed up before they meet the customers, so that a customer with
    very many sales (the guest) is one row in the join."""
    return fact.groupBy("customer_id").agg(F.sum(money("order_amount")).alias("_revenue"),
                                           F.count(F.lit(1)).alias("_orders"))


def totals() -> list[Column]:
    """Revenue and orders of rows that :func:`per_customer` made."""
    return [F.sum("_revenue").cast(MONEY).alias("revenue"), F.sum("_orders").alias("order_count")]


def sales_by_province(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Per store province, standardised like customer provinces; unmatched
    sales and NULL provinces form one NULL group."""
    joined = lookup(fact, dim_store, ["store_id"], {"province": "_province"})
    grouped = (joined.groupBy(standardize_code(F.col("_province")).alias("province"))
               .agg(revenue().alias("revenue"), F.count(F.lit(1)).alias("order_count")))
    return with_share(grouped)


def sales_by_customer_province(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    joined = lookup(per_customer(fact), dim_customer, ["customer_id"], ["province"])
    grouped = joined.groupBy("province").agg(*totals())
    return with_share(grouped)


def _top(fact: DataFrame, dim: DataFrame, key: str, name: str, k: int) -> DataFrame:
    per_key = (fact.groupBy(key)
               .agg(revenue().alias("revenue"), F.count(F.lit(1)).alias("order_count")))
    # orderBy + limit plans as a per-partition top-k merged once.
    top = per_key.orderBy(F.col("revenue").desc(), F.col(key).asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col(key).asc())).cast("int"))
    # At most k rows: broadcasting them is bounded by k, and the dimension stays
    # where it is.  Rows without a name are added back from the ranking itself.
    columns = ["rank", key, "revenue", "order_count"]
    named = dim.select(key, name).join(F.broadcast(ranked), key).select(*columns, name)
    unnamed = ranked.select(*columns, F.lit(None).cast("string").alias(name))
    return (named.unionByName(unnamed).groupBy(*columns).agg(F.max(name).alias(name))
            .select("rank", key, name, "revenue", "order_count"))


def top_customers(fact: DataFrame, dim_customer: DataFrame, k: int = 10) -> DataFrame:
    return _top(fact, dim_customer, "customer_id", "full_name", k)


def top_stores(fact: DataFrame, dim_store: DataFrame, k: int = 10) -> DataFrame:
    return _top(fact, dim_store, "store_id", "store_name", k)


def monthly_sales_by_store(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("store_id",
                         F.trunc(F.to_date("order_timestamp"), "month").alias("month"))
            .agg(revenue().alias("revenue"), F.count(F.lit(1)).alias("order_count"),
                 F.countDistinct("customer_id").alias("distinct_customers")))


def sales_by_channel(fact: DataFrame) -> DataFrame:
    out = (fact.groupBy("sales_channel")
           .agg(revenue().alias("revenue"), F.count(F.lit(1)).alias("order_count")))
    return out.withColumn("avg_order_amount", ratio_money(F.col("revenue"), F.col("order_count")))


def channel_mix_by_month(fact: DataFrame) -> DataFrame:
    """Each sales channel's share of a month's orders and revenue; the window runs over
    one row per month and channel."""
    grouped = (fact.groupBy(F.trunc(F.to_date("order_timestamp"), "month").alias("month"),
                            "sales_channel")
               .agg(F.count(F.lit(1)).alias("order_count"), revenue().alias("revenue")))

    def share(c: str) -> Column:
        total = F.sum(c).over(Window.partitionBy("month"))
        return F.try_divide(F.col(c), total).cast("double").alias(c.split("_")[0] + "_share")

    return grouped.select("*", share("order_count"), share("revenue"))


def revenue_by_category_brand(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Over a fact with the ``units`` of each sale."""
    joined = lookup(fact, dim_product, ["product_id"], ["product_category", "brand"])
    return (joined.groupBy("product_category", "brand")
            .agg(revenue().alias("revenue"), F.sum("units").alias("units_sold"),
                 F.count(F.lit(1)).alias("order_count"),
                 F.countDistinct("product_id").alias("distinct_products")))


def loyalty_revenue_split(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    joined = lookup(per_customer(fact), dim_customer, ["customer_id"], ["is_loyalty_member"])
    grouped = (joined.groupBy("is_loyalty_member")
               .agg(F.count("customer_id").alias("buyers"), *totals()))
    return with_share(grouped).select("is_loyalty_member", "buyers", "revenue",
                                      "order_count", "revenue_share")


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    out = (fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.min("order_timestamp").alias("first_order_at"),
                F.max("order_timestamp").alias("last_order_at"),
                F.count(F.lit(1)).alias("order_count"),
                revenue().alias("revenue")))
    return out.select(
        "customer_id", "first_order_at", "last_order_at", "order_count", "revenue",
        ratio_money(F.col("revenue"), F.col("order_count")).alias("avg_order_value"),
        F.datediff(F.to_date("last_order_at"), F.to_date("first_order_at"))
        .cast("int").alias("active_days"))


def new_customers_by_month(dim_customer: DataFrame) -> DataFrame:
    return (dim_customer.groupBy(F.trunc("registration_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_customers"),
                 F.count_if(F.col("is_loyalty_member")).alias("loyalty_members"),
                 F.count_if(F.col("is_loyalty_member").isNull()).alias("unknown_loyalty")))


def repeat_customer_rate(fact: DataFrame) -> DataFrame:
    per_buyer = (fact.where(F.col("customer_id").isNotNull())
                 .groupBy(F.year("order_timestamp").cast("int").alias("year"), "customer_id")
                 .agg(F.count(F.lit(1)).alias("n")))
    out = (per_buyer.groupBy("year")
           .agg(F.count(F.lit(1)).alias("buyers"),
                F.count_if(F.col("n") >= 2).alias("repeat_buyers")))
    return out.withColumn("repeat_rate", (F.col("repeat_buyers") / F.col("buyers")).cast("double"))


def buyer_cohort_retention(fact: DataFrame) -> DataFrame:
    """How many of the customers who first bought in a month buy in later months.
    Sales dated 1970 are misread dates and left out.  Everything after the first
    aggregation has one row per customer and month."""
    month = F.trunc(F.to_date("order_timestamp"), "month")
    buys = (fact.where(F.col("customer_id").isNotNull() & (F.year("order_timestamp") != 1970))
            .groupBy("customer_id", month.alias("month"))
            .agg(F.sum(money("order_amount")).alias("_revenue")))
    first = buys.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between("month", "cohort_month").cast("int")
    return (buys.join(first, "customer_id").groupBy("cohort_month", since.alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active_buyers"), F.sum("_revenue").cast(MONEY).alias("revenue"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active_buyers",
                    (F.col("active_buyers") / F.col("cohort_size")).alias("retention"), "revenue"))


def store_type_performance(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    joined = lookup(fact, dim_store, ["store_id"], ["store_type"])
    out = (joined.groupBy("store_type")
           .agg(F.countDistinct("store_id").alias("stores"),
                revenue().alias("revenue"), F.count(F.lit(1)).alias("order_count")))
    return out.withColumn("revenue_per_store", ratio_money(F.col("revenue"), F.col("stores")))


def customer_profile(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Every dimension customer with purchase totals and favourite store."""
    totals = (fact.groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("order_count"), revenue().alias("revenue"),
                   F.max("order_timestamp").alias("last_order_at")))
    # Sales per (customer, store) first, so the favourite-store pick sees one
    # row per store a customer used, however many sales that customer has.
    per_store = (fact.where(F.col("store_id").isNotNull())
                 .groupBy("customer_id", "store_id").agg(F.count(F.lit(1)).alias("n")))
    favourite = (per_store.groupBy("customer_id")
                 .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("store_id")))
                      .alias("_fav"))
                 .select("customer_id", F.col("_fav.store_id").alias("top_store_id")))
    out = (dim_customer.select("customer_id", "full_name", "email_address", "province",
                               "is_loyalty_member")
           .join(totals, "customer_id", "left")
           .join(favourite, "customer_id", "left"))
    return out.select(
        "customer_id", "full_name", "email_address", "province", "is_loyalty_member",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("revenue", F.lit(0).cast(MONEY)).cast(MONEY).alias("revenue"),
        "last_order_at", "top_store_id")


def rfm_customer_segments(fact: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5.  A score is
    ``1 + floor(5 * L / N)``, with L the customers strictly worse on that
    measure, so ties share a score."""
    buyers = fact.where(F.col("customer_id").isNotNull())
    # The per-customer measures are written once; the as-of date, the count
    # and the three rank passes all read them instead of recomputing the fact.
    per = materialize(buyers.groupBy("customer_id")
                      .agg(F.max(F.to_date("order_timestamp")).alias("_last"),
                           F.count(F.lit(1)).alias("frequency"), revenue().alias("monetary")),
                      "rfm-measures")
    as_of_days = per.agg(F.unix_date(F.max("_last"))).collect()[0][0]
    as_of = dt.date(1970, 1, 1) + dt.timedelta(days=int(as_of_days or 0))
    per = (per.withColumn("recency_days", F.datediff(F.lit(as_of), F.col("_last")).cast("int"))
           .drop("_last"))
    n = per.count()
    per = count_below(per, "recency_days", "_lr", descending=True)
    per = count_below(per, "frequency", "_lf")
    per = count_below(per, "monetary", "_lm")

    def score(c: str) -> Column:
        return (F.lit(1) + F.floor(F.lit(5) * F.col(c) / F.lit(max(n, 1)))).cast("int")

    return per.select("customer_id", "recency_days", "frequency", "monetary",
                      score("_lr").alias("r_score"), score("_lf").alias("f_score"),
                      score("_lm").alias("m_score"))


# -- stock -------------------------------------------------------------------

def stock_position_by_store(inventory: DataFrame) -> DataFrame:
    return (inventory.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.sum(F.col("available_quantity").cast("bigint")).cast("bigint")
                 .alias("total_quantity"),
                 F.count_if(F.col("available_quantity") == 0).alias("out_of_stock_products"),
                 F.max("last_restock_date").alias("last_restock_at")))


def low_stock_alerts(inventory: DataFrame, dim_product: DataFrame, dim_store: DataFrame,
                     threshold: int = 10) -> DataFrame:
    low = inventory.where(F.col("available_quantity") < threshold).select(
        "product_id", "store_id", "available_quantity", "inventory_status", "last_restock_date")
    low = lookup(low, dim_product, ["product_id"], ["product_name"])
    return lookup(low, dim_store, ["store_id"], ["store_name"]).select(
        "product_id", "store_id", "available_quantity", "inventory_status", "last_restock_date",
        "product_name", "store_name")


def inventory_orphans(inventory: DataFrame, dim_product: DataFrame, dim_store: DataFrame) -> DataFrame:
    out = inventory.select("product_id", "store_id", "inventory_id", "available_quantity")
    out = with_presence(out, dim_product, "product_id", "missing_product")
    out = with_presence(out, dim_store, "store_id", "missing_store")
    return out.where(F.col("missing_product") | F.col("missing_store")).select(
        "product_id", "store_id", "inventory_id", "available_quantity", "missing_product",
        "missing_store")


def sales_without_inventory(fact: DataFrame, inventory: DataFrame) -> DataFrame:
    per_pair = (fact.groupBy("product_id", "store_id")
                .agg(F.count(F.lit(1)).alias("order_count"), revenue().alias("revenue"),
                     F.max("order_timestamp").alias("last_order_at")))
    return per_pair.join(inventory.select("product_id", "store_id"),
                         ["product_id", "store_id"], "left_anti")


def inventory_status_conflicts(inventory: DataFrame) -> DataFrame:
    """Statuses that contradict the quantity: out of stock with units on
    hand, or in stock / low with none."""
    status, qty = F.col("inventory_status"), F.col("available_quantity")
    conflict = (((status == "out_of_stock") & (qty > 0))
                | (status.isin("in_stock", "low") & (qty == 0)))
    return inventory.where(conflict).select(
        "product_id", "store_id", "available_quantity", "inventory_status", "ingestion_time")


def dashboards(fact_sales: DataFrame, dim_customer: DataFrame, dim_store: DataFrame,
               **others: DataFrame) -> DataFrame:
    """The four dashboard reports in one table: ``dashboard`` (the report's name),
    ``item`` (the group's id or name as text), ``item_name``, and the reports' own
    columns, NULL where a report has none."""
    parts = {"sales_by_province": (sales_by_province(fact_sales, dim_store), "province", None),
             "top_customers": (top_customers(fact_sales, dim_customer), "customer_id", "full_name"),
             "top_stores": (top_stores(fact_sales, dim_store), "store_id", "store_name"),
             "yearly_sales": (yearly_sales(fact_sales), "year", None)}

    def own(rows: DataFrame, c: str, kind: str) -> Column:
        return (F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c)

    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("dashboard"), F.col(item).cast("string").alias("item"),
                    F.lit(None).cast("string").alias("item_name") if label is None
                    else F.col(label).alias("item_name"),
                    own(rows, "rank", "int"), "revenue", "order_count",
                    own(rows, "revenue_share", "double"))
        for name, (rows, item, label) in parts.items()])
