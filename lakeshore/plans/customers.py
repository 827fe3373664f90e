"""Customers over time, and which accounts belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.operators.incremental import LANDING_ORDER
from lakeshore.operators.sequence import previous_value
from lakeshore.operators.shared_values import group_by_shared_values
from lakeshore.functions.cleansers import money
from lakeshore.plans.entities import EntitySpec
from lakeshore.plans.silver import IS_VALID, judge, needed_columns, trim_keys


def valid_versions(bronze: DataFrame, spec: EntitySpec, columns) -> DataFrame:
    """Every valid landed version of a feed's keys, each judged on its own, with its
    landing order.  Copies of a row count once."""
    judged = judge(trim_keys(bronze.select(*needed_columns(bronze, spec, columns)), spec), spec)
    return (judged.where(IS_VALID).select(*columns, *LANDING_ORDER)
            .dropDuplicates([*spec.keys, *LANDING_ORDER]))


def history(bronze: DataFrame, spec: EntitySpec) -> DataFrame:
    """A dimension's rows with the periods in which they held: ``period``,
    ``valid_from``, ``valid_to`` and ``is_current``.  Neighbouring versions that agree
    in all its columns are one period; a value that returns starts a new one.

    Versions are compared day by day, so that a key with very many of them is not one
    task's work; only the first versions of periods are then put in order by key."""
    attributes = [c for c in spec.dim_columns if c not in spec.keys]
    versions = (valid_versions(bronze, spec, spec.dim_columns)
                .withColumn("_attributes", F.struct(*attributes))
                .withColumn("_day", F.to_date("ingestion_time")))
    starts = previous_value(versions, spec.keys, LANDING_ORDER, "_attributes", "_day",
                            "_before").where(~F.col("_attributes").eqNullSafe(F.col("_before")))
    order = Window.partitionBy(*spec.keys).orderBy(*LANDING_ORDER)
    until = F.lead("ingestion_time").over(order)
    return starts.select(*spec.keys, F.row_number().over(order).cast("int").alias("period"),
                         *attributes, F.col("ingestion_time").alias("valid_from"),
                         until.alias("valid_to"), until.isNull().alias("is_current"))


def identities(dim_customer: DataFrame) -> DataFrame:
    """The person each account seems to belong to: ``person_id``, the least account id
    of the person, and how many ``accounts`` they have.  Accounts are linked by the same
    email address, or by the same name and city."""
    def filled(c: str):
        return F.when(F.trim(c) != "", F.col(c))

    links = dim_customer.select("customer_id", F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), filled("email_address").alias("a"),
                 F.lit("").alias("b")),
        F.struct(F.lit("name").alias("kind"), filled("full_name").alias("a"),
                 filled("city").alias("b")))).alias("value"))
    links = links.withColumn("value", F.when(
        F.col("value.a").isNotNull() & F.col("value.b").isNotNull(), F.col("value")))
    groups = group_by_shared_values(links, "customer_id", "value")
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("accounts"))
    return groups.join(sizes, "group").select(
        "customer_id", F.col("group").alias("person_id"), "accounts")


def golden_records(accounts: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per person of :func:`identities`: the ids of all accounts, each attribute
    from the newest account that has it, and the purchases of all accounts.  ``accounts``
    are silver customers with their landing order.  Sales are summed up per account
    before they meet it."""
    bought = fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum(money("order_amount")).alias("_revenue"),
        F.max("order_timestamp").alias("_last"))

    def newest(c: str):
        return F.max_by(c, F.when(F.trim(c) != "", F.struct(*LANDING_ORDER, "customer_id"))).alias(c)

    return (accounts.join(identities(accounts).select("customer_id", "person_id"), "customer_id")
            .join(bought, "customer_id", "left").groupBy("person_id")
            .agg(F.array_sort(F.collect_list("customer_id")).alias("account_ids"),
                 *map(newest, ("full_name", "email_address", "city", "province")),
                 F.min("registration_date").alias("registration_date"),
                 F.max("is_loyalty_member").alias("is_loyalty_member"),
                 F.coalesce(F.sum("_orders"), F.lit(0)).alias("order_count"),
                 F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
                 F.max("_last").alias("last_order_at")))
