"""Data-quality views of the bronze feeds and of what the loads reject.

All of them reuse the silver load's own plan pieces (trimming, dedup,
cleansers, rules), so they describe exactly what a load does.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.rules import EMAIL_PATTERN, REASONS
from lakeshore.operators.incremental import (
    LANDING_ORDER, any_null, keep_latest, since_watermark)
from lakeshore.operators.sequence import previous_value
from lakeshore.operators.setops import rejected_by_difference
from lakeshore.plans.entities import (
    CUSTOMERS, LANDING_COLUMNS, PRODUCTS, SALES, SPECS, EntitySpec)
from lakeshore.plans.silver import (
    IS_VALID, cleanse, cleansed_rows, judge, judged_increment, needed_columns, rejected_rows,
    silver_order, trim_keys)


def sales_reject_reasons(bronze_sales: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Every row a sales load rejects, with its failed rules and raw text."""
    judged = judged_increment(since_watermark(bronze_sales, mark), SALES)
    return rejected_rows(judged, SALES).select(
        "order_id", "ingest_seq", REASONS, "raw_order_amount", "raw_order_timestamp")


def hidden_valid_versions(bronze_sales: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Orders whose newest increment version fails while an older one passes.

    Every version is judged, then one grouped aggregation per order picks the
    newest version and the newest passing one; it combines map-side, so an
    order with very many versions is never gathered in one place.
    """
    versions = judge(trim_keys(since_watermark(bronze_sales, mark), SALES), SALES)
    versions = versions.where(F.col("order_id").isNotNull())
    order = [F.col("ingestion_time"), F.col("ingest_seq")]
    per = versions.groupBy("order_id").agg(
        F.max(F.struct(*order, F.col(IS_VALID), F.col(REASONS))).alias("_newest"),
        F.max(F.when(F.col(IS_VALID), F.struct(*order))).alias("_valid"))
    return (per.where(~F.col(f"_newest.{IS_VALID}") & F.col("_valid").isNotNull())
            .select("order_id",
                    F.col("_newest.ingest_seq").alias("newest_ingest_seq"),
                    F.col(f"_newest.{REASONS}").alias("newest_reasons"),
                    F.col("_valid.ingest_seq").alias("latest_valid_ingest_seq")))


def email_rejects(bronze_customers: DataFrame) -> DataFrame:
    """Current customers failing only the email rule."""
    judged = judged_increment(bronze_customers, CUSTOMERS)
    only_email = F.col(REASONS) == F.array(F.lit("email_address"))
    return judged.where(only_email).select(
        "customer_id", "ingest_seq", "raw_email_address", "email_address")


def customer_rejects_by_difference(bronze_customers: DataFrame,
                                   mark: dt.datetime | None) -> DataFrame:
    """The older way of finding rejected customers: rows passing the email
    and date filters, minus the valid ones by distinct whole-row difference
    (NULLs compare equal).  Customers failing email or date do not appear."""
    increment = since_watermark(bronze_customers, mark)
    latest = judged_increment(increment, CUSTOMERS)
    cleansed = silver_order(latest, CUSTOMERS)
    filtered = cleansed.where(F.col("email_address").rlike(EMAIL_PATTERN)
                              & F.col("registration_date").isNotNull())
    valid = filtered.where(F.col("customer_id").isNotNull() & F.col("full_name").isNotNull())
    return rejected_by_difference(filtered, valid)


def reject_reason_summary(feeds: Mapping[str, DataFrame],
                          marks: Mapping[str, dt.datetime | None]) -> DataFrame:
    """How many of each load's judged rows fail each rule, per source, for
    the next load from the stored marks.  A row failing two rules counts
    for both."""
    parts = [judged_increment(since_watermark(df, marks.get(name)), SPECS[name])
             .select(F.lit(name).alias("source_name"), REASONS)
             for name, df in feeds.items()]
    judged = _union(parts)
    totals = judged.groupBy("source_name").agg(F.count(F.lit(1)).alias("judged_rows"))
    per_rule = (judged.select("source_name", F.explode(REASONS).alias("rule_name"))
                .groupBy("source_name", "rule_name").agg(F.count(F.lit(1)).alias("rejected_rows")))
    # One row per source on the right: a bounded broadcast.
    return (per_rule.join(F.broadcast(totals), "source_name")
            .select("source_name", "rule_name", "rejected_rows", "judged_rows",
                    (F.col("rejected_rows") / F.col("judged_rows")).cast("double")
                    .alias("reject_share")))


def latest_versions(bronze: DataFrame, spec: EntitySpec) -> DataFrame:
    """The newest landed row of every non-NULL trimmed key, raw values kept
    (keys first, trimmed)."""
    latest = keep_latest(trim_keys(bronze, spec), spec.keys)
    return latest.select(*spec.keys, *[c for c in bronze.columns if c not in spec.keys])


# -- bronze profiles ---------------------------------------------------------

def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_quality_profile(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed and raw column: NULLs, blanks, and values the cleansers turn
    into NULL.  One aggregation pass per feed."""
    parts = []
    for name, df in feeds.items():
        spec = SPECS[name]
        columns = [c for c in df.columns if c not in LANDING_COLUMNS]
        cleansed = cleanse(df.select(*[F.col(c).alias(f"_raw_{c}") for c in columns],
                                     *columns), spec)
        aggs = []
        for c in columns:
            raw = F.col(f"_raw_{c}")
            lost = (raw.isNotNull() & F.col(c).isNull()) if c in spec.cleansers else F.lit(False)
            aggs += [F.count_if(raw.isNull()).alias(f"{c}__null"),
                     F.count_if(raw.isNotNull() & (F.trim(raw.cast("string")) == "")).alias(f"{c}__blank"),
                     F.count_if(lost).alias(f"{c}__lost")]
        row = cleansed.agg(F.count(F.lit(1)).alias("_total"), *aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("null_values"),
                     F.col(f"{c}__blank").alias("blank_values"),
                     F.col(f"{c}__lost").alias("cleansed_to_null"))
            for c in columns]))
        parts.append(row.select(F.lit(name).alias("source_name"), F.col("_total"),
                                stacked.alias("_c"))
                     .select("source_name", F.col("_c.column_name").alias("column_name"),
                             F.col("_total").alias("total_rows"),
                             F.col("_c.null_values").alias("null_values"),
                             F.col("_c.blank_values").alias("blank_values"),
                             F.col("_c.cleansed_to_null").alias("cleansed_to_null")))
    return _union(parts)


def duplicate_versions_report(feeds: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in feeds.items():
        spec = SPECS[name]
        keyed = trim_keys(df, spec)
        totals = keyed.agg(F.count(F.lit(1)).alias("total_rows"),
                           F.countDistinct("ingest_seq").alias("_seqs"))
        per_key = (keyed.where(~any_null(spec.keys)).groupBy(*spec.keys)
                   .agg(F.countDistinct("ingest_seq").alias("_v")))
        keys = per_key.agg(F.count(F.lit(1)).alias("distinct_keys"),
                           F.count_if(F.col("_v") >= 2).alias("multi_version_keys"),
                           F.coalesce(F.max("_v"), F.lit(0)).cast("bigint").alias("max_versions"))
        parts.append(
            totals.withColumn("source_name", F.lit(name))
            .join(keys.withColumn("source_name", F.lit(name)), "source_name")
            .select("source_name", "total_rows",
                    (F.col("total_rows") - F.col("_seqs")).alias("repeated_rows"),
                    "distinct_keys", "multi_version_keys", "max_versions"))
    return _union(parts)


def key_whitespace_collisions(feeds: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in feeds.items():
        keys = list(SPECS[name].keys)
        trimmed = [F.trim(F.col(k)) for k in keys]
        key_value = trimmed[0] if len(keys) == 1 else F.concat_ws("|", *trimmed)
        parts.append(
            df.where(~any_null(keys))
            .groupBy(key_value.alias("key_value"))
            .agg(F.countDistinct(*[F.col(k) for k in keys]).alias("raw_forms"),
                 F.count(F.lit(1)).alias("key_rows"))
            .where(F.col("raw_forms") >= 2)
            .select(F.lit(name).alias("source_name"), "key_value", "raw_forms", "key_rows"))
    return _union(parts)


def province_code_audit(bronze_customers: DataFrame) -> DataFrame:
    cleanse_province = CUSTOMERS.cleansers["province"]
    return (bronze_customers.groupBy(F.col("province").alias("raw_province"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select("raw_province", cleanse_province(F.col("raw_province")).alias("cleansed_province"),
                    "row_count"))


def price_change_history(bronze_products: DataFrame) -> DataFrame:
    """Each change of a product's price between consecutive priced versions."""
    priced = (cleansed_rows(bronze_products, PRODUCTS)
              .where(F.col("product_id").isNotNull() & F.col("unit_price").isNotNull())
              .select("product_id", "ingestion_time", "ingest_seq", "unit_price")
              .distinct())
    prev = previous_value(priced.withColumn("_day", F.to_date("ingestion_time")),
                          ["product_id"], ["ingestion_time", "ingest_seq"], "unit_price",
                          "_day", "old_price")
    changed = prev.where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("unit_price")))
    return changed.select(
        "product_id", F.col("ingestion_time").alias("changed_at"), "ingest_seq", "old_price",
        F.col("unit_price").alias("new_price"),
        F.when(F.col("old_price") != 0,
               (F.col("unit_price") - F.col("old_price")) / F.col("old_price") * 100)
        .cast("double").alias("change_pct"))


def reject_repairs(feeds: dict[str, DataFrame]) -> DataFrame:
    """For every key that ever landed defective, whether a later valid version repaired
    it.  Each landed row is judged on its own and copies count once.  Only the defective
    rows are summed up by key; valid ones are then compared with the last of those."""
    order = F.struct(*LANDING_ORDER)
    parts = []
    for source, bronze in feeds.items():
        spec = SPECS[source]
        keys = list(spec.keys)
        judged = judge(trim_keys(bronze.select(*needed_columns(bronze, spec, keys)), spec), spec)
        judged = judged.where(~any_null(keys)).select(*keys, *LANDING_ORDER, IS_VALID, REASONS)
        bad = (judged.where(~F.col(IS_VALID)).dropDuplicates(["ingest_seq"]).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("rejected_rows"),
            F.min("ingestion_time").alias("first_rejected_at"),
            F.max("ingestion_time").alias("last_rejected_at"),
            F.max_by(F.array_sort(REASONS), order).alias("last_reasons"),
            F.max(order).alias("_last")))
        repairs = (judged.where(IS_VALID).select(*keys, order.alias("_at"))
                   .join(bad.select(*keys, "_last"), keys).where(F.col("_at") > F.col("_last"))
                   .groupBy(*keys).agg(F.min("_at.ingestion_time").alias("repaired_at")))
        parts.append(bad.join(repairs, keys, "left").select(
            F.lit(source).alias("source_name"), F.col(keys[0]).alias("record_id"),
            (F.col(keys[1]) if keys[1:] else F.lit(None).cast("string")).alias("record_store_id"),
            "rejected_rows", "first_rejected_at", "last_rejected_at", "last_reasons", "repaired_at"))
    return reduce(DataFrame.unionByName, parts)
