"""The five retail feeds as data: keys, cleansers and validation rules.

One generic silver job (:mod:`lakeshore.plans.silver`) runs any of these
specs, and a caller can add a feed by writing another one.  Nothing here
touches Spark data; a spec only names columns and Column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column

from lakeshore.functions import cleansers as cl
from lakeshore.functions import rules as r

LANDING_COLUMNS = ("ingestion_time", "ingest_seq", "source_file")


@dataclass(frozen=True)
class EntitySpec:
    """How one bronze feed becomes a silver table.

    ``cleansers`` maps a column to the function that cleanses it, keys
    included (they are trimmed before dedup).  ``rules`` are built lazily so a
    spec can be declared at import time without an active Spark session.
    ``silver_columns`` is the silver column order; unnamed bronze columns
    pass through after them.
    """

    source_name: str
    bronze_table: str
    keys: tuple[str, ...]
    cleansers: dict[str, Callable[[Column], Column]]
    rule_factory: Callable[[], list[r.Rule]]
    silver_columns: tuple[str, ...]
    dim_columns: tuple[str, ...] = field(default=())

    @property
    def pipeline_name(self) -> str:
        return f"load_{self.source_name}_silver"

    @property
    def activity_name(self) -> str:
        return f"cleanse_and_merge_{self.source_name}"

    @property
    def raw_columns(self) -> tuple[str, ...]:
        """Bronze columns whose raw text the quarantine keeps."""
        return tuple(c for c in self.silver_columns if c not in LANDING_COLUMNS)

    def rules(self) -> list[r.Rule]:
        return self.rule_factory()


def _sales_rules() -> list[r.Rule]:
    return [r.require_not_null("order_id"), r.require_not_null("customer_id"),
            r.require_not_null("product_id"), r.require_not_null("store_id"),
            r.require_positive("order_amount"), r.require_not_null("order_timestamp")]


def _inventory_rules() -> list[r.Rule]:
    return [r.require_not_null("inventory_id"), r.require_not_null("product_id"),
            r.require_not_null("store_id"), r.require_non_negative("available_quantity")]


def _customer_rules() -> list[r.Rule]:
    return [r.require_not_null("customer_id"), r.require_not_null("full_name"),
            r.require_email("email_address"), r.require_not_null("registration_date")]


def _product_rules() -> list[r.Rule]:
    return [r.require_not_null("product_id"), r.require_not_null("product_name"),
            r.require_not_null("unit_price"), r.require_in("is_active_flag", [True, False])]


def _store_rules() -> list[r.Rule]:
    return [r.require_not_null("store_id"), r.require_not_null("store_name"),
            r.require_not_null("store_type")]


SALES = EntitySpec(
    source_name="sales",
    bronze_table="bronze_sales",
    keys=("order_id",),
    cleansers={
        "order_id": cl.trim_text,
        "customer_id": cl.trim_text,
        "product_id": cl.trim_text,
        "store_id": cl.trim_text,
        "order_amount": cl.amount_from_text,
        "sales_channel": cl.lower_text,
        "order_timestamp": cl.epoch_or_timestamp,
    },
    rule_factory=_sales_rules,
    silver_columns=("order_id", "customer_id", "product_id", "store_id", "order_amount",
                    "sales_channel", "order_timestamp", "channel_type", *LANDING_COLUMNS),
)

INVENTORY = EntitySpec(
    source_name="inventory",
    bronze_table="bronze_inventory",
    keys=("product_id", "store_id"),
    cleansers={
        "product_id": cl.trim_text,
        "store_id": cl.trim_text,
        "inventory_id": cl.trim_text,
        "available_quantity": cl.int_or_null,
        "inventory_status": cl.lower_text,
        "last_restock_date": cl.epoch_or_date,
    },
    rule_factory=_inventory_rules,
    silver_columns=("product_id", "store_id", "inventory_id", "available_quantity",
                    "inventory_status", "last_restock_date", *LANDING_COLUMNS),
)

CUSTOMERS = EntitySpec(
    source_name="customers",
    bronze_table="bronze_customers",
    keys=("customer_id",),
    cleansers={
        "customer_id": cl.trim_text,
        "full_name": cl.title_text,
        "email_address": cl.lower_text,
        "city": cl.title_without_digits,
        "province": cl.standardize_code,
        "registration_date": cl.to_date_any,
        "is_loyalty_member": cl.flag_from_tokens,
    },
    rule_factory=_customer_rules,
    silver_columns=("customer_id", "full_name", "email_address", "city", "province",
                    "registration_date", "is_loyalty_member", *LANDING_COLUMNS),
    dim_columns=("customer_id", "full_name", "email_address", "city", "province",
                 "registration_date", "is_loyalty_member"),
)

PRODUCTS = EntitySpec(
    source_name="products",
    bronze_table="bronze_products",
    keys=("product_id",),
    cleansers={
        "product_id": cl.trim_text,
        "product_name": cl.trim_text,
        "product_category": cl.trim_text,
        "brand": cl.trim_text,
        "unit_price": cl.price_from_text,
        "is_active_flag": cl.flag_from_number,
    },
    rule_factory=_product_rules,
    silver_columns=("product_id", "product_name", "product_category", "brand", "unit_price",
                    "is_active_flag", *LANDING_COLUMNS),
    dim_columns=("product_id", "product_name", "product_category", "unit_price", "brand",
                 "is_active_flag"),
)

STORES = EntitySpec(
    source_name="stores",
    bronze_table="bronze_stores",
    keys=("store_id",),
    cleansers={
        "store_id": cl.trim_text,
        "store_name": cl.trim_text,
        "store_type": cl.lower_text,
        "city": cl.trim_text,
        "province": cl.trim_text,
        "store_manager_name": cl.trim_text,
    },
    rule_factory=_store_rules,
    silver_columns=("store_id", "store_name", "store_type", "city", "province",
                    "store_manager_name", *LANDING_COLUMNS),
    dim_columns=("store_id", "store_name", "store_type", "city", "province",
                 "store_manager_name"),
)

ALL_SPECS = (CUSTOMERS, PRODUCTS, STORES, SALES, INVENTORY)
SPECS = {s.source_name: s for s in ALL_SPECS}
