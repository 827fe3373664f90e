"""The warehouse route: stage all of bronze, merge by the silver rules, and
export silver through a declared name and type mapping.

Staging is truncated and reloaded with every bronze row on each run, reading
nested landing folders without turning folder names into columns.  The load
itself is the ordinary silver load; the mark advances only after both
exports (typed silver and rejected rows) are written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.plans.entities import CUSTOMERS, INVENTORY, EntitySpec
from lakeshore.plans.silver import SilverLoad
from lakeshore.sources.store import Lakehouse
from lakeshore.sources.tables import scan_recursive

# Declared export mappings: (silver column, export type), in export order.
CUSTOMER_EXPORT = (
    ("customer_id", "int"), ("full_name", "string"), ("email_address", "string"),
    ("city", "string"), ("province", "string"), ("registration_date", "timestamp"),
    ("is_loyalty_member", "boolean"),
)
INVENTORY_EXPORT = (
    ("inventory_id", "int"), ("product_id", "int"), ("store_id", "int"),
    ("available_quantity", "int"), ("last_restock_date", "timestamp"),
    ("inventory_status", "string"),
)
EXPORTS = {"customers": CUSTOMER_EXPORT, "inventory": INVENTORY_EXPORT}


def typed(df: DataFrame, mapping: tuple[tuple[str, str], ...]) -> DataFrame:
    """Columns converted to the declared types; a value that does not fit
    (an id that is not an integer in range) becomes NULL, the row stays."""
    return df.select(*[F.col(c).try_cast(t).alias(c) for c, t in mapping])


def reload_staging(lake: Lakehouse, name: str, bronze_path: str) -> DataFrame:
    """Replace the staging table with every row under ``bronze_path``."""
    rows = scan_recursive(lake.spark, bronze_path)
    return lake.export(f"staging_{name}", rows)


def staged_export(lake: Lakehouse, spec: EntitySpec, bronze_path: str,
                  mark: dt.datetime | None = None) -> DataFrame:
    """Run the warehouse route for ``spec``; returns the typed export."""
    mapping = EXPORTS[spec.source_name]
    load = SilverLoad(lake, spec, None, mark=mark)
    try:
        load.start()
        load.bronze = reload_staging(lake, spec.source_name, bronze_path)
        load.stage()
        silver = load.write_silver()
        load.write_quarantine()
        exported = lake.export(f"{spec.source_name}_typed", typed(silver, mapping))
        lake.export(f"{spec.source_name}_rejected", load.quarantine())
        load.record_files()
        load.commit_mark()
    except Exception as exc:
        load.fail(f"{type(exc).__name__}: {exc}")
        raise
    load.audit("Success", with_counts=True)
    return exported


def staged_customers(lake: Lakehouse, bronze_path: str) -> DataFrame:
    return staged_export(lake, CUSTOMERS, bronze_path)


def staged_inventory(lake: Lakehouse, bronze_path: str) -> DataFrame:
    return staged_export(lake, INVENTORY, bronze_path)
