"""Silver to gold: the star schema.

Dimensions hold only their listed columns, keyed by the natural key (no
surrogate keys), and are merged column by column so an update to NULL wins.
The fact is rebuilt in full from silver sales and keeps every sale, matched
or not.  Dimension attributes are joined only when a caller asks for them:
a left join to a dimension whose columns are never used would still cost a
shuffle.

Joins are plain left equi-joins without hints.  Adaptive execution measures
each dimension at run time and broadcasts it when it is small; otherwise it
runs a sort-merge join and splits skewed fact partitions (the guest customer
alone holds a large share of all sales) across several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.incremental import LANDING_ORDER
from lakeshore.operators.merge import upsert_columns
from lakeshore.operators.sequence import value_in_force
from lakeshore.plans.entities import CUSTOMERS, PRODUCTS, STORES, EntitySpec
from lakeshore.sources.store import Lakehouse, flat_schema, local_rows

FACT_COLUMNS = ("order_id", "customer_id", "product_id", "store_id", "order_timestamp",
                "order_amount")
OPTIONAL_FACT_COLUMNS = ("channel_type", "sales_channel")
DIMENSION_SPECS = {"dim_customer": CUSTOMERS, "dim_product": PRODUCTS, "dim_store": STORES}


def project_optional(df: DataFrame, required: Sequence[str], optional: Sequence[str]) -> DataFrame:
    """``required`` columns, then each ``optional`` one the input has."""
    return df.select(*required, *[c for c in optional if c in df.columns])


def dimension(silver: DataFrame, spec: EntitySpec) -> DataFrame:
    """A dimension's columns of a silver table."""
    return silver.select(*spec.dim_columns)


def fact_rows(silver_sales: DataFrame) -> DataFrame:
    """One fact row per silver sale."""
    return project_optional(silver_sales, FACT_COLUMNS, OPTIONAL_FACT_COLUMNS)


def lookup(left: DataFrame, dim: DataFrame, keys: Sequence[str],
           attrs: Sequence[str] | dict[str, str]) -> DataFrame:
    """Left join ``attrs`` of a dimension that is unique by ``keys``, so the
    left side keeps its row count.  ``attrs`` may map dimension columns to
    output names."""
    names = attrs if isinstance(attrs, dict) else {a: a for a in attrs}
    right = dim.select(*keys, *[F.col(a).alias(n) for a, n in names.items()])
    return left.join(right, list(keys), "left")


def enriched_fact(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                  dim_store: DataFrame) -> DataFrame:
    """The fact with the attributes dashboards use.  Attributes are NULL where
    a dimension has no row for the id."""
    out = fact.select(*FACT_COLUMNS)
    out = lookup(out, dim_customer, ["customer_id"],
                 {"full_name": "full_name", "province": "customer_province"})
    out = lookup(out, dim_product, ["product_id"], ["product_category", "brand"])
    out = lookup(out, dim_store, ["store_id"],
                 {"store_name": "store_name", "store_type": "store_type",
                  "province": "store_province"})
    return out.select(*FACT_COLUMNS, "full_name", "customer_province", "product_category",
                      "brand", "store_name", "store_type", "store_province")


def with_presence(left: DataFrame, dim: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag``: true when ``key`` has no row in ``dim`` (exact match)."""
    marker = dim.select(key).withColumn(f"_has_{key}", F.lit(True))
    return (left.join(marker, key, "left")
            .withColumn(flag, F.col(f"_has_{key}").isNull())
            .drop(f"_has_{key}"))


def orphan_sales(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                 dim_store: DataFrame) -> DataFrame:
    """Sales whose customer, product or store has no dimension row."""
    out = fact.select("order_id", "customer_id", "product_id", "store_id")
    out = with_presence(out, dim_customer, "customer_id", "missing_customer")
    out = with_presence(out, dim_product, "product_id", "missing_product")
    out = with_presence(out, dim_store, "store_id", "missing_store")
    return (out.where(F.col("missing_customer") | F.col("missing_product") | F.col("missing_store"))
            .select("order_id", "customer_id", "product_id", "store_id",
                    "missing_customer", "missing_product", "missing_store"))


def fact_at_order_time(fact: DataFrame, customers: DataFrame, products: DataFrame,
                       stores: DataFrame) -> DataFrame:
    """The fact with the attributes its customer, product and store had when the order
    was placed.  The others hold every valid version of each id, with its landing order."""
    out = fact.select(*FACT_COLUMNS)
    for versions, key, names in (
            (customers, "customer_id", {"province": "customer_province",
                                        "is_loyalty_member": "is_loyalty_member"}),
            (products, "product_id", {"product_category": "product_category",
                                      "unit_price": "unit_price"}),
            (stores, "store_id", {"store_type": "store_type", "province": "store_province"})):
        held = versions.select(key, *LANDING_ORDER, F.struct(
            *[F.col(c).alias(name) for c, name in names.items()]).alias("_held"))
        out = (value_in_force(out, held, [key], "order_timestamp", LANDING_ORDER, "_held", "_then")
               .select(*out.columns, *[F.col(f"_then.{n}").alias(n) for n in names.values()]))
    return out


def empty_dimension(lake: Lakehouse, name: str) -> DataFrame:
    spec = DIMENSION_SPECS[name]
    schema = flat_schema(", ".join(f"{c} {t}" for c, t in _dim_types(spec)))
    return local_rows(lake.spark, [], schema)


def _dim_types(spec: EntitySpec) -> list[tuple[str, str]]:
    types = {"registration_date": "date", "is_loyalty_member": "boolean",
             "unit_price": "double", "is_active_flag": "boolean"}
    return [(c, types.get(c, "string")) for c in spec.dim_columns]


def build_dimension(lake: Lakehouse, name: str, silver: DataFrame) -> DataFrame:
    """Create the dimension if missing, merge silver into it by its key
    (listed columns only; NULL updates win; nothing deleted), commit the new
    snapshot and replace its reporting extract.  Returns the extract."""
    spec = DIMENSION_SPECS[name]
    current = lake.ensure_table(name, empty_dimension(lake, name))
    merged = upsert_columns(current, dimension(silver, spec), spec.keys, spec.dim_columns)
    lake.commit_table(name, merged)
    return lake.export(name, lake.read_table(name))


def refresh_gold(lake: Lakehouse) -> dict[str, DataFrame]:
    """Bring the whole star schema up to date with the stored silver tables and
    return its stored tables by name.  Bronze is not read again."""
    tables = {name: build_dimension(lake, name, lake.read_table(f"silver_{spec.source_name}"))
              for name, spec in DIMENSION_SPECS.items()}
    return {**tables, "fact_sales": build_fact(lake, lake.read_table("silver_sales"))}


def build_fact(lake: Lakehouse, silver_sales: DataFrame) -> DataFrame:
    """Rebuild the fact in full, making sure the three dimensions exist (empty
    if no dimension job has run yet), and replace its extract."""
    for name in DIMENSION_SPECS:
        lake.ensure_table(name, empty_dimension(lake, name))
    lake.commit_table("fact_sales", fact_rows(silver_sales))
    return lake.export("fact_sales", lake.read_table("fact_sales"))
