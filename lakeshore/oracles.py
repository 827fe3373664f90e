"""DuckDB SQL stating what some jobs return, used as independent checks.

Keys are job names; each statement runs over the input tables registered as
DuckDB views under their own names (``bronze_sales``, ``watermark_control``,
...), with the DuckDB time zone set to UTC.  The statements are written from
the rules each job documents, not from the Spark plans, and they differ from
Spark where the two engines differ: DuckDB has no ``initcap``, parses more
date forms, and casts decimal text to integers, so those spots are guarded
with explicit patterns.
"""

from __future__ import annotations


def _mark(source: str) -> str:
    """The stored mark of ``source``: newest control row, NULL or none as
    1900-01-01."""
    return f"""(SELECT coalesce(
        (SELECT last_watermark_value FROM watermark_control WHERE source_name = '{source}'
         ORDER BY updated_at DESC, run_id DESC LIMIT 1),
        TIMESTAMPTZ '1900-01-01 00:00:00+00'))"""


FULL_MARK = "TIMESTAMPTZ '1900-01-01 00:00:00+00'"

# Whole-integer text (outer white space allowed) as epoch milliseconds,
# NULL outside years 1 to 9999.
_INT_TEXT = r"regexp_matches({c}, '^\s*[+-]?[0-9]+\s*$')"
_EPOCH = (f"CASE WHEN {_INT_TEXT} THEN CASE WHEN TRY_CAST(trim({{c}}) AS BIGINT) "
          "BETWEEN -62135596800000 AND 253402300799999 "
          "THEN make_timestamptz(TRY_CAST(trim({c}) AS BIGINT) * 1000) END")


def _initcap(x: str) -> str:
    return (f"array_to_string(list_transform(string_split(lower({x}), ' '), "
            "lambda w: upper(w[1:1]) || w[2:]), ' ')")


def _trim(c: str) -> str:
    return f"trim({c}, ' ')"


def _utc(ts: str) -> str:
    """A TIMESTAMPTZ as naive UTC wall time, so dates, months and years do
    not depend on the DuckDB session time zone."""
    return f"timezone('UTC', {ts})"


SALES_CLEANSE = f"""
    {_trim('order_id')} AS order_id,
    {_trim('customer_id')} AS customer_id,
    {_trim('product_id')} AS product_id,
    {_trim('store_id')} AS store_id,
    CASE WHEN isfinite(TRY_CAST(replace(order_amount, ',', '') AS DOUBLE))
         THEN TRY_CAST(replace(order_amount, ',', '') AS DOUBLE) END AS order_amount,
    lower({_trim('sales_channel')}) AS sales_channel,
    {_EPOCH.format(c='order_timestamp')}
         WHEN regexp_matches({_trim('order_timestamp')},
              '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([ T][0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?(Z|[+-][0-9]{{2}}:?[0-9]{{2}})?)?$')
         THEN CASE WHEN regexp_matches({_trim('order_timestamp')}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$')
                   THEN TRY_CAST({_trim('order_timestamp')} AS TIMESTAMPTZ)
                   ELSE timezone('UTC', TRY_CAST({_trim('order_timestamp')} AS TIMESTAMP)) END
         END AS order_timestamp,
    channel_type, ingestion_time, ingest_seq, source_file"""

SALES_VALID = """order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND store_id IS NOT NULL AND coalesce(order_amount > 0, false)
    AND order_timestamp IS NOT NULL"""

CUSTOMERS_CLEANSE = f"""
    {_trim('customer_id')} AS customer_id,
    {_initcap(_trim('full_name'))} AS full_name,
    lower({_trim('email_address')}) AS email_address,
    {_initcap(_trim("regexp_replace(city, '[0-9]', '', 'g')"))} AS city,
    CASE WHEN upper({_trim('province')}) = 'ONTARIO' THEN 'ON'
         WHEN upper({_trim('province')}) = '??' THEN NULL
         ELSE upper({_trim('province')}) END AS province,
    coalesce(
      CASE WHEN regexp_matches({_trim('registration_date')}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
           THEN TRY_CAST({_trim('registration_date')} AS DATE) END,
      CASE WHEN regexp_matches({_trim('registration_date')}, '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$')
           THEN TRY_CAST(replace({_trim('registration_date')}, '/', '-') AS DATE) END)
      AS registration_date,
    CASE WHEN is_loyalty_member IN ('1', 'true', 'Y', 'y') THEN true
         WHEN is_loyalty_member IN ('0', 'false', 'N', 'n') THEN false END AS is_loyalty_member,
    ingestion_time, ingest_seq, source_file"""

CUSTOMERS_VALID = """customer_id IS NOT NULL AND full_name IS NOT NULL
    AND coalesce(regexp_matches(email_address, '^[A-Za-z0-9+_.-]+@[A-Za-z0-9.-]+$'), false)
    AND registration_date IS NOT NULL"""

PRODUCTS_CLEANSE = f"""
    {_trim('product_id')} AS product_id,
    {_trim('product_name')} AS product_name,
    {_trim('product_category')} AS product_category,
    {_trim('brand')} AS brand,
    CASE WHEN regexp_matches(replace(unit_price, 'CAD ', ''), '^[0-9.]+$')
         THEN TRY_CAST(replace(unit_price, 'CAD ', '') AS DOUBLE) END AS unit_price,
    CASE WHEN TRY_CAST(trim(is_active_flag) AS DOUBLE) = 1 THEN true
         WHEN TRY_CAST(trim(is_active_flag) AS DOUBLE) = 0 THEN false END AS is_active_flag,
    ingestion_time, ingest_seq, source_file"""

PRODUCTS_VALID = """product_id IS NOT NULL AND product_name IS NOT NULL
    AND unit_price IS NOT NULL AND is_active_flag IS NOT NULL"""

STORES_CLEANSE = f"""
    {_trim('store_id')} AS store_id,
    {_trim('store_name')} AS store_name,
    lower({_trim('store_type')}) AS store_type,
    {_trim('city')} AS city,
    {_trim('province')} AS province,
    {_trim('store_manager_name')} AS store_manager_name,
    ingestion_time, ingest_seq, source_file"""

STORES_VALID = "store_id IS NOT NULL AND store_name IS NOT NULL AND store_type IS NOT NULL"

INVENTORY_CLEANSE = f"""
    {_trim('product_id')} AS product_id,
    {_trim('store_id')} AS store_id,
    {_trim('inventory_id')} AS inventory_id,
    CASE WHEN {_INT_TEXT.format(c='available_quantity')}
         THEN TRY_CAST(trim(available_quantity) AS INTEGER) END AS available_quantity,
    lower({_trim('inventory_status')}) AS inventory_status,
    {_EPOCH.format(c='last_restock_date')}
         WHEN regexp_matches({_trim('last_restock_date')}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
         THEN timezone('UTC', CAST(TRY_CAST({_trim('last_restock_date')} AS DATE) AS TIMESTAMP))
         END AS last_restock_date,
    ingestion_time, ingest_seq, source_file"""

INVENTORY_VALID = """inventory_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
    AND coalesce(available_quantity >= 0, false)"""

_ENTITIES = {
    "sales": ("bronze_sales", ["order_id"], SALES_CLEANSE, SALES_VALID),
    "customers": ("bronze_customers", ["customer_id"], CUSTOMERS_CLEANSE, CUSTOMERS_VALID),
    "products": ("bronze_products", ["product_id"], PRODUCTS_CLEANSE, PRODUCTS_VALID),
    "stores": ("bronze_stores", ["store_id"], STORES_CLEANSE, STORES_VALID),
    "inventory": ("bronze_inventory", ["product_id", "store_id"], INVENTORY_CLEANSE,
                  INVENTORY_VALID),
}


def judged_sql(source: str, mark: str | None = None) -> str:
    """Cleansed newest versions of the increment, with ``_valid``; NULL-key
    rows kept as they occur."""
    table, keys, cleanse, valid = _ENTITIES[source]
    mark = mark or _mark(source)
    trimmed = ", ".join(f"trim({k}, ' ') AS {k}" for k in keys)
    part = ", ".join(keys)
    nonnull = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"""
    WITH inc AS (
      SELECT * REPLACE ({trimmed}) FROM {table} WHERE ingestion_time > {mark}),
    latest AS (
      SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY {part}
                                     ORDER BY ingestion_time DESC, ingest_seq DESC) AS _rn
        FROM inc WHERE {nonnull}) WHERE _rn = 1
      UNION ALL BY NAME
      SELECT *, 1 AS _rn FROM inc WHERE NOT ({nonnull})),
    cleansed AS (SELECT {cleanse} FROM latest)
    SELECT *, ({valid}) AS _valid FROM cleansed"""


def silver_sql(source: str, mark: str | None = None) -> str:
    return f"SELECT * EXCLUDE (_valid) FROM ({judged_sql(source, mark)}) WHERE _valid"


SILVER_SALES_SQL = silver_sql("sales")
SILVER_CUSTOMERS_SQL = silver_sql("customers")
SILVER_PRODUCTS_SQL = silver_sql("products")
SILVER_STORES_SQL = silver_sql("stores")
SILVER_INVENTORY_SQL = silver_sql("inventory")

FACT_SQL = f"""SELECT order_id, customer_id, product_id, store_id, order_timestamp,
    order_amount, channel_type, sales_channel FROM ({silver_sql('sales', FULL_MARK)})"""

DIM_CUSTOMER_SQL = f"""SELECT customer_id, full_name, email_address, city, province,
    registration_date, is_loyalty_member FROM ({silver_sql('customers', FULL_MARK)})"""
DIM_PRODUCT_SQL = f"""SELECT product_id, product_name, product_category, unit_price, brand,
    is_active_flag FROM ({silver_sql('products', FULL_MARK)})"""
DIM_STORE_SQL = f"""SELECT store_id, store_name, store_type, city, province,
    store_manager_name FROM ({silver_sql('stores', FULL_MARK)})"""

REVENUE = "CAST(sum(CAST(order_amount AS DECIMAL(18,2))) AS DECIMAL(18,2))"


def money_ratio(num: str, den: str) -> str:
    """``num / den`` rounded half up to cents, exactly: in integer cents, since
    DuckDB divides decimals in floating point (67.615 would round down)."""
    cents = f"CAST(({num}) * 100 AS HUGEINT)"
    return (f"CAST(CAST(sign({cents}) * ((2 * abs({cents}) + ({den})) // (2 * ({den}))) "
            f"AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))")

YEARLY_SALES_SQL = f"""
SELECT CAST(year({_utc('order_timestamp')}) AS INTEGER) AS year, {REVENUE} AS revenue,
       count(*) AS order_count
FROM ({FACT_SQL}) GROUP BY 1"""

SALES_BY_PROVINCE_SQL = f"""
WITH j AS (
  SELECT f.order_amount,
         CASE WHEN upper(trim(s.province, ' ')) = 'ONTARIO' THEN 'ON'
              WHEN upper(trim(s.province, ' ')) = '??' THEN NULL
              ELSE upper(trim(s.province, ' ')) END AS province
  FROM ({FACT_SQL}) f LEFT JOIN ({DIM_STORE_SQL}) s USING (store_id)),
g AS (SELECT province, {REVENUE} AS revenue, count(*) AS order_count FROM j GROUP BY 1)
SELECT province, revenue, order_count,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS revenue_share FROM g"""

TOP_CUSTOMERS_SQL = f"""
WITH g AS (SELECT customer_id, {REVENUE} AS revenue, count(*) AS order_count
           FROM ({FACT_SQL}) GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, customer_id ASC) AS INTEGER)
      AS rank FROM g)
SELECT r.rank, r.customer_id, d.full_name, r.revenue, r.order_count
FROM r LEFT JOIN ({DIM_CUSTOMER_SQL}) d USING (customer_id) WHERE r.rank <= 10"""

TOP_STORES_SQL = f"""
WITH g AS (SELECT store_id, {REVENUE} AS revenue, count(*) AS order_count
           FROM ({FACT_SQL}) GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, store_id ASC) AS INTEGER)
      AS rank FROM g)
SELECT r.rank, r.store_id, d.store_name, r.revenue, r.order_count
FROM r LEFT JOIN ({DIM_STORE_SQL}) d USING (store_id) WHERE r.rank <= 10"""

SALES_BY_CHANNEL_SQL = f"""
SELECT sales_channel, {REVENUE} AS revenue, count(*) AS order_count,
       {money_ratio(REVENUE, 'count(*)')} AS avg_order_amount
FROM ({FACT_SQL}) GROUP BY 1"""

MONTHLY_SALES_BY_STORE_SQL = f"""
SELECT store_id, CAST(date_trunc('month', {_utc('order_timestamp')}) AS DATE) AS month,
       {REVENUE} AS revenue, count(*) AS order_count,
       count(DISTINCT customer_id) AS distinct_customers
FROM ({FACT_SQL}) GROUP BY 1, 2"""

CURRENT_WATERMARKS_SQL = """
SELECT source_name, pipeline_name, last_watermark_value, run_id, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY source_name
                               ORDER BY updated_at DESC, run_id DESC) AS rn
  FROM watermark_control) WHERE rn = 1"""

SALES_INCREMENT_SQL = f"SELECT * FROM bronze_sales WHERE ingestion_time > {_mark('sales')}"


def cleanse_sql(source: str) -> str:
    """Every bronze row cleansed, no dedup or judging."""
    table, _, cleanse, _ = _ENTITIES[source]
    return f"SELECT {cleanse} FROM {table}"


CUSTOMER_CLEANSE_SQL = cleanse_sql("customers")
PRODUCT_CLEANSE_SQL = cleanse_sql("products")
STORE_CLEANSE_SQL = cleanse_sql("stores")
SALES_CLEANSE_SQL = cleanse_sql("sales")
INVENTORY_CLEANSE_SQL = f"""SELECT inventory_id, product_id, store_id, available_quantity,
    inventory_status, last_restock_date, ingestion_time, ingest_seq, source_file
    FROM ({cleanse_sql('inventory')})"""

LATEST_ORDER_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT * REPLACE (trim(order_id, ' ') AS order_id),
         row_number() OVER (PARTITION BY trim(order_id, ' ')
                            ORDER BY ingestion_time DESC, ingest_seq DESC) AS rn
  FROM bronze_sales WHERE order_id IS NOT NULL) WHERE rn = 1"""

LATEST_INVENTORY_POSITIONS_SQL = """
SELECT product_id, store_id, inventory_id, available_quantity, inventory_status,
       last_restock_date, ingestion_time, ingest_seq, source_file FROM (
  SELECT * REPLACE (trim(product_id, ' ') AS product_id, trim(store_id, ' ') AS store_id),
         row_number() OVER (PARTITION BY trim(product_id, ' '), trim(store_id, ' ')
                            ORDER BY ingestion_time DESC, ingest_seq DESC) AS rn
  FROM bronze_inventory WHERE product_id IS NOT NULL AND store_id IS NOT NULL) WHERE rn = 1"""

SALES_REASONS = """list_filter([
    CASE WHEN order_id IS NULL THEN 'order_id' END,
    CASE WHEN customer_id IS NULL THEN 'customer_id' END,
    CASE WHEN product_id IS NULL THEN 'product_id' END,
    CASE WHEN store_id IS NULL THEN 'store_id' END,
    CASE WHEN NOT coalesce(order_amount > 0, false) THEN 'order_amount' END,
    CASE WHEN order_timestamp IS NULL THEN 'order_timestamp' END], lambda x: x IS NOT NULL)"""


def _with_raw(source: str, raw: list[str], mark: str | None = None) -> str:
    """The judged newest versions with some raw columns kept as raw_<name>."""
    table, keys, cleanse, valid = _ENTITIES[source]
    mark = mark or _mark(source)
    trimmed = ", ".join(f"trim({k}, ' ') AS {k}" for k in keys)
    part = ", ".join(keys)
    nonnull = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    raws = ", ".join(f"{c} AS raw_{c}" for c in raw)
    return f"""
    WITH inc AS (
      SELECT * REPLACE ({trimmed}) FROM {table} WHERE ingestion_time > {mark}),
    latest AS (
      SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY {part}
                                     ORDER BY ingestion_time DESC, ingest_seq DESC) AS _rn
        FROM inc WHERE {nonnull}) WHERE _rn = 1
      UNION ALL BY NAME
      SELECT *, 1 AS _rn FROM inc WHERE NOT ({nonnull})),
    cleansed AS (SELECT {cleanse}, {raws} FROM latest)
    SELECT *, ({valid}) AS _valid FROM cleansed"""


SALES_REJECT_REASONS_SQL = f"""
SELECT order_id, ingest_seq, {SALES_REASONS} AS reject_reasons, raw_order_amount,
       raw_order_timestamp
FROM ({_with_raw('sales', ['order_amount', 'order_timestamp'])}) WHERE NOT _valid"""

HIDDEN_VALID_VERSIONS_SQL = f"""
WITH v AS (
  SELECT *, {SALES_REASONS} AS reasons, len({SALES_REASONS}) = 0 AS ok FROM (
    SELECT {SALES_CLEANSE} FROM bronze_sales WHERE ingestion_time > {_mark('sales')})
  WHERE order_id IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id
                               ORDER BY ingestion_time DESC, ingest_seq DESC) AS rn FROM v),
newest AS (SELECT order_id, ingest_seq, reasons FROM ranked WHERE rn = 1 AND NOT ok),
valid AS (
  SELECT order_id, ingest_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY ingestion_time DESC, ingest_seq DESC) AS vn
    FROM ranked WHERE ok) WHERE vn = 1)
SELECT n.order_id, n.ingest_seq AS newest_ingest_seq, n.reasons AS newest_reasons,
       v.ingest_seq AS latest_valid_ingest_seq
FROM newest n JOIN valid v USING (order_id)"""

CUSTOMER_REASONS = """list_filter([
    CASE WHEN customer_id IS NULL THEN 'customer_id' END,
    CASE WHEN full_name IS NULL THEN 'full_name' END,
    CASE WHEN NOT coalesce(regexp_matches(email_address, '^[A-Za-z0-9+_.-]+@[A-Za-z0-9.-]+$'),
                           false) THEN 'email_address' END,
    CASE WHEN registration_date IS NULL THEN 'registration_date' END], lambda x: x IS NOT NULL)"""

EMAIL_REJECTS_SQL = f"""
SELECT customer_id, ingest_seq, raw_email_address, email_address
FROM ({_with_raw('customers', ['email_address'], FULL_MARK)})
WHERE {CUSTOMER_REASONS} = ['email_address']"""

CUSTOMER_REJECTS_BY_DIFFERENCE_SQL = f"""
WITH c AS (
  SELECT * EXCLUDE (_valid) FROM ({judged_sql('customers')})
  WHERE coalesce(regexp_matches(email_address, '^[A-Za-z0-9+_.-]+@[A-Za-z0-9.-]+$'), false)
    AND registration_date IS NOT NULL)
SELECT * FROM c EXCEPT
SELECT * FROM c WHERE customer_id IS NOT NULL AND full_name IS NOT NULL"""

UPSERT_SALES_SQL = f"""
WITH t AS ({silver_sql('sales', FULL_MARK).replace('FROM bronze_sales WHERE ingestion_time > ' + FULL_MARK,
                                                      'FROM bronze_sales WHERE ingestion_time <= ' + _mark('sales'))}),
s AS ({silver_sql('sales')})
SELECT * FROM t WHERE order_id NOT IN (SELECT order_id FROM s)
UNION ALL SELECT * FROM s"""

UPSERT_INVENTORY_SQL = f"""
WITH t AS ({silver_sql('inventory', FULL_MARK).replace('FROM bronze_inventory WHERE ingestion_time > ' + FULL_MARK,
                                                          'FROM bronze_inventory WHERE ingestion_time <= ' + _mark('inventory'))}),
s AS ({silver_sql('inventory')})
SELECT t.* FROM t ANTI JOIN s USING (product_id, store_id)
UNION ALL SELECT * FROM s"""

UPSERT_DIM_COLUMNS_SQL = f"""
WITH t AS ({silver_sql('customers', FULL_MARK).replace('FROM bronze_customers WHERE ingestion_time > ' + FULL_MARK,
                                                          'FROM bronze_customers WHERE ingestion_time <= ' + _mark('customers'))}),
s AS ({silver_sql('customers')})
SELECT customer_id, full_name, email_address, city, province, registration_date,
       is_loyalty_member FROM s
UNION ALL
SELECT customer_id, full_name, email_address, city, province, registration_date,
       is_loyalty_member FROM t WHERE customer_id NOT IN (SELECT customer_id FROM s)"""

ENRICHED_FACT_SALES_SQL = f"""
SELECT f.order_id, f.customer_id, f.product_id, f.store_id, f.order_timestamp,
       f.order_amount, c.full_name, c.province AS customer_province, p.product_category,
       p.brand, s.store_name, s.store_type, s.province AS store_province
FROM ({FACT_SQL}) f
LEFT JOIN ({DIM_CUSTOMER_SQL}) c USING (customer_id)
LEFT JOIN ({DIM_PRODUCT_SQL}) p USING (product_id)
LEFT JOIN ({DIM_STORE_SQL}) s USING (store_id)"""

ORPHAN_SALES_SQL = f"""
SELECT * FROM (
  SELECT order_id, customer_id, product_id, store_id,
         customer_id NOT IN (SELECT customer_id FROM ({DIM_CUSTOMER_SQL})) AS missing_customer,
         product_id NOT IN (SELECT product_id FROM ({DIM_PRODUCT_SQL})) AS missing_product,
         store_id NOT IN (SELECT store_id FROM ({DIM_STORE_SQL})) AS missing_store
  FROM ({FACT_SQL}))
WHERE missing_customer OR missing_product OR missing_store"""

SALES_BY_CUSTOMER_PROVINCE_SQL = f"""
WITH g AS (
  SELECT c.province, {REVENUE} AS revenue, count(*) AS order_count
  FROM ({FACT_SQL}) f LEFT JOIN ({DIM_CUSTOMER_SQL}) c USING (customer_id) GROUP BY 1)
SELECT province, revenue, order_count,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS revenue_share FROM g"""

ORDER_UNITS_SQL = f"""
SELECT order_id, greatest(0, coalesce(CASE WHEN {_INT_TEXT.format(c='units_sold')}
       THEN TRY_CAST(trim(units_sold) AS INTEGER) END, 0)) AS units
FROM (SELECT trim(order_id, ' ') AS order_id, units_sold, row_number() OVER (
        PARTITION BY trim(order_id, ' ') ORDER BY ingestion_time DESC, ingest_seq DESC) AS rn
      FROM bronze_sales_units WHERE order_id IS NOT NULL) WHERE rn = 1"""

REVENUE_BY_CATEGORY_BRAND_SQL = f"""
SELECT p.product_category, p.brand, {REVENUE} AS revenue,
       CAST(sum(coalesce(u.units, 0)) AS BIGINT) AS units_sold, count(*) AS order_count,
       count(DISTINCT f.product_id) AS distinct_products
FROM ({FACT_SQL}) f LEFT JOIN ({DIM_PRODUCT_SQL}) p USING (product_id)
LEFT JOIN ({ORDER_UNITS_SQL}) u USING (order_id) GROUP BY 1, 2"""

STOCK_COVER_DAYS_SQL = f"""
WITH fact AS MATERIALIZED (SELECT order_id, product_id, store_id,
                             CAST({_utc('order_timestamp')} AS DATE) AS day FROM ({FACT_SQL})),
sold AS (
  SELECT product_id, store_id, CAST(sum(coalesce(units, 0)) AS BIGINT) AS n
  FROM fact LEFT JOIN ({ORDER_UNITS_SQL}) USING (order_id)
  WHERE day > (SELECT max(day) FROM fact) - 30 GROUP BY ALL)
SELECT product_id, store_id, available_quantity, coalesce(n, 0) AS units_sold,
       coalesce(n, 0) / 30.0 AS avg_daily_units,
       CASE WHEN n > 0 THEN available_quantity / (n / 30.0) END AS cover_days
FROM ({silver_sql('inventory', FULL_MARK)}) LEFT JOIN sold USING (product_id, store_id)"""



def _versions_sql(source: str, columns: str) -> str:
    """Every valid version of a feed's ids, each judged on its own."""
    table, keys, cleanse, valid = _ENTITIES[source]
    return f"""SELECT DISTINCT {keys[0]}, {columns}, ingestion_time, ingest_seq
        FROM (SELECT {cleanse} FROM {table}) WHERE {valid}"""


def _in_force_sql(source: str, key: str, columns: str) -> str:
    return f"""SELECT f.order_id, v.* FROM fact f JOIN ({_versions_sql(source, columns)}) v USING ({key})
        QUALIFY row_number() OVER (PARTITION BY f.order_id ORDER BY
            v.ingestion_time <= f.order_timestamp DESC,
            CASE WHEN v.ingestion_time <= f.order_timestamp THEN v.ingestion_time END DESC,
            CASE WHEN v.ingestion_time <= f.order_timestamp THEN v.ingest_seq END DESC,
            v.ingestion_time, v.ingest_seq) = 1"""


SALES_AT_ORDER_TIME_SQL = f"""
WITH fact AS MATERIALIZED ({FACT_SQL})
SELECT f.order_id, f.customer_id, f.product_id, f.store_id, f.order_timestamp, f.order_amount,
       c.province AS customer_province, c.is_loyalty_member, p.product_category, p.unit_price,
       s.store_type, s.province AS store_province
FROM fact f
LEFT JOIN ({_in_force_sql('customers', 'customer_id', 'province, is_loyalty_member')}) c
  USING (order_id)
LEFT JOIN ({_in_force_sql('products', 'product_id', 'product_category, unit_price')}) p
  USING (order_id)
LEFT JOIN ({_in_force_sql('stores', 'store_id', 'store_type, province')}) s USING (order_id)"""

CHANNEL_MIX_BY_MONTH_SQL = f"""
WITH g AS (SELECT CAST(date_trunc('month', {_utc('order_timestamp')}) AS DATE) AS month,
                  sales_channel, count(*) AS order_count, {REVENUE} AS revenue
           FROM ({FACT_SQL}) GROUP BY 1, 2)
SELECT *, order_count / sum(order_count) OVER (PARTITION BY month) AS order_share,
       CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE), 0)
       AS revenue_share FROM g"""

BUYER_COHORT_RETENTION_SQL = f"""
WITH sales AS MATERIALIZED (
  SELECT customer_id, order_amount, CAST(date_trunc('month', {_utc('order_timestamp')}) AS DATE) AS month
  FROM ({FACT_SQL}) WHERE year({_utc('order_timestamp')}) <> 1970),
cohorts AS MATERIALIZED (SELECT customer_id, min(month) AS cohort_month FROM sales GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_buyers,
       count(DISTINCT customer_id) / cohort_size AS retention, {REVENUE} AS revenue
FROM sales JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size"""

COMPANION_PRODUCTS_SQL = f"""
WITH bought AS MATERIALIZED (SELECT DISTINCT customer_id, product_id FROM ({FACT_SQL})
                             WHERE customer_id <> '9000001'),
pairs AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS shared_buyers
          FROM bought a JOIN bought b USING (customer_id)
          WHERE a.product_id <> b.product_id GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id
                                        ORDER BY shared_buyers DESC, companion_id) AS rank FROM pairs)
SELECT product_id, CAST(rank AS INTEGER) AS rank, companion_id, shared_buyers,
       shared_buyers / (SELECT count(*) FROM bought b WHERE b.product_id = r.product_id)
       AS buyer_share
FROM ranked r WHERE rank <= 10"""

CUSTOMER_HISTORY_SQL = f"""
WITH versions AS (
  SELECT DISTINCT * EXCLUDE (source_file) FROM (SELECT {CUSTOMERS_CLEANSE} FROM bronze_customers)
  WHERE {CUSTOMERS_VALID}),
changes AS (
  SELECT *, row(full_name, email_address, city, province, registration_date, is_loyalty_member)
              AS now, lag(now) OVER (PARTITION BY customer_id ORDER BY ingestion_time, ingest_seq)
              AS before, row_number() OVER (PARTITION BY customer_id
                                            ORDER BY ingestion_time, ingest_seq) AS n
  FROM versions)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS period, full_name, email_address,
       city, province, registration_date, is_loyalty_member, ingestion_time AS valid_from,
       lead(ingestion_time) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM changes WHERE n = 1 OR now IS DISTINCT FROM before
WINDOW w AS (PARTITION BY customer_id ORDER BY ingestion_time, ingest_seq)"""

CUSTOMER_IDENTITIES_SQL = f"""
WITH RECURSIVE c AS MATERIALIZED (SELECT customer_id, nullif(trim(email_address), '') AS email,
    nullif(trim(full_name), '') AS name, nullif(trim(city), '') AS city FROM ({DIM_CUSTOMER_SQL})),
links AS MATERIALIZED (
  SELECT a.customer_id AS a, b.customer_id AS b FROM c a JOIN c b ON a.email = b.email
  UNION SELECT a.customer_id, b.customer_id FROM c a JOIN c b ON a.name = b.name AND a.city = b.city
  UNION SELECT customer_id, customer_id FROM c),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS customer_id, min(b) AS person_id, count(*) AS accounts FROM reached GROUP BY a"""

PERSON_GOLDEN_RECORDS_SQL = f"""
WITH accounts AS MATERIALIZED (
  SELECT c.*, i.person_id FROM ({silver_sql('customers', FULL_MARK)}) c
  JOIN ({CUSTOMER_IDENTITIES_SQL}) i USING (customer_id)),
bought AS (SELECT person_id, count(*) AS order_count, {REVENUE} AS revenue,
                  max(order_timestamp) AS last_order_at
           FROM ({FACT_SQL}) JOIN accounts USING (customer_id) GROUP BY 1)
SELECT person_id, list(customer_id ORDER BY customer_id) AS account_ids,
       {", ".join(f"first({c} ORDER BY a.ingestion_time DESC, a.ingest_seq DESC) FILTER (trim({c}) <> '')"
                  for c in ("full_name", "email_address", "city", "province"))},
       min(registration_date), bool_or(is_loyalty_member), coalesce(any_value(b.order_count), 0),
       coalesce(any_value(b.revenue), CAST(0 AS DECIMAL(18,2))), any_value(b.last_order_at)
FROM accounts a LEFT JOIN bought b USING (person_id) GROUP BY person_id"""

STOCK_COUNT_RECONCILIATION_SQL = f"""
WITH counts AS (
  SELECT DISTINCT product_id, store_id, available_quantity, ingestion_time, ingest_seq
  FROM (SELECT {INVENTORY_CLEANSE} FROM bronze_inventory) WHERE {INVENTORY_VALID}),
pairs AS MATERIALIZED (
  SELECT *, lag(ingestion_time) OVER w AS opened_at, lag(available_quantity) OVER w AS opening
  FROM counts WINDOW w AS (PARTITION BY product_id, store_id ORDER BY ingestion_time, ingest_seq)),
sold AS (SELECT product_id, store_id, order_timestamp, units
         FROM ({FACT_SQL}) JOIN ({ORDER_UNITS_SQL}) USING (order_id))
SELECT p.product_id, p.store_id, p.ingest_seq, p.opened_at, p.ingestion_time AS closed_at,
       p.opening, p.available_quantity, CAST(coalesce(sum(units), 0) AS BIGINT) AS units_sold,
       CAST(any_value(p.available_quantity - p.opening) + coalesce(sum(units), 0) AS BIGINT)
         AS unexplained_units
FROM pairs p LEFT JOIN sold s ON p.product_id = s.product_id AND p.store_id = s.store_id
     AND s.order_timestamp > p.opened_at AND s.order_timestamp <= p.ingestion_time
WHERE p.opened_at IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6, 7"""


def _at_month_ends_sql(source: str) -> str:
    """A feed's silver table at the end of every month in which sales landed."""
    table, (key,), cleanse, valid = _ENTITIES[source]
    return f"""SELECT * FROM (SELECT month, {cleanse} FROM (
        SELECT * FROM {table} JOIN months
          ON {_utc('ingestion_time')} < month + INTERVAL 1 MONTH AND ingestion_time > {FULL_MARK}
        WHERE {key} IS NOT NULL QUALIFY row_number() OVER (
          PARTITION BY month, trim({key}, ' ') ORDER BY ingestion_time DESC, ingest_seq DESC) = 1))
        WHERE {valid}"""


def _top_at_month_ends_sql(report: str, key: str, dim: str, name: str) -> str:
    return f"""SELECT month, '{report}', {key}, {name}, CAST(rank AS INTEGER), revenue, order_count, NULL
        FROM (SELECT month, {key}, {REVENUE} AS revenue, count(*) AS order_count, row_number() OVER (
                PARTITION BY month ORDER BY revenue DESC, {key}) AS rank FROM sales GROUP BY 1, 2)
        LEFT JOIN {dim} USING (month, {key}) WHERE rank <= 10"""


DASHBOARD_MONTH_ENDS_SQL = f"""
WITH months AS MATERIALIZED (
  SELECT DISTINCT CAST(date_trunc('month', {_utc('ingestion_time')}) AS DATE) AS month FROM bronze_sales),
sales AS MATERIALIZED ({_at_month_ends_sql('sales')}),
customers AS ({_at_month_ends_sql('customers')}),
stores AS MATERIALIZED ({_at_month_ends_sql('stores')}),
provinces AS (
  SELECT month, CASE upper(trim(province, ' ')) WHEN 'ONTARIO' THEN 'ON' WHEN '??' THEN NULL
                     ELSE upper(trim(province, ' ')) END AS item, {REVENUE} AS revenue, count(*) AS n
  FROM sales LEFT JOIN (SELECT month, store_id, province FROM stores) USING (month, store_id) GROUP BY 1, 2)
SELECT month, 'sales_by_province' AS dashboard, item, NULL AS item_name, NULL AS rank, revenue,
       n AS order_count, CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE)
       AS revenue_share FROM provinces
UNION ALL {_top_at_month_ends_sql('top_customers', 'customer_id', 'customers', 'full_name')}
UNION ALL {_top_at_month_ends_sql('top_stores', 'store_id', 'stores', 'store_name')}
UNION ALL SELECT month, 'yearly_sales', CAST(year({_utc('order_timestamp')}) AS VARCHAR), NULL, NULL,
                 {REVENUE}, count(*), NULL FROM sales GROUP BY 1, 3"""

LATE_SALES_RECOVERY_SQL = f"""
WITH seen AS MATERIALIZED (
  SELECT DISTINCT * REPLACE (trim(order_id, ' ') AS order_id),
         source_file NOT IN (SELECT file_path FROM file_ledger WHERE source_name = 'sales') AS late
  FROM bronze_sales WHERE ingestion_time <= {_mark('sales')} AND order_id IS NOT NULL),
stored AS (
  SELECT * FROM (SELECT {SALES_CLEANSE} FROM (
    SELECT * FROM seen WHERE NOT late QUALIFY row_number() OVER (
      PARTITION BY order_id ORDER BY ingestion_time DESC, ingest_seq DESC) = 1)) WHERE {SALES_VALID}),
found AS (
  SELECT * FROM (SELECT {SALES_CLEANSE} FROM seen WHERE late) WHERE {SALES_VALID}
  QUALIFY row_number() OVER (PARTITION BY order_id
                             ORDER BY ingestion_time DESC, ingest_seq DESC) = 1)
SELECT f.order_id, CASE WHEN s.order_id IS NULL THEN 'added' ELSE 'replaced' END AS action,
       f.* EXCLUDE (order_id)
FROM found f LEFT JOIN stored s USING (order_id)
WHERE s.order_id IS NULL
   OR (f.ingestion_time, f.ingest_seq) > (s.ingestion_time, s.ingest_seq)"""

LOYALTY_REVENUE_SPLIT_SQL = f"""
WITH g AS (
  SELECT c.is_loyalty_member, count(DISTINCT f.customer_id) AS buyers, {REVENUE} AS revenue,
         count(*) AS order_count
  FROM ({FACT_SQL}) f LEFT JOIN ({DIM_CUSTOMER_SQL}) c USING (customer_id) GROUP BY 1)
SELECT is_loyalty_member, buyers, revenue, order_count,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS revenue_share FROM g"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT customer_id, min(order_timestamp) AS first_order_at, max(order_timestamp) AS last_order_at,
       count(*) AS order_count, {REVENUE} AS revenue,
       {money_ratio(REVENUE, 'count(*)')} AS avg_order_value,
       CAST(date_diff('day', CAST(min({_utc('order_timestamp')}) AS DATE),
                      CAST(max({_utc('order_timestamp')}) AS DATE)) AS INTEGER) AS active_days
FROM ({FACT_SQL}) WHERE customer_id IS NOT NULL GROUP BY 1"""

NEW_CUSTOMERS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', registration_date) AS DATE) AS month,
       count(*) AS new_customers, count(*) FILTER (WHERE is_loyalty_member) AS loyalty_members,
       count(*) FILTER (WHERE is_loyalty_member IS NULL) AS unknown_loyalty
FROM ({DIM_CUSTOMER_SQL}) GROUP BY 1"""

REPEAT_CUSTOMER_RATE_SQL = f"""
WITH b AS (SELECT CAST(year({_utc('order_timestamp')}) AS INTEGER) AS year, customer_id,
                  count(*) AS n
           FROM ({FACT_SQL}) WHERE customer_id IS NOT NULL GROUP BY 1, 2)
SELECT year, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM b GROUP BY 1"""

STORE_TYPE_PERFORMANCE_SQL = f"""
SELECT s.store_type, count(DISTINCT f.store_id) AS stores, {REVENUE} AS revenue,
       count(*) AS order_count,
       {money_ratio(REVENUE, 'count(DISTINCT f.store_id)')} AS revenue_per_store
FROM ({FACT_SQL}) f LEFT JOIN ({DIM_STORE_SQL}) s USING (store_id) GROUP BY 1"""

CUSTOMER_PROFILE_SQL = f"""
WITH f AS ({FACT_SQL}),
t AS (SELECT customer_id, count(*) AS order_count, {REVENUE} AS revenue,
             max(order_timestamp) AS last_order_at FROM f GROUP BY 1),
ps AS (SELECT customer_id, store_id, count(*) AS n FROM f WHERE store_id IS NOT NULL GROUP BY 1, 2),
fav AS (SELECT customer_id, store_id AS top_store_id FROM (
          SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, store_id) AS rn
          FROM ps) WHERE rn = 1)
SELECT d.customer_id, d.full_name, d.email_address, d.province, d.is_loyalty_member,
       coalesce(t.order_count, 0) AS order_count,
       coalesce(t.revenue, CAST(0 AS DECIMAL(18,2))) AS revenue, t.last_order_at, fav.top_store_id
FROM ({DIM_CUSTOMER_SQL}) d LEFT JOIN t USING (customer_id) LEFT JOIN fav USING (customer_id)"""

RFM_CUSTOMER_SEGMENTS_SQL = f"""
WITH f AS (SELECT * FROM ({FACT_SQL}) WHERE customer_id IS NOT NULL),
a AS (SELECT max(CAST({_utc('order_timestamp')} AS DATE)) AS as_of FROM f),
c AS (SELECT customer_id,
             CAST(date_diff('day', max(CAST({_utc('order_timestamp')} AS DATE)), (SELECT as_of FROM a))
                  AS INTEGER) AS recency_days,
             count(*) AS frequency, {REVENUE} AS monetary FROM f GROUP BY 1),
n AS (SELECT count(*) AS n FROM c)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / (SELECT n FROM n)) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / (SELECT n FROM n)) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / (SELECT n FROM n)) AS INTEGER) AS m_score
FROM c"""

FULL_INVENTORY_SQL = silver_sql("inventory", FULL_MARK)

STOCK_POSITION_BY_STORE_SQL = f"""
SELECT store_id, count(*) AS products, CAST(sum(available_quantity) AS BIGINT) AS total_quantity,
       count(*) FILTER (WHERE available_quantity = 0) AS out_of_stock_products,
       max(last_restock_date) AS last_restock_at
FROM ({FULL_INVENTORY_SQL}) GROUP BY 1"""

LOW_STOCK_ALERTS_SQL = f"""
SELECT i.product_id, i.store_id, i.available_quantity, i.inventory_status, i.last_restock_date,
       p.product_name, s.store_name
FROM ({FULL_INVENTORY_SQL}) i LEFT JOIN ({DIM_PRODUCT_SQL}) p USING (product_id)
LEFT JOIN ({DIM_STORE_SQL}) s USING (store_id)
WHERE i.available_quantity < 10"""

INVENTORY_ORPHANS_SQL = f"""
SELECT * FROM (
  SELECT product_id, store_id, inventory_id, available_quantity,
         product_id NOT IN (SELECT product_id FROM ({DIM_PRODUCT_SQL})) AS missing_product,
         store_id NOT IN (SELECT store_id FROM ({DIM_STORE_SQL})) AS missing_store
  FROM ({FULL_INVENTORY_SQL})) WHERE missing_product OR missing_store"""

SALES_WITHOUT_INVENTORY_SQL = f"""
SELECT product_id, store_id, count(*) AS order_count, {REVENUE} AS revenue,
       max(order_timestamp) AS last_order_at
FROM ({FACT_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM ({FULL_INVENTORY_SQL}) i
                  WHERE i.product_id = f.product_id AND i.store_id = f.store_id)
GROUP BY 1, 2"""

INVENTORY_STATUS_CONFLICTS_SQL = f"""
SELECT product_id, store_id, available_quantity, inventory_status, ingestion_time
FROM ({FULL_INVENTORY_SQL})
WHERE (inventory_status = 'out_of_stock' AND available_quantity > 0)
   OR (inventory_status IN ('in_stock', 'low') AND available_quantity = 0)"""

RUN_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_audit)
SELECT run_id, max(source_name) AS source_name, max(pipeline_name) AS pipeline_name,
       min(event_time) FILTER (WHERE lower(status) = 'started') AS started_at,
       max(event_time) FILTER (WHERE lower(status) IN ('success', 'failed')) AS ended_at,
       CAST(epoch_us(max(event_time) FILTER (WHERE lower(status) IN ('success', 'failed')))
            - epoch_us(min(event_time) FILTER (WHERE lower(status) = 'started')) AS DOUBLE) / 1e6
         AS duration_seconds,
       CASE WHEN bool_or(lower(status) = 'success') THEN 'success'
            WHEN bool_or(lower(status) = 'failed') THEN 'failed' ELSE 'unfinished' END
         AS final_status,
       max(rows_read) FILTER (WHERE lower(status) = 'success') AS rows_read,
       max(rows_valid) FILTER (WHERE lower(status) = 'success') AS rows_valid,
       max(rows_rejected) FILTER (WHERE lower(status) = 'success') AS rows_rejected
FROM e GROUP BY run_id"""

FAILED_RUNS_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_audit),
f AS (SELECT run_id, max(source_name) AS source_name, max(pipeline_name) AS pipeline_name,
             max(event_time) AS failed_at, arg_max(error_message, event_time) AS error_message
      FROM e WHERE lower(status) = 'failed' GROUP BY run_id)
SELECT f.*, (SELECT min(s.event_time) FROM e s WHERE lower(s.status) = 'success'
             AND s.source_name = f.source_name AND s.event_time > f.failed_at) AS next_success_at
FROM f"""

_FEEDS = (("customers", "bronze_customers", ["customer_id"]),
          ("products", "bronze_products", ["product_id"]),
          ("stores", "bronze_stores", ["store_id"]),
          ("sales", "bronze_sales", ["order_id"]),
          ("inventory", "bronze_inventory", ["product_id", "store_id"]))

LANDED_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS source_name, source_file, ingestion_time FROM {table}"
    for name, table, _ in _FEEDS)

TRACK_FILES_SQL = f"""
SELECT source_name, source_file AS file_path, count(*) AS row_count,
       min(ingestion_time) AS first_ingestion_time, max(ingestion_time) AS last_ingestion_time
FROM ({LANDED_SQL}) l
WHERE NOT EXISTS (SELECT 1 FROM file_ledger g
                  WHERE g.source_name = l.source_name AND g.file_path = l.source_file)
GROUP BY 1, 2"""

FILE_ROW_RECONCILIATION_SQL = f"""
WITH g AS (SELECT DISTINCT source_name, file_path, row_count, run_id FROM file_ledger),
a AS (SELECT source_name, source_file AS file_path, count(*) AS n FROM ({LANDED_SQL}) GROUP BY 1, 2)
SELECT g.source_name, g.file_path, g.row_count AS recorded_rows,
       coalesce(a.n, 0) AS actual_rows, g.run_id
FROM g LEFT JOIN a USING (source_name, file_path) WHERE g.row_count <> coalesce(a.n, 0)"""

_MARKS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS source_name, {_mark(name)} AS current_mark" for name, _, _ in _FEEDS)

LATE_ROWS_SKIPPED_SQL = f"""
SELECT l.source_name, count(*) AS late_rows, count(DISTINCT l.source_file) AS late_files,
       min(l.ingestion_time) AS oldest_ingestion_time, max(l.ingestion_time) AS newest_ingestion_time
FROM ({LANDED_SQL}) l JOIN ({_MARKS_SQL}) m USING (source_name)
WHERE l.ingestion_time <= m.current_mark
  AND NOT EXISTS (SELECT 1 FROM file_ledger g
                  WHERE g.source_name = l.source_name AND g.file_path = l.source_file)
GROUP BY 1"""

WATERMARK_LAG_SQL = f"""
SELECT l.source_name, m.current_mark, max(l.ingestion_time) AS newest_ingestion_time,
       count(*) FILTER (WHERE l.ingestion_time > m.current_mark) AS waiting_rows,
       greatest(CAST(epoch_us(max(l.ingestion_time)) - epoch_us(m.current_mark) AS DOUBLE) / 3.6e9,
                0.0) AS lag_hours
FROM ({LANDED_SQL}) l JOIN ({_MARKS_SQL}) m USING (source_name) GROUP BY 1, 2"""


def _keys_sql(keys: list[str]) -> tuple[str, str]:
    trimmed = [f"trim({k}, ' ')" for k in keys]
    key = trimmed[0] if len(keys) == 1 else f"{trimmed[0]} || '|' || {trimmed[1]}"
    null = " OR ".join(f"{k} IS NULL" for k in keys)
    return key, null


LANDING_VOLUME_BY_DAY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS source_name, CAST({_utc('ingestion_time')} AS DATE) AS landing_date,
        count(*) AS landed_rows,
        count(DISTINCT CASE WHEN NOT ({_keys_sql(keys)[1]}) THEN {_keys_sql(keys)[0]} END)
          AS distinct_keys,
        count(DISTINCT source_file) AS files,
        count(*) FILTER (WHERE {_keys_sql(keys)[1]}) AS null_key_rows
        FROM {table} GROUP BY 1, 2""" for name, table, keys in _FEEDS)

DUPLICATE_VERSIONS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS source_name, (SELECT count(*) FROM {table}) AS total_rows,
        (SELECT count(*) - count(DISTINCT ingest_seq) FROM {table}) AS repeated_rows,
        count(*) AS distinct_keys, count(*) FILTER (WHERE v >= 2) AS multi_version_keys,
        coalesce(max(v), 0) AS max_versions
        FROM (SELECT {_keys_sql(keys)[0]} AS k, count(DISTINCT ingest_seq) AS v FROM {table}
              WHERE NOT ({_keys_sql(keys)[1]}) GROUP BY 1)""" for name, table, keys in _FEEDS)

KEY_WHITESPACE_COLLISIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS source_name, {_keys_sql(keys)[0]} AS key_value,
        count(DISTINCT ({', '.join(keys)})) AS raw_forms, count(*) AS key_rows
        FROM {table} WHERE NOT ({_keys_sql(keys)[1]}) GROUP BY 2
        HAVING count(DISTINCT ({', '.join(keys)})) >= 2""" for name, table, keys in _FEEDS)

PROVINCE_CODE_AUDIT_SQL = """
SELECT province AS raw_province,
       CASE WHEN upper(trim(province, ' ')) = 'ONTARIO' THEN 'ON'
            WHEN upper(trim(province, ' ')) = '??' THEN NULL
            ELSE upper(trim(province, ' ')) END AS cleansed_province,
       count(*) AS row_count
FROM bronze_customers GROUP BY province"""

PRICE_CHANGE_HISTORY_SQL = f"""
WITH p AS (SELECT DISTINCT product_id, ingestion_time, ingest_seq, unit_price
           FROM ({PRODUCT_CLEANSE_SQL}) WHERE product_id IS NOT NULL AND unit_price IS NOT NULL),
l AS (SELECT *, lag(unit_price) OVER (PARTITION BY product_id
                                      ORDER BY ingestion_time, ingest_seq) AS old_price FROM p)
SELECT product_id, ingestion_time AS changed_at, ingest_seq, old_price, unit_price AS new_price,
       CASE WHEN old_price <> 0 THEN (unit_price - old_price) / old_price * 100 END AS change_pct
FROM l WHERE old_price IS NOT NULL AND old_price <> unit_price"""

MULTI_BATCH_CATCH_UP_SQL = f"""
WITH inc AS (
  SELECT * REPLACE (trim(order_id, ' ') AS order_id),
         CASE WHEN date_trunc('day', {_utc('ingestion_time')}) = {_utc('ingestion_time')}
              THEN date_trunc('day', {_utc('ingestion_time')})
              ELSE date_trunc('day', {_utc('ingestion_time')}) + INTERVAL 1 DAY END AS batch_end
  FROM bronze_sales WHERE ingestion_time > {_mark('sales')}),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, batch_end
                                 ORDER BY ingestion_time DESC, ingest_seq DESC) AS rn
    FROM inc WHERE order_id IS NOT NULL) WHERE rn = 1),
judged AS (SELECT {SALES_CLEANSE} FROM winners),
valid AS (SELECT * FROM judged WHERE {SALES_VALID})
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id
                               ORDER BY ingestion_time DESC, ingest_seq DESC) AS rn
  FROM valid) WHERE rn = 1"""


_REASONS = {
    "sales": SALES_REASONS,
    "customers": CUSTOMER_REASONS,
    "products": """list_filter([
        CASE WHEN product_id IS NULL THEN 'product_id' END,
        CASE WHEN product_name IS NULL THEN 'product_name' END,
        CASE WHEN unit_price IS NULL THEN 'unit_price' END,
        CASE WHEN is_active_flag IS NULL THEN 'is_active_flag' END], lambda x: x IS NOT NULL)""",
    "stores": """list_filter([
        CASE WHEN store_id IS NULL THEN 'store_id' END,
        CASE WHEN store_name IS NULL THEN 'store_name' END,
        CASE WHEN store_type IS NULL THEN 'store_type' END], lambda x: x IS NOT NULL)""",
    "inventory": """list_filter([
        CASE WHEN inventory_id IS NULL THEN 'inventory_id' END,
        CASE WHEN product_id IS NULL THEN 'product_id' END,
        CASE WHEN store_id IS NULL THEN 'store_id' END,
        CASE WHEN NOT coalesce(available_quantity >= 0, false) THEN 'available_quantity' END],
        lambda x: x IS NOT NULL)""",
}

_JUDGED_REASONS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS source_name, {_REASONS[name]} AS reasons FROM ({judged_sql(name)})"
    for name, _, _ in _FEEDS)

REJECT_REASON_SUMMARY_SQL = f"""
WITH j AS ({_JUDGED_REASONS_SQL}),
t AS (SELECT source_name, count(*) AS judged_rows FROM j GROUP BY 1),
r AS (SELECT source_name, unnest(reasons) AS rule_name FROM j)
SELECT r.source_name, r.rule_name, count(*) AS rejected_rows, t.judged_rows,
       CAST(count(*) AS DOUBLE) / t.judged_rows AS reject_share
FROM r JOIN t USING (source_name) GROUP BY r.source_name, r.rule_name, t.judged_rows"""

DAILY_SALES_SQL = f"""
SELECT CAST({_utc('order_timestamp')} AS DATE) AS order_date, {REVENUE} AS revenue,
       count(*) AS order_count, count(DISTINCT customer_id) AS buyers
FROM ({FACT_SQL}) GROUP BY 1"""

SILVER_FRESHNESS_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS source_name, loaded, landed,
       CAST(epoch_us(landed) - epoch_us(loaded) AS DOUBLE) / 3.6e9 AS hours_behind
FROM (SELECT (SELECT max(ingestion_time) FROM ({judged_sql(name, FULL_MARK).replace(
                f'FROM {table} WHERE', f'FROM {table} WHERE ingestion_time <= {_mark(name)} AND')})
              WHERE _valid) AS loaded, (SELECT max(ingestion_time) FROM {table}) AS landed)"""
    for name, table, _ in _FEEDS)


ORACLE_SQL: dict[str, str] = {
    "silver_sales": SILVER_SALES_SQL,
    "silver_customers": SILVER_CUSTOMERS_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "silver_stores": SILVER_STORES_SQL,
    "silver_inventory": SILVER_INVENTORY_SQL,
    "fact_sales": FACT_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_store": DIM_STORE_SQL,
    "yearly_sales": YEARLY_SALES_SQL,
    "sales_by_province": SALES_BY_PROVINCE_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "top_stores": TOP_STORES_SQL,
    "sales_by_channel": SALES_BY_CHANNEL_SQL,
    "monthly_sales_by_store": MONTHLY_SALES_BY_STORE_SQL,
    "current_watermarks": CURRENT_WATERMARKS_SQL,
    "sales_increment": SALES_INCREMENT_SQL,
    "customer_cleanse": CUSTOMER_CLEANSE_SQL,
    "product_cleanse": PRODUCT_CLEANSE_SQL,
    "store_cleanse": STORE_CLEANSE_SQL,
    "sales_cleanse": SALES_CLEANSE_SQL,
    "inventory_cleanse": INVENTORY_CLEANSE_SQL,
    "latest_order_versions": LATEST_ORDER_VERSIONS_SQL,
    "latest_inventory_positions": LATEST_INVENTORY_POSITIONS_SQL,
    "sales_reject_reasons": SALES_REJECT_REASONS_SQL,
    "hidden_valid_versions": HIDDEN_VALID_VERSIONS_SQL,
    "email_rejects": EMAIL_REJECTS_SQL,
    "customer_rejects_by_difference": CUSTOMER_REJECTS_BY_DIFFERENCE_SQL,
    "upsert_sales": UPSERT_SALES_SQL,
    "upsert_inventory": UPSERT_INVENTORY_SQL,
    "upsert_dim_columns": UPSERT_DIM_COLUMNS_SQL,
    "enriched_fact_sales": ENRICHED_FACT_SALES_SQL,
    "orphan_sales": ORPHAN_SALES_SQL,
    "sales_by_customer_province": SALES_BY_CUSTOMER_PROVINCE_SQL,
    "loyalty_revenue_split": LOYALTY_REVENUE_SPLIT_SQL,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE_SQL,
    "new_customers_by_month": NEW_CUSTOMERS_BY_MONTH_SQL,
    "repeat_customer_rate": REPEAT_CUSTOMER_RATE_SQL,
    "store_type_performance": STORE_TYPE_PERFORMANCE_SQL,
    "customer_profile": CUSTOMER_PROFILE_SQL,
    "rfm_customer_segments": RFM_CUSTOMER_SEGMENTS_SQL,
    "stock_position_by_store": STOCK_POSITION_BY_STORE_SQL,
    "low_stock_alerts": LOW_STOCK_ALERTS_SQL,
    "inventory_orphans": INVENTORY_ORPHANS_SQL,
    "sales_without_inventory": SALES_WITHOUT_INVENTORY_SQL,
    "inventory_status_conflicts": INVENTORY_STATUS_CONFLICTS_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "failed_runs": FAILED_RUNS_SQL,
    "track_files": TRACK_FILES_SQL,
    "file_row_reconciliation": FILE_ROW_RECONCILIATION_SQL,
    "late_rows_skipped": LATE_ROWS_SKIPPED_SQL,
    "watermark_lag": WATERMARK_LAG_SQL,
    "landing_volume_by_day": LANDING_VOLUME_BY_DAY_SQL,
    "duplicate_versions_report": DUPLICATE_VERSIONS_REPORT_SQL,
    "key_whitespace_collisions": KEY_WHITESPACE_COLLISIONS_SQL,
    "province_code_audit": PROVINCE_CODE_AUDIT_SQL,
    "price_change_history": PRICE_CHANGE_HISTORY_SQL,
    "multi_batch_catch_up": MULTI_BATCH_CATCH_UP_SQL,
    "reject_reason_summary": REJECT_REASON_SUMMARY_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "channel_mix_by_month": CHANNEL_MIX_BY_MONTH_SQL,
    "buyer_cohort_retention": BUYER_COHORT_RETENTION_SQL,
    "sales_at_order_time": SALES_AT_ORDER_TIME_SQL,
    "companion_products": COMPANION_PRODUCTS_SQL,
    "customer_history": CUSTOMER_HISTORY_SQL,
    "customer_identities": CUSTOMER_IDENTITIES_SQL,
    "late_sales_recovery": LATE_SALES_RECOVERY_SQL,
    "silver_freshness": SILVER_FRESHNESS_SQL,
    "person_golden_records": PERSON_GOLDEN_RECORDS_SQL,
    "dashboard_month_ends": DASHBOARD_MONTH_ENDS_SQL,
}
