"""DuckDB SQL reference implementation of the star schema and marts, used by the tests to verify the Spark plans.

The queries read from views named after the tables. Names that end in ``_CTE`` are common table
expressions for reuse in other queries.
"""

from __future__ import annotations

_WHITESPACE_PATTERN = r"[ \t\r\n]*"


def integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    return rf"try_cast(regexp_extract({expr}, '^{_WHITESPACE_PATTERN}([+-]?[0-9]+)(\.[0-9]*)?{_WHITESPACE_PATTERN}$', 1) AS {sql_type})"


def decimal_sql(expr: str, sql_type: str = "DECIMAL(10,2)") -> str:
    number = rf"regexp_extract({expr}, '^{_WHITESPACE_PATTERN}([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){_WHITESPACE_PATTERN}$', 1)"
    return f"try_cast({number} AS {sql_type})"


def date_sql(expr: str) -> str:
    is_valid_format = f"regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND NOT ends_with({expr}, '0000')"
    return (
        f"(CASE WHEN {is_valid_format} THEN try_strptime({expr}, '%m/%d/%Y')::DATE END)"
    )


def local_id_sql(expr: str) -> str:
    return f"(CASE WHEN {integer_sql(expr)} BETWEEN 1 AND 1000 THEN {integer_sql(expr)} END)"


def global_id_sql(expr: str) -> str:
    return f"try_cast(file_id::HUGEINT * 1000 + {local_id_sql(expr)} AS BIGINT)"


def concat_columns_sql(columns: str) -> str:
    return " || '|' || ".join(f"coalesce({name}, '')" for name in columns.split(", "))


def crc32_sql(expr: str) -> str:
    """Return SQL for a bitwise CRC-32 with the reflected IEEE polynomial, since DuckDB has no built-in one."""
    octets = f"list_transform(regexp_extract_all(hex(encode({expr})), '..'), lambda pair: ('0x' || pair)::BIGINT)"
    crc_update = "list_reduce(range(8), lambda crc, _: xor(crc >> 1, (crc & 1) * 3988292384), xor(state, octet))"
    return f"xor(list_reduce({octets}, lambda state, octet: {crc_update}, 4294967295::BIGINT), 4294967295)"


def mean_sql(expr: str) -> str:
    """Return SQL for the mean, rounded half away from zero in integer cents because ``avg`` would use doubles."""
    cents = f"(sum({expr}) * 100)::HUGEINT"
    count = f"nullif(count({expr}), 0)"
    return f"(sign({cents}) * ((2 * abs({cents}) + {count}) // (2 * {count})))::DOUBLE / 100"


def deduplicate_sql(relation: str, key: str, order_by: str) -> str:
    row_number = f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by.replace(',', ' NULLS LAST,')} NULLS LAST)"
    return f"SELECT * FROM {relation} WHERE {key} IS NOT NULL QUALIFY {row_number} = 1"


STORE_COLUMNS = "store_name, store_location, store_city, store_state, store_country, store_phone, store_email"
SUPPLIER_COLUMNS = "supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_city, supplier_country"

ATTRIBUTES = {
    "customer": "first_name, last_name, age, email, country, postal_code, pet_type, pet_name, pet_breed",
    "seller": "first_name, last_name, email, country, postal_code",
    "product": "name, category, price, quantity, pet_category, weight, color, size, brand, material, description,"
    " rating, reviews, release_date, expiry_date",
    "store": "name, location, city, state, country, phone, email",
    "supplier": "name, contact, email, phone, address, city, country",
    "sale": "customer_id, seller_id, product_id, store_id, supplier_id, sale_date, quantity, total_price",
}


def staged_star_cte(staging_table: str) -> str:
    """Return the CTEs ``offered_<entity>`` (a typed row per staging row) and ``new_<entity>`` (deduplicated by key)."""
    return f"""
texts AS (
    SELECT *, {concat_columns_sql(STORE_COLUMNS)} AS store_text, {concat_columns_sql(SUPPLIER_COLUMNS)} AS supplier_text FROM {staging_table}
),
checksums AS MATERIALIZED (
    SELECT text, {crc32_sql("text")} AS checksum
    FROM (SELECT store_text AS text FROM texts UNION SELECT supplier_text FROM texts)
),
keyed AS MATERIALIZED (
    SELECT texts.*, {global_id_sql("id")} AS row_key, store.checksum AS store_key, supplier.checksum AS supplier_key
    FROM texts JOIN checksums store ON store.text = store_text JOIN checksums supplier ON supplier.text = supplier_text
),
offered_customer AS (
    SELECT row_key AS customer_id, customer_first_name AS first_name, customer_last_name AS last_name,
           {integer_sql("customer_age", "INTEGER")} AS age, customer_email AS email, customer_country AS country,
           customer_postal_code AS postal_code, customer_pet_type AS pet_type, customer_pet_name AS pet_name,
           customer_pet_breed AS pet_breed
    FROM keyed
),
offered_seller AS (
    SELECT row_key AS seller_id, seller_first_name AS first_name, seller_last_name AS last_name,
           seller_email AS email, seller_country AS country, seller_postal_code AS postal_code
    FROM keyed
),
offered_product AS (
    SELECT row_key AS product_id, product_name AS name, product_category AS category,
           {decimal_sql("product_price")} AS price, {integer_sql("product_quantity", "INTEGER")} AS quantity,
           pet_category, {decimal_sql("product_weight")} AS weight, product_color AS color, product_size AS size,
           product_brand AS brand, product_material AS material, product_description AS description,
           {decimal_sql("product_rating", "DECIMAL(3,1)")} AS rating,
           {integer_sql("product_reviews", "INTEGER")} AS reviews,
           {date_sql("product_release_date")} AS release_date, {date_sql("product_expiry_date")} AS expiry_date
    FROM keyed
),
offered_store (store_id, {ATTRIBUTES["store"]}) AS (SELECT store_key, {STORE_COLUMNS} FROM keyed),
offered_supplier (supplier_id, {ATTRIBUTES["supplier"]}) AS (SELECT supplier_key, {SUPPLIER_COLUMNS} FROM keyed),
offered_sale AS (
    SELECT row_key AS sale_id, {global_id_sql("sale_customer_id")} AS customer_id,
           {global_id_sql("sale_seller_id")} AS seller_id, {global_id_sql("sale_product_id")} AS product_id,
           store_key AS store_id, supplier_key AS supplier_id, {date_sql("sale_date")} AS sale_date,
           {integer_sql("sale_quantity", "INTEGER")} AS quantity, {decimal_sql("sale_total_price")} AS total_price
    FROM keyed
),
{", ".join(f"new_{entity} AS ({deduplicate_sql(f'offered_{entity}', f'{entity}_id', columns)})" for entity, columns in ATTRIBUTES.items())}"""


STAGED_STAR_CTE = staged_star_cte("staging_sales")

CUSTOMER_DIMENSION = f"WITH {STAGED_STAR_CTE} SELECT * FROM new_customer"
SELLER_DIMENSION = f"WITH {STAGED_STAR_CTE} SELECT * FROM new_seller"
PRODUCT_DIMENSION = f"WITH {STAGED_STAR_CTE} SELECT * FROM new_product"
STORE_DIMENSION = f"WITH {STAGED_STAR_CTE} SELECT * FROM new_store"
SUPPLIER_DIMENSION = f"WITH {STAGED_STAR_CTE} SELECT * FROM new_supplier"
TYPED_SALES = f"WITH {STAGED_STAR_CTE} SELECT * FROM new_sale"


def marts_cte(
    mart_prefix: str = "report",
    sales_table: str = "fact_sales",
    dim_prefix: str = "dim",
) -> str:
    """Return the six mart CTEs (``<mart_prefix>_products``, etc.) over ``sales_table`` and ``<dim_prefix>_<entity>``."""
    return f"""
{mart_prefix}_products AS (
    SELECT name AS product_name, category, sum(s.quantity)::BIGINT AS total_sold, sum(total_price)::DOUBLE AS revenue,
           rating::DOUBLE AS avg_rating, reviews::BIGINT AS total_reviews
    FROM {sales_table} s JOIN {dim_prefix}_product USING (product_id) GROUP BY name, category, rating, reviews
),
{mart_prefix}_customers AS (
    SELECT customer_id, concat_ws(' ', first_name, last_name) AS full_name, country,
           sum(total_price)::DOUBLE AS total_spent, {mean_sql("total_price")} AS avg_check, count(*) AS order_count
    FROM {sales_table} JOIN {dim_prefix}_customer USING (customer_id) GROUP BY ALL
),
{mart_prefix}_time AS (
    SELECT year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month,
           sum(total_price)::DOUBLE AS total_revenue, {mean_sql("total_price")} AS avg_order, count(*) AS order_count
    FROM {sales_table} GROUP BY ALL
),
{mart_prefix}_stores AS (
    SELECT store_id, name AS store_name, city, country, sum(total_price)::DOUBLE AS revenue,
           {mean_sql("total_price")} AS avg_check, count(*) AS order_count
    FROM {sales_table} JOIN {dim_prefix}_store USING (store_id) GROUP BY ALL
),
{mart_prefix}_suppliers AS (
    SELECT supplier_id, firm.name AS supplier_name, country, sum(total_price)::DOUBLE AS revenue,
           {mean_sql("price")} AS avg_product_price, count(*) AS order_count
    FROM {sales_table} JOIN {dim_prefix}_supplier firm USING (supplier_id) JOIN {dim_prefix}_product USING (product_id) GROUP BY ALL
),
{mart_prefix}_quality AS (
    SELECT product_id, name AS product_name, category, rating::DOUBLE AS rating, reviews::BIGINT AS total_reviews,
           sum(s.quantity)::BIGINT AS total_sold
    FROM {sales_table} s JOIN {dim_prefix}_product USING (product_id) GROUP BY ALL
)"""


MARTS_CTE = marts_cte()

PRODUCT_MART = f"WITH {MARTS_CTE} SELECT * FROM report_products"
CUSTOMER_MART = f"WITH {MARTS_CTE} SELECT * FROM report_customers"
TIME_MART = f"WITH {MARTS_CTE} SELECT * FROM report_time"
STORE_MART = f"WITH {MARTS_CTE} SELECT * FROM report_stores"
SUPPLIER_MART = f"WITH {MARTS_CTE} SELECT * FROM report_suppliers"
QUALITY_MART = f"WITH {MARTS_CTE} SELECT * FROM report_quality"


def union_all_sql(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
