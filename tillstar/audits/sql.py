"""DuckDB SQL reference implementations of the audits, used to compute expected results in tests."""

from tillstar.plans.marts import MARTS
from tillstar.plans.sql import (
    ATTRIBUTES,
    MARTS_CTE,
    STAGED_STAR_CTE,
    STORE_COLUMNS,
    SUPPLIER_COLUMNS,
    date_sql,
    decimal_sql,
    integer_sql,
    local_id_sql,
    union_all_sql,
)
from tillstar.sources.sql import EXPORTS_CTE
from tillstar.tables import EXPORT_COLUMNS

_ID_COLUMNS = ("id", "sale_customer_id", "sale_seller_id", "sale_product_id")

EXPORT_FILE_AUDIT = f"""
WITH {EXPORTS_CTE},
counts AS (
    SELECT file_name, count(fields) AS record_count, count(*) FILTER (len(fields) < 50) AS short_records,
           count(*) FILTER (len(fields) > 50) AS long_records,
           count(*) OVER (PARTITION BY files.file_id) > 1 AS number_shared
    FROM files LEFT JOIN arriving USING (file_name) WHERE status = 'ok' GROUP BY file_name, files.file_id
)
SELECT file_name, file_id, status, counts.* EXCLUDE (file_name) FROM files LEFT JOIN counts USING (file_name)"""

ID_RANGES = union_all_sql(
    f"""
    SELECT file_id, '{name}' AS column_name, count(*) AS row_count, count(*) - count(value) AS missing_rows,
           count(*) FILTER (value < 1 OR value > 1000) AS outside_rows, min(value) AS min_id, max(value) AS max_id,
           outside_rows = 0 AS passed
    FROM (SELECT file_id, {integer_sql(name)} AS value FROM staging_sales) GROUP BY file_id"""
    for name in _ID_COLUMNS
)

PRIMARY_KEY_FINDINGS = f"WITH {STAGED_STAR_CTE} " + union_all_sql(f"""
    SELECT '{"fact_sales" if name == "sale" else f"dim_{name}"}' AS table_name,
           coalesce(sum(copies) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows, count(key) AS distinct_keys,
           count(key) FILTER (copies > 1) AS repeated_keys, count(key) FILTER (versions > 1) AS conflicting_keys,
           coalesce(sum(copies - 1) FILTER (key IS NOT NULL), 0)::BIGINT AS surplus_rows
    FROM (SELECT {name}_id AS key, count(*) AS copies, count(DISTINCT ({columns})) AS versions
          FROM offered_{name} GROUP BY key)""" for name, columns in ATTRIBUTES.items())

STAGED_REFERENCE_FINDINGS = union_all_sql(
    f"""
    WITH staged AS MATERIALIZED (
        SELECT file_id, {local_id_sql("id")} AS own, {local_id_sql(f"sale_{entity}_id")} AS wanted, {label} AS label
        FROM staging_sales
    ),
    judged AS (
        SELECT file_id, CASE
            WHEN wanted IS NULL THEN 'invalid'
            WHEN NOT EXISTS (FROM staged t WHERE t.file_id = s.file_id AND t.own = s.wanted) THEN 'dangling'
            WHEN EXISTS (FROM staged t WHERE t.file_id = s.file_id AND t.own = s.wanted
                         AND t.label IS NOT DISTINCT FROM s.label) THEN 'matching'
            ELSE 'mismatched' END AS verdict
        FROM staged s
    )
    SELECT file_id, '{entity}' AS entity, count(*) FILTER (verdict = 'invalid') AS invalid_rows,
           count(*) FILTER (verdict = 'dangling') AS dangling_rows,
           count(*) FILTER (verdict = 'matching') AS matching_rows,
           count(*) FILTER (verdict = 'mismatched') AS mismatched_rows
    FROM judged GROUP BY file_id"""
    for entity, label in (
        ("customer", "customer_email"),
        ("seller", "seller_email"),
        ("product", "product_name"),
    )
)

# Staging columns grouped by target column width. Defined independently of the table definitions under test.
_COLUMNS_BY_WIDTH = {
    20: "customer_postal_code seller_postal_code",
    50: "customer_pet_type product_color product_size store_phone supplier_phone",
    100: """customer_first_name customer_last_name customer_country customer_pet_name customer_pet_breed
        seller_first_name seller_last_name seller_country product_category pet_category product_brand product_material
        store_city store_state store_country supplier_city supplier_country""",
    200: """customer_email seller_email product_name store_name store_location store_email
        supplier_name supplier_contact supplier_email""",
    300: "supplier_address",
}

TEXT_LENGTHS = union_all_sql(
    f"""
    SELECT '{name}' AS column_name, {width} AS width, max(length({name}))::INTEGER AS max_length,
           count(*) FILTER (length({name}) > {width}) AS too_long_rows, too_long_rows = 0 AS passed
    FROM staging_sales"""
    for width, names in _COLUMNS_BY_WIDTH.items()
    for name in names.split()
)

KEY_COLLISIONS = f"WITH {STAGED_STAR_CTE} " + union_all_sql(
    f"""
    SELECT '{entity}' AS entity, {entity}_key AS content_key,
           count(DISTINCT list_transform([{columns}], lambda value: coalesce(value, ''))) AS variant_count,
           count(*) AS row_count, if(count(DISTINCT {entity}_text) = 1, 'delimiter', 'checksum') AS cause
    FROM keyed GROUP BY content_key HAVING variant_count > 1"""
    for entity, columns in (("store", STORE_COLUMNS), ("supplier", SUPPLIER_COLUMNS))
)

_CAST_EXPRESSIONS = {
    **{name: integer_sql(name) for name in _ID_COLUMNS},
    **{
        name: integer_sql(name, "INTEGER")
        for name in (
            "customer_age",
            "product_quantity",
            "product_reviews",
            "sale_quantity",
        )
    },
    **{
        name: decimal_sql(name)
        for name in ("product_price", "product_weight", "sale_total_price")
    },
    "product_rating": decimal_sql("product_rating", "DECIMAL(3,1)"),
    **{
        name: date_sql(name)
        for name in ("sale_date", "product_release_date", "product_expiry_date")
    },
}

UNPARSEABLE_VALUES = union_all_sql(
    f"""
    SELECT file_id, id, '{name}' AS column_name, {name} AS raw_value
    FROM staging_sales WHERE {name} IS NOT NULL AND {cast_expr} IS NULL"""
    for name, cast_expr in _CAST_EXPRESSIONS.items()
)

STAGING_PROFILE = union_all_sql(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER ({name} = '') AS empty_count, count(DISTINCT {name}) AS distinct_count,
           min(length({name}))::INTEGER AS min_length, max(length({name}))::INTEGER AS max_length
    FROM staging_sales""" for name in EXPORT_COLUMNS)

STAGING_DEPENDENCIES = union_all_sql(
    f"""
    SELECT '{entity}' AS entity, column_name, groups AS group_count, varying AS varying_groups,
           1 - varying / nullif(groups, 0) AS strength
    FROM (SELECT count(*) AS groups, {", ".join(f"count(*) FILTER (in_{name} > 1) AS {name}" for name in EXPORT_COLUMNS)}
          FROM (SELECT {", ".join(f"count(DISTINCT [{name}]) AS in_{name}" for name in EXPORT_COLUMNS)}
                FROM staging_sales WHERE {key.split(", ")[-1]} IS NOT NULL GROUP BY {key}))
    UNPIVOT (varying FOR column_name IN ({", ".join(EXPORT_COLUMNS)}))"""
    for entity, key in (
        ("customer", "file_id, sale_customer_id"),
        ("seller", "file_id, sale_seller_id"),
        ("product", "file_id, sale_product_id"),
        ("store", "store_email"),
        ("supplier", "supplier_email"),
    )
)

FOREIGN_KEY_FINDINGS = union_all_sql(
    f"""
    SELECT '{entity}_id' AS column_name, count(*) - count(key) AS null_rows, count(*) FILTER (orphan) AS orphan_rows,
           count(key) - orphan_rows AS resolved_rows, count(DISTINCT key) FILTER (orphan) AS orphan_keys,
           coalesce(sum(total_price) FILTER (orphan), 0)::DECIMAL(20,2) AS orphan_revenue, orphan_rows = 0 AS passed
    FROM (SELECT {entity}_id AS key, total_price,
                 key IS NOT NULL AND key NOT IN (SELECT {entity}_id FROM dim_{entity}) AS orphan FROM fact_sales)"""
    for entity in ("customer", "seller", "product", "store", "supplier")
)

MART_NULLS = f"WITH {MARTS_CTE} " + union_all_sql(f"""
    SELECT '{mart.name}' AS mart, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count, null_count = 0 AS passed
    FROM {mart.name}""" for mart in MARTS for name in mart.table.columns)

MART_RECONCILIATION = union_all_sql(
    f"""
    SELECT 'report_{mart}' AS mart, outcome, count(sale_id) AS order_count,
           coalesce(sum(quantity), 0)::BIGINT AS total_sold, coalesce(sum(total_price), 0)::DECIMAL(20,2) AS revenue
    FROM (VALUES ('included'), ('null_reference'), ('unknown_reference')) outcomes (outcome)
    LEFT JOIN (
        SELECT *, CASE WHEN false {"".join(f"OR {dim}_id IS NULL " for dim in required_dimensions)} THEN 'null_reference'
                       WHEN false {"".join(f"OR {dim}_id NOT IN (SELECT {dim}_id FROM dim_{dim}) " for dim in required_dimensions)}
                           THEN 'unknown_reference'
                       ELSE 'included' END AS outcome
        FROM fact_sales) USING (outcome)
    GROUP BY outcome"""
    for mart, required_dimensions in (
        ("products", ["product"]),
        ("customers", ["customer"]),
        ("time", []),
        ("stores", ["store"]),
        ("suppliers", ["supplier", "product"]),
        ("quality", ["product"]),
    )
)

STAGING_AND_STAR_SIZES = """
SELECT 'star' AS layer, 'fact_sales' AS table_name, count(*) AS row_count, sum(total_price)::DECIMAL(20,2) AS revenue
FROM fact_sales
UNION ALL SELECT 'star', 'dim_customer', count(*), NULL FROM dim_customer
UNION ALL SELECT 'star', 'dim_seller', count(*), NULL FROM dim_seller
UNION ALL SELECT 'star', 'dim_product', count(*), NULL FROM dim_product
UNION ALL SELECT 'star', 'dim_store', count(*), NULL FROM dim_store
UNION ALL SELECT 'star', 'dim_supplier', count(*), NULL FROM dim_supplier
UNION ALL SELECT 'staging', 'staging_sales', count(*), NULL FROM staging_sales"""
