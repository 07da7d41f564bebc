"""DuckDB reference queries that compute each job's expected output from its input, for use in tests."""

from tillstar.plans.marts import MARTS, Mart
from tillstar.plans.sql import (
    ATTRIBUTES,
    MARTS_CTE,
    STAGED_STAR_CTE,
    decimal_sql,
    global_id_sql,
    marts_cte,
    union_all_sql,
    staged_star_cte,
)
from tillstar.sources.sql import EXPORTS_CTE
from tillstar.tables import DIMENSIONS

_ENTITIES = ("customer", "seller", "product", "store", "supplier")
_NULL_REVENUE = "NULL::DECIMAL(20,2)"

LOADED_STAGING = f"WITH {EXPORTS_CTE} SELECT * FROM loaded"

RELOADED_STAGING_FILES = f"""
WITH {EXPORTS_CTE},
merged AS (FROM loaded UNION ALL FROM staging_sales WHERE file_id NOT IN (SELECT file_id FROM loaded)),
earlier AS (SELECT file_id, count(*) AS rows FROM staging_sales GROUP BY file_id)
SELECT file_id,
       CASE WHEN rows IS NULL THEN 'added' WHEN file_id IN (SELECT file_id FROM loaded) THEN 'replaced' ELSE 'kept' END
           AS action,
       coalesce(rows, 0) AS rows_before, count(*) AS rows_after,
       sum({decimal_sql("sale_total_price")})::DECIMAL(20,2) AS revenue
FROM merged LEFT JOIN earlier USING (file_id) GROUP BY file_id, rows"""

REPEATED_STAGING_ROWS = """
WITH once AS (
    SELECT file_id, id, count(*) OVER (PARTITION BY file_id, id) AS versions FROM (SELECT DISTINCT * FROM staging_sales)
)
SELECT file_id, rows_before, count(*) AS rows_after, rows_before - count(*) AS rows_removed,
       count(DISTINCT id) FILTER (versions > 1) AS conflicting_ids
FROM once JOIN (SELECT file_id, count(*) AS rows_before FROM staging_sales GROUP BY file_id) USING (file_id)
GROUP BY file_id, rows_before"""

STAGED_ROWS_PER_FILE = (
    "SELECT file_id, count(*) AS stored_rows FROM staging_sales GROUP BY file_id"
)


def _references_resolve_sql(dim_prefix: str) -> str:
    return " AND ".join(
        f"({entity}_id IS NULL OR {entity}_id IN (SELECT {entity}_id FROM {dim_prefix}_{entity}))"
        for entity in _ENTITIES
    )


_SPLIT_SALES_CTE = f"""
sound_sales AS (FROM new_sale WHERE {_references_resolve_sql("new")}),
orphan_sales AS (FROM new_sale WHERE NOT ({_references_resolve_sql("new")}))"""

_STAR_TABLES = [
    (f"dim_{entity}", f"new_{entity}", f"{entity}_id", _NULL_REVENUE)
    for entity in _ENTITIES
] + [
    ("fact_sales", "sound_sales", "sale_id", "sum(total_price)::DECIMAL(20,2)"),
    ("orphan_sales", "orphan_sales", "sale_id", "sum(total_price)::DECIMAL(20,2)"),
]

NEW_STAR_SIZES = f"WITH {STAGED_STAR_CTE}, {_SPLIT_SALES_CTE} " + union_all_sql(f"""
    SELECT '{name}' AS table_name, count(*) AS row_count, min({key}) AS min_key, max({key}) AS max_key,
           {revenue} AS revenue
    FROM {cte}""" for name, cte, key, revenue in _STAR_TABLES)

ENTITY_SOURCES = union_all_sql(
    f"""
    SELECT '{entity}' AS entity, entity_id, min(sale_id) AS source_sale_id,
           first(label ORDER BY sale_id, label NULLS LAST) AS label, count(DISTINCT sale_id) AS sale_count
    FROM (SELECT {global_id_sql(f"sale_{entity}_id")} AS entity_id, {global_id_sql("id")} AS sale_id, {label} AS label
          FROM staging_sales)
    WHERE entity_id IS NOT NULL AND sale_id IS NOT NULL GROUP BY entity_id"""
    for entity, label in (
        ("customer", "customer_email"),
        ("seller", "seller_email"),
        ("product", "product_name"),
    )
)

WIDE_SALES = """
SELECT sale_id, sale_date, s.quantity, total_price,
       CASE WHEN c.customer_id IS NOT NULL THEN concat_ws(' ', c.first_name, c.last_name) END AS customer_name,
       c.country AS customer_country,
       CASE WHEN e.seller_id IS NOT NULL THEN concat_ws(' ', e.first_name, e.last_name) END AS seller_name,
       p.name AS product_name, category, price AS list_price, t.name AS store_name, t.city AS store_city,
       t.country AS store_country, u.name AS supplier_name, u.country AS supplier_country
FROM fact_sales s
LEFT JOIN dim_customer c ON c.customer_id = s.customer_id
LEFT JOIN dim_seller e ON e.seller_id = s.seller_id
LEFT JOIN dim_product p ON p.product_id = s.product_id
LEFT JOIN dim_store t ON t.store_id = s.store_id
LEFT JOIN dim_supplier u ON u.supplier_id = s.supplier_id"""


def _revenue_sql(mart: Mart) -> str:
    return (
        f"sum({mart.money}::DECIMAL(20,2))::DECIMAL(20,2)"
        if mart.money
        else _NULL_REVENUE
    )


def _total_sql(mart: Mart, column: str) -> str:
    return (
        f"sum({column if column in mart.table.columns else 'NULL'})::BIGINT AS {column}"
    )


MART_TOTALS = f"WITH {MARTS_CTE} " + union_all_sql(f"""
    SELECT '{mart.name}' AS mart, count(*) AS row_count, {_revenue_sql(mart)} AS revenue,
           {_total_sql(mart, "total_sold")}, {_total_sql(mart, "order_count")}
    FROM {mart.name}""" for mart in MARTS)

LAYER_COUNTS = f"""
WITH {EXPORTS_CTE}, {staged_star_cte("loaded")}, {_SPLIT_SALES_CTE}, {marts_cte("report", "sound_sales", "new")}
""" + union_all_sql(
    f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count, {revenue} AS revenue FROM {cte}"
    for layer, name, cte, revenue in [
        ("staging", "staging_sales", "loaded", _NULL_REVENUE),
        *[("star", name, cte, revenue) for name, cte, _, revenue in _STAR_TABLES[:-1]],
        *[
            (
                "mart",
                mart.name,
                mart.name,
                _revenue_sql(mart) if mart.name == "report_time" else _NULL_REVENUE,
            )
            for mart in MARTS
        ],
    ]
)


def _merged_cte(entity: str, target_table: str) -> str:
    unchanged_condition = " AND ".join(
        f"old.{column} IS NOT DISTINCT FROM new.{column}"
        for column in ATTRIBUTES[entity].split(", ")
    )
    return f"""
merged_{entity} AS (
    SELECT new.*, CASE WHEN old.{entity}_id IS NULL THEN 'inserted' WHEN {unchanged_condition} THEN 'unchanged' ELSE 'updated' END
               AS action
    FROM new_{entity} new LEFT JOIN {target_table} old ON old.{entity}_id = new.{entity}_id
    UNION ALL SELECT *, 'kept' FROM {target_table} WHERE {entity}_id NOT IN (SELECT {entity}_id FROM new_{entity})
)"""


_MERGED_STAR_CTE = ", ".join(
    [
        STAGED_STAR_CTE,
        _merged_cte("sale", "fact_sales"),
        *[_merged_cte(entity, f"dim_{entity}") for entity in _ENTITIES],
    ]
)

MERGED_DIMENSION_KEYS = f"WITH {_MERGED_STAR_CTE} " + union_all_sql(f"""
    SELECT 'dim_{entity}' AS table_name, {entity}_id AS entity_id, action,
           {"email" if entity in ("customer", "seller") else "name"} AS label
    FROM merged_{entity}""" for entity in _ENTITIES)

MERGED_SALES = f"WITH {_MERGED_STAR_CTE} SELECT * FROM merged_sale"


def _mart_changes_sql(mart: Mart) -> str:
    old = mart.name
    new = mart.name.replace("report", "rebuilt")
    key = ", ".join(mart.table.key)
    return f"""
    SELECT '{old}' AS mart,
           (SELECT count(*) FROM (SELECT {key} FROM {new} EXCEPT SELECT {key} FROM {old})) AS added_rows,
           (SELECT count(*) FROM (SELECT {key} FROM {old} EXCEPT SELECT {key} FROM {new})) AS removed_rows,
           (SELECT count(*) FROM (SELECT {key} FROM {old} INTERSECT SELECT {key} FROM (FROM {new} EXCEPT FROM {old})))
               AS changed_rows,
           (SELECT count(*) FROM (FROM {old} INTERSECT FROM {new})) AS same_rows,
           (SELECT {_revenue_sql(mart)} FROM {new} UNION ALL SELECT NULL ORDER BY 1 NULLS LAST LIMIT 1) AS revenue"""


REFRESHED_MART_CHANGES = f"""
WITH {_MERGED_STAR_CTE}, {MARTS_CTE}, {marts_cte("rebuilt", "merged_sale", "merged")}
{union_all_sql(map(_mart_changes_sql, MARTS))}"""


def _length_filter_cte(cte_prefix: str, dim_prefix: str) -> str:
    return ", ".join(f"""{cte_prefix}_{dim.entity} AS (
            FROM {dim_prefix}_{dim.entity}
            WHERE {" AND ".join(f"coalesce(length({column}), 0) <= {width}" for column, width in dim.widths.items())}
        )""" for dim in DIMENSIONS)


ROWS_STORED_IN_DATABASE = f"""
WITH {_length_filter_cte("fitting", "dim")}, fitting_sale AS (FROM fact_sales WHERE {_references_resolve_sql("fitting")})
""" + union_all_sql(
    f"""
    SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS source_rows,
           (SELECT count(*) FROM {name}) - count(*) AS refused_rows, count(*) AS stored_rows, {revenue} AS revenue
    FROM {cte.replace("new", "fitting").replace("sound_sales", "fitting_sale")}"""
    for name, cte, _, revenue in _STAR_TABLES[:-1]
)

PUBLISHED_MART_SIZES = f"WITH {MARTS_CTE} " + union_all_sql(
    f"SELECT 'embedded' AS store, '{mart.name}' AS table_name, count(*) AS row_count FROM {mart.name}"
    for mart in MARTS
)


def _as_text_sql(mart: Mart, column: str) -> str:
    if mart.table.types[column] != "double":
        return f"{column}::VARCHAR"
    return f"printf('%.{1 if column in ('rating', 'avg_rating') else 2}f', {column})"


def _row_id_sql(mart: Mart) -> str:
    parts = [
        f"coalesce(replace(replace({_as_text_sql(mart, column)}, '%', '%25'), ':', '%3A'), '%00')"
        for column in mart.table.key
    ]
    return " || ':' || ".join(parts)


MART_RECORD_FIELDS = f"WITH {MARTS_CTE} " + union_all_sql(
    f"""
    SELECT '{mart.name}:' || {_row_id_sql(mart)} AS record_key, '{name}' AS field, {_as_text_sql(mart, name)} AS value
    FROM {mart.name} WHERE {name} IS NOT NULL"""
    for mart in MARTS
    for name in mart.table.columns
)

CLUSTERED_MART_ROWS = f"WITH {MARTS_CTE} " + union_all_sql(
    f"""
    SELECT 'report_{mart}' AS mart, {partition_key}::VARCHAR AS partition_key,
           row_number() OVER (PARTITION BY {partition_key} ORDER BY {clustering_key} NULLS LAST, {tiebreakers} NULLS LAST) AS position,
           {clustering_key}::VARCHAR AS clustering_key, {amount}::DOUBLE AS amount
    FROM report_{mart}"""
    for mart, partition_key, clustering_key, tiebreakers, amount in (
        (
            "products",
            "category",
            "product_name",
            "avg_rating NULLS LAST, total_reviews",
            "revenue",
        ),
        ("customers", "country", "customer_id", "customer_id", "total_spent"),
        ("time", "year", "month", "month", "total_revenue"),
        ("stores", "country", "store_name", "store_id", "revenue"),
        ("suppliers", "country", "supplier_name", "supplier_id", "revenue"),
        ("quality", "category", "product_name", "product_id", "total_sold"),
    )
)

GRAPH_EDGES = union_all_sql(
    f"""
    SELECT '{relation}' AS relation, {src}_id AS source_id, {dst}_id AS target_id, count(*) AS order_count,
           sum(total_price)::DOUBLE AS revenue
    FROM fact_sales JOIN dim_{src} USING ({src}_id) JOIN dim_{dst} USING ({dst}_id) GROUP BY ALL"""
    for relation, src, dst in (
        ("BOUGHT", "customer", "product"),
        ("SHOPPED_AT", "customer", "store"),
        ("SOLD", "store", "product"),
        ("SUPPLIED", "supplier", "product"),
    )
)

_SALES_REVENUE = "sum(total_price)::DECIMAL(20,2)"
_TABLE_ENTITIES = [
    *[(f"dim_{entity}", entity, _NULL_REVENUE) for entity in _ENTITIES],
    ("fact_sales", "sale", _SALES_REVENUE),
]


def _upserted_cte(entity: str) -> str:
    return f"""final_{entity} AS (
        FROM taken_{entity}
        UNION ALL FROM fitting_{entity} WHERE {entity}_id NOT IN (SELECT {entity}_id FROM taken_{entity}))"""


LOAD_ADDED_TO_DATABASE = f"""
WITH {STAGED_STAR_CTE}, {_length_filter_cte("fitting", "dim")}, {_length_filter_cte("taken", "new")},
{", ".join(map(_upserted_cte, _ENTITIES))},
fitting_sale AS (FROM fact_sales WHERE {_references_resolve_sql("fitting")}),
retried_sale AS (
    FROM new_sale
    UNION ALL FROM fact_sales WHERE NOT ({_references_resolve_sql("fitting")}) AND sale_id NOT IN (SELECT sale_id FROM new_sale)),
taken_sale AS (FROM retried_sale WHERE {_references_resolve_sql("final")}),
{_upserted_cte("sale")}
""" + union_all_sql(
    f"""
    SELECT '{name}' AS table_name,
           (SELECT count(*) FROM {"retried" if entity == "sale" else "new"}_{entity} ANTI JOIN taken_{entity} USING ({entity}_id))
               AS refused_rows,
           (SELECT count(*) FROM taken_{entity} ANTI JOIN fitting_{entity} USING ({entity}_id)) AS inserted_rows,
           (SELECT count(*) FROM (FROM taken_{entity} EXCEPT FROM fitting_{entity}) SEMI JOIN fitting_{entity} USING ({entity}_id))
               AS updated_rows,
           (SELECT count(*) FROM (FROM taken_{entity} INTERSECT FROM fitting_{entity})) AS unchanged_rows,
           count(*) AS stored_rows, {revenue} AS revenue
    FROM final_{entity}""" for name, entity, revenue in _TABLE_ENTITIES
)

LAYERS_STORED_IN_DATABASES = f"""
WITH {STAGED_STAR_CTE}, {_length_filter_cte("taken", "new")}, taken_sale AS (FROM new_sale WHERE {_references_resolve_sql("taken")}),
{marts_cte("report", "taken_sale", "taken")}
""" + union_all_sql(
    f"""
    SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS stored_rows,
           (SELECT count(*) FROM {source_cte}) - count(*) AS refused_rows, {revenue} AS revenue
    FROM {stored_cte}"""
    for layer, name, source_cte, stored_cte, revenue in [
        *[
            ("star", name, f"new_{entity}", f"taken_{entity}", revenue)
            for name, entity, revenue in _TABLE_ENTITIES
        ],
        *[
            ("mart", mart.name, mart.name, mart.name, _revenue_sql(mart))
            for mart in MARTS
        ],
    ]
)

_MISSING_COLUMNS = ", ".join(
    f"CASE WHEN {entity}_id IS NOT NULL AND {entity}_id NOT IN (SELECT {entity}_id FROM merged_{entity}) THEN '{entity}_id' END"
    for entity in _ENTITIES
)

REVIEWED_ORPHANS = f"""
WITH {_MERGED_STAR_CTE},
judged AS (
    SELECT *, nullif(concat_ws(',', {_MISSING_COLUMNS}), '') AS missing_columns,
           sale_id IN (SELECT sale_id FROM fact_sales WHERE NOT ({_references_resolve_sql("dim")})) AS was_held
    FROM merged_sale)
SELECT sale_id,
       CASE WHEN missing_columns IS NULL THEN 'released' WHEN was_held THEN 'still_held' ELSE 'newly_held' END
           AS status,
       missing_columns, sale_date, total_price
FROM judged WHERE was_held OR missing_columns IS NOT NULL"""


def _is_withdrawn_sql(key: str) -> str:
    return f"EXISTS (FROM withdrawn WHERE {key} BETWEEN file_id * 1000 + 1 AND file_id * 1000 + 1000)"


def _remaining_rows_cte(entity: str) -> str:
    has_removed_sale = (
        f"EXISTS (FROM removed_sale s WHERE s.{entity}_id = d.{entity}_id)"
    )
    return f"""left_{entity} AS (
        FROM dim_{entity} d
        WHERE NOT {has_removed_sale if entity in ("store", "supplier") else _is_withdrawn_sql(f"{entity}_id")}
           OR EXISTS (FROM left_sale s WHERE s.{entity}_id = d.{entity}_id))"""


TABLES_AFTER_WITHDRAWAL = f"""
WITH withdrawn AS (SELECT DISTINCT file_id::HUGEINT AS file_id FROM staging_sales),
removed_sale AS (FROM fact_sales WHERE {_is_withdrawn_sql("sale_id")}),
left_sale AS (FROM fact_sales ANTI JOIN removed_sale USING (sale_id)),
{", ".join(map(_remaining_rows_cte, _ENTITIES))}, {MARTS_CTE}, {marts_cte("rebuilt", "left_sale", "left")}
""" + union_all_sql(
    f"""
    SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_before, count(*) AS rows_after,
           {revenue} AS revenue
    FROM {cte}"""
    for name, cte, revenue in [
        *[
            (name, f"left_{entity}", revenue)
            for name, entity, revenue in _TABLE_ENTITIES
        ],
        *[
            (mart.name, mart.name.replace("report", "rebuilt"), _revenue_sql(mart))
            for mart in MARTS
        ],
    ]
)

_MART_COLUMNS = {
    "report_products": ("product_name", "revenue", "NULL", "total_sold", "NULL"),
    "report_customers": (
        "full_name",
        "total_spent",
        "avg_check",
        "NULL",
        "order_count",
    ),
    "report_time": ("NULL", "total_revenue", "avg_order", "NULL", "order_count"),
    "report_stores": ("store_name", "revenue", "avg_check", "NULL", "order_count"),
    "report_suppliers": (
        "supplier_name",
        "revenue",
        "avg_product_price",
        "NULL",
        "order_count",
    ),
    "report_quality": ("product_name", "NULL", "NULL", "total_sold", "NULL"),
}
_MART_ROW = """{}::VARCHAR AS label, {}::DOUBLE AS revenue, {}::DOUBLE AS avg_amount, {}::BIGINT AS total_sold,
    {}::BIGINT AS order_count"""

MART_ROWS_OF_STAGED_STAR = (
    f"WITH {STAGED_STAR_CTE}, {marts_cte('report', 'new_sale', 'new')} "
    + union_all_sql(
        f"SELECT '{mart.name}' AS mart, {_row_id_sql(mart)} AS row_id, {_MART_ROW.format(*_MART_COLUMNS[mart.name])} FROM {mart.name}"
        for mart in MARTS
    )
)
