"""DuckDB reference queries for testing spelling correction and entity resolution, using all-pairs comparison."""

from tillstar.plans.sql import STAGED_STAR_CTE, union_all_sql

COUNTRY_SPELLINGS = """
WITH spelt AS (
    SELECT country, trim(country, ' ') AS trimmed, lower(trim(country, ' ')) AS form
    FROM (SELECT country FROM dim_customer UNION ALL SELECT country FROM dim_seller
          UNION ALL SELECT country FROM dim_store UNION ALL SELECT country FROM dim_supplier)
    WHERE country IS NOT NULL
),
forms AS (SELECT form, count(*) AS weight FROM spelt WHERE form != '' GROUP BY form),
targets AS (
    SELECT rare.form, coalesce(first(common.form ORDER BY common.weight DESC, common.form), rare.form) AS target
    FROM forms rare LEFT JOIN forms common
        ON common.weight >= 5 * rare.weight AND abs(length(rare.form) - length(common.form)) <= 1
       AND list_bool_or(list_transform(range(length(rare.form) + 1), lambda i:
               left(rare.form, i) = left(common.form, i)
               AND (substr(rare.form, i + 2) IN (substr(common.form, i + 1), substr(common.form, i + 2))
                    OR substr(rare.form, i + 1) = substr(common.form, i + 2))))
    GROUP BY rare.form
),
usual AS (
    SELECT form AS target, trimmed AS clean_country FROM spelt GROUP BY form, trimmed
    QUALIFY row_number() OVER (PARTITION BY form ORDER BY count(*) DESC, trimmed) = 1
)
SELECT country, count(*) AS row_count, clean_country
FROM spelt LEFT JOIN targets USING (form) LEFT JOIN usual USING (target) GROUP BY ALL"""


def _normalise_sql(column: str) -> str:
    return f"nullif(lower(trim({column}, ' ')), '')"


def _groups_cte(records_sql: str, *rules: str) -> str:
    """Build the ``grouped`` CTE, which maps each record's ``id`` to the lowest id in its connected component."""
    links_sql = " UNION ".join(
        f"SELECT a.id, b.id AS other FROM records a JOIN records b USING ({rule})"
        for rule in rules
    )
    return f"""
RECURSIVE records AS ({records_sql}),
links AS ({links_sql}),
reached AS (
    SELECT id, id AS other FROM records
    UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
),
grouped AS (SELECT id, min(other) AS group_id, count(*) AS member_count FROM reached GROUP BY id)"""


_PEOPLE_SQL = f"""
SELECT customer_id AS id, {_normalise_sql("email")} AS email, {_normalise_sql("first_name")} AS given,
       {_normalise_sql("last_name")} AS family, {_normalise_sql("postal_code")} AS postal
FROM dim_customer"""

PEOPLE_BEHIND_CUSTOMERS = f"""
WITH {_groups_cte(_PEOPLE_SQL, "email", "given, family, postal")}
SELECT id AS customer_id, group_id AS person_id, member_count FROM grouped"""


def _firm_groups_sql(entity: str) -> str:
    phone_digits = "nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')"
    records_sql = f"SELECT {entity}_id AS id, {_normalise_sql('email')} AS email, {phone_digits} AS phone FROM dim_{entity}"
    return f"""
WITH {_groups_cte(records_sql, "email", "phone")},
earned AS (SELECT group_id, sum(total_price) AS paid FROM grouped JOIN fact_sales ON {entity}_id = id GROUP BY group_id)
SELECT '{entity}' AS entity, id AS entity_id, group_id AS firm_id, member_count, paid::DOUBLE AS firm_revenue
FROM grouped LEFT JOIN earned USING (group_id)"""


FIRMS_BEHIND_STORES_AND_SUPPLIERS = union_all_sql(
    [_firm_groups_sql("store"), _firm_groups_sql("supplier")]
)

DIMENSION_PLACES = union_all_sql(
    f"SELECT '{entity}' AS entity, {entity}_id AS entity_id, country, {city} AS city FROM dim_{entity}"
    for entity, city in (
        ("customer", "NULL"),
        ("seller", "NULL"),
        ("store", "city"),
        ("supplier", "city"),
    )
)

CONTENT_VARIANTS = f"WITH {STAGED_STAR_CTE} " + union_all_sql(
    f"""
    SELECT '{entity}' AS entity, coalesce(name, '') AS name, coalesce({street}, '') AS street,
           coalesce({detail}, '') AS detail, coalesce(city, '') AS city, coalesce(country, '') AS country,
           coalesce(phone, '') AS phone, coalesce(email, '') AS email, count(*) AS row_count, {entity}_id AS content_key
    FROM offered_{entity} GROUP BY ALL"""
    for entity, street, detail in (
        ("store", "location", "state"),
        ("supplier", "address", "contact"),
    )
)
