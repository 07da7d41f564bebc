"""DuckDB reference queries for tests. Each computes a stream's expected final output from its full input."""

from tillstar.plans.sql import date_sql
from tillstar.sources.sql import EXPORTS_CTE

LOADED_FILES = f"""
WITH {EXPORTS_CTE}
SELECT file_name, files.file_id, arrived_at, count(fields) AS record_count,
       min({date_sql("fields[20]")}) AS first_sale_date, max({date_sql("fields[20]")}) AS last_sale_date
FROM files LEFT JOIN arriving USING (file_name) WHERE status = 'ok' GROUP BY ALL"""

STORE_WEEKLY_REVENUE = """
SELECT store_id, date_trunc('week', sale_date)::DATE AS week_start, name AS store_name, country,
       sum(total_price)::DOUBLE AS revenue, sum(quantity)::BIGINT AS total_sold, count(*) AS order_count
FROM fact_sales JOIN dim_store USING (store_id) WHERE sale_date IS NOT NULL GROUP BY ALL"""
