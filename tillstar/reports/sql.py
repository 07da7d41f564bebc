"""DuckDB reference queries that the tests compare the reports against. They join before aggregating."""

from tillstar.plans.sql import MARTS_CTE, mean_sql

TOP_PRODUCTS = f"""
WITH {MARTS_CTE}
SELECT row_number() OVER (
           ORDER BY total_sold DESC NULLS LAST, category NULLS LAST, product_name NULLS LAST, avg_rating NULLS LAST,
                    total_reviews NULLS LAST)::INTEGER AS rank,
       product_name, category, avg_rating, total_reviews, total_sold, revenue
FROM report_products QUALIFY rank <= 10"""

REVENUE_BY_CATEGORY = """
SELECT category, sum(total_price)::DOUBLE AS revenue, sum(s.quantity)::BIGINT AS total_sold, count(*) AS order_count
FROM fact_sales s JOIN dim_product USING (product_id) GROUP BY category"""

PRODUCT_RATINGS = f"""
SELECT name AS product_name, category, count(*) AS product_count, {mean_sql("rating")} AS avg_rating,
       sum(reviews)::BIGINT AS total_reviews
FROM dim_product WHERE product_id IN (SELECT product_id FROM fact_sales) GROUP BY name, category"""

TOP_PRODUCTS_BY_COUNTRY = """
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY sum(s.quantity) DESC NULLS LAST, product_id)::INTEGER AS rank,
       product_id, p.name AS product_name, sum(s.quantity)::BIGINT AS total_sold, sum(total_price)::DOUBLE AS revenue
FROM fact_sales s JOIN dim_product p USING (product_id) JOIN dim_store USING (store_id)
GROUP BY country, product_id, p.name QUALIFY rank <= 10"""

PRODUCT_ABC_CLASSES = """
WITH earners AS (
    SELECT product_id, sum(total_price) AS earned FROM fact_sales JOIN dim_product USING (product_id)
    GROUP BY product_id HAVING earned > 0
),
ranked AS (
    SELECT *, row_number() OVER best AS rank, sum(earned) OVER best AS so_far, sum(earned) OVER () AS total
    FROM earners WINDOW best AS (ORDER BY earned DESC, product_id)
)
SELECT product_id, earned::DOUBLE AS revenue, rank, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - earned) * 100 < total * 80 THEN 'A'
            WHEN (so_far - earned) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH items AS (
    SELECT DISTINCT (customer_id, store_id, sale_date) AS basket, product_id FROM fact_sales
    WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND sale_date IS NOT NULL AND product_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT basket) FROM items) / (a.baskets::DOUBLE * b.baskets) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 2"""

TOP_CUSTOMERS = f"""
WITH {MARTS_CTE}
SELECT row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id)::INTEGER AS rank, * EXCLUDE (avg_check)
FROM report_customers QUALIFY rank <= 10"""

CUSTOMER_AVERAGE_ORDER_VALUES = f"""
WITH {MARTS_CTE} SELECT customer_id, full_name, avg_check, order_count FROM report_customers"""

CUSTOMERS_BY_COUNTRY = """
SELECT country, count(*) AS customer_count, count(*) / (SELECT count(*) FROM dim_customer) AS share
FROM dim_customer GROUP BY country"""

CUSTOMER_RFM_SCORES = """
WITH buyers AS (
    SELECT customer_id, (max(max(sale_date)) OVER () - max(sale_date))::INTEGER AS recency_days,
           count(*) AS order_count, coalesce(sum(total_price), 0) AS spent, count(*) OVER () AS customers
    FROM fact_sales JOIN dim_customer USING (customer_id) WHERE sale_date IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, recency_days, order_count, spent::DOUBLE AS total_spent,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // customers)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // customers)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // customers)::INTEGER AS spend_score
FROM buyers"""

CUSTOMER_COHORTS = """
WITH sales AS (
    SELECT customer_id, sale_date, total_price,
           date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM fact_sales JOIN dim_customer USING (customer_id) WHERE sale_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
       sum(total_price)::DOUBLE AS revenue
FROM sales JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size"""

SALES_TREND = """
SELECT CASE grouping(year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'total' END AS level, year, month,
       sum(total_price)::DOUBLE AS revenue, sum(quantity)::BIGINT AS total_sold, count(*) AS order_count
FROM (SELECT *, year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month FROM fact_sales)
GROUP BY ROLLUP (year, month) HAVING count(*) > 0"""

REVENUE_PERIOD_COMPARISON = """
WITH months AS (
    SELECT date_trunc('month', sale_date) AS start, sum(total_price) AS paid
    FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY start
)
SELECT year(now.start)::INTEGER AS year, month(now.start)::INTEGER AS month, now.paid::DOUBLE AS revenue,
       m.paid::DOUBLE AS prev_month_revenue, (now.paid - m.paid)::DOUBLE AS month_change,
       (100 * (now.paid - m.paid))::DOUBLE / nullif(abs(m.paid), 0)::DOUBLE AS month_change_pct,
       y.paid::DOUBLE AS prev_year_revenue, (now.paid - y.paid)::DOUBLE AS year_change,
       (100 * (now.paid - y.paid))::DOUBLE / nullif(abs(y.paid), 0)::DOUBLE AS year_change_pct
FROM months now
LEFT JOIN months m ON m.start = now.start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.start = now.start - INTERVAL 1 YEAR"""

ORDER_SIZE_BY_MONTH = f"""
SELECT year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month, count(*) AS order_count,
       {mean_sql("quantity")} AS avg_units, {mean_sql("total_price")} AS avg_order
FROM fact_sales GROUP BY ALL"""

CATEGORY_SEASONALITY = """
WITH sales AS (
    SELECT category, date_trunc('month', sale_date) AS period, total_price
    FROM fact_sales JOIN dim_product USING (product_id) WHERE sale_date IS NOT NULL
),
grid AS (
    SELECT c.category, p.period, coalesce(sum(total_price), 0) AS paid
    FROM (SELECT DISTINCT category FROM sales) c CROSS JOIN (SELECT DISTINCT period FROM sales) p
    LEFT JOIN sales s ON s.category IS NOT DISTINCT FROM c.category AND s.period = p.period
    GROUP BY ALL
),
months AS (
    SELECT category, month(period)::INTEGER AS month, count(*) AS periods, sum(paid) AS paid FROM grid GROUP BY ALL
)
SELECT category, month, periods AS period_count, paid::DOUBLE / periods AS avg_revenue,
       avg_revenue / nullif((sum(paid) OVER same)::DOUBLE / sum(periods) OVER same, 0) AS seasonal_index
FROM months WINDOW same AS (PARTITION BY category)"""

TOP_STORES = f"""
WITH {MARTS_CTE}
SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, store_id)::INTEGER AS rank, * EXCLUDE (avg_check)
FROM report_stores QUALIFY rank <= 5"""

STORE_AVERAGE_ORDER_VALUES = f"WITH {MARTS_CTE} SELECT store_id, store_name, avg_check, order_count FROM report_stores"

SALES_BY_CITY_AND_COUNTRY = """
WITH sales AS (SELECT * FROM fact_sales JOIN dim_store USING (store_id))
SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END AS level, country, city,
       sum(total_price)::DOUBLE AS revenue, count(*) AS order_count,
       sum(total_price)::DOUBLE / (SELECT nullif(sum(total_price), 0)::DOUBLE FROM sales) AS share
FROM sales GROUP BY ROLLUP (country, city) HAVING count(*) > 0"""

STORE_ROLLING_REVENUE = """
WITH days AS (
    SELECT store_id, sale_date, count(*) AS order_count, sum(total_price) AS paid
    FROM fact_sales JOIN dim_store USING (store_id) WHERE sale_date IS NOT NULL GROUP BY ALL
)
SELECT d.store_id, d.sale_date, d.order_count, d.paid::DOUBLE AS revenue,
       (sum(e.paid) FILTER (e.sale_date >= d.sale_date - 27))::DOUBLE AS revenue_28d,
       (sum(e.paid) FILTER (year(e.sale_date) = year(d.sale_date)))::DOUBLE AS revenue_ytd
FROM days d JOIN days e ON e.store_id = d.store_id AND e.sale_date <= d.sale_date GROUP BY ALL"""

SELLER_PERFORMANCE = f"""
SELECT seller_id, concat_ws(' ', first_name, last_name) AS full_name, country, sum(total_price)::DOUBLE AS revenue,
       {mean_sql("total_price")} AS avg_check, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM fact_sales JOIN dim_seller USING (seller_id) GROUP BY ALL"""

SALES_CUBE = """
SELECT grouping(year) = 0 AS by_year, grouping(category) = 0 AS by_category, grouping(country) = 0 AS by_country,
       year, category, country, sum(total_price)::DOUBLE AS revenue, count(*) AS order_count,
       count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, year(sale_date)::INTEGER AS year FROM fact_sales)
JOIN dim_product USING (product_id) JOIN dim_store USING (store_id)
GROUP BY CUBE (year, category, country) HAVING count(*) > 0"""

TOP_SUPPLIERS = f"""
WITH {MARTS_CTE}
SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, supplier_id)::INTEGER AS rank,
       * EXCLUDE (avg_product_price)
FROM report_suppliers QUALIFY rank <= 5"""

SUPPLIER_AVERAGE_PRICES = f"""
SELECT supplier_id, firm.name AS supplier_name, count(*) AS product_count, {mean_sql("price")} AS avg_price
FROM (SELECT DISTINCT supplier_id, product_id FROM fact_sales)
JOIN dim_supplier firm USING (supplier_id) JOIN dim_product USING (product_id) GROUP BY ALL"""

SALES_BY_SUPPLIER_COUNTRY = """
SELECT country, count(DISTINCT supplier_id) AS supplier_count, count(*) AS order_count,
       sum(total_price)::DOUBLE AS revenue,
       sum(total_price)::DOUBLE / nullif(sum(sum(total_price)) OVER (), 0)::DOUBLE AS share
FROM fact_sales JOIN dim_supplier USING (supplier_id) GROUP BY country"""

RATING_EXTREMES = f"""
WITH {MARTS_CTE}
SELECT side, row_number() OVER (PARTITION BY side ORDER BY rating * direction, product_id)::INTEGER AS rank,
       product_id, product_name, category, rating, total_sold
FROM report_quality, (VALUES ('highest', -1), ('lowest', 1)) sides (side, direction)
WHERE rating IS NOT NULL QUALIFY rank <= 10"""

MOST_REVIEWED_PRODUCTS = f"""
WITH {MARTS_CTE}
SELECT row_number() OVER (ORDER BY total_reviews DESC, product_id)::INTEGER AS rank, * EXCLUDE (total_sold)
FROM report_quality WHERE total_reviews IS NOT NULL QUALIFY rank <= 10"""

RATING_SALES_CORRELATION = f"""
WITH {MARTS_CTE}
SELECT CASE grouping(category) WHEN 0 THEN 'category' ELSE 'total' END AS level, category, count(*) AS product_count,
       CASE WHEN count(DISTINCT rating) > 1 AND count(DISTINCT total_sold) > 1 THEN corr(rating, total_sold) END
           AS correlation
FROM report_quality WHERE rating IS NOT NULL AND total_sold IS NOT NULL GROUP BY ROLLUP (category)"""

CUSTOM_PERIODS_COMPARISON = """
WITH chosen AS (
    SELECT *, sale_date BETWEEN '2021-11-15' AND '2022-02-14' AS in_base,
           sale_date BETWEEN '2022-11-15' AND '2023-02-14' AS in_current
    FROM fact_sales WHERE in_base OR in_current
),
levels (level, entity_id, label, in_base, in_current, amount) AS (
    SELECT 'total', NULL::BIGINT, NULL::VARCHAR, false, false, NULL
    UNION ALL SELECT 'total', NULL, NULL, in_base, in_current, total_price FROM chosen
    UNION ALL SELECT 'category', NULL, category, in_base, in_current, total_price
              FROM chosen JOIN dim_product USING (product_id)
    UNION ALL SELECT 'store', store_id, name, in_base, in_current, total_price
              FROM chosen JOIN dim_store USING (store_id)
    UNION ALL SELECT 'supplier', supplier_id, name, in_base, in_current, total_price
              FROM chosen JOIN dim_supplier USING (supplier_id)
),
totals AS (
    SELECT level, entity_id, label, count(*) FILTER (in_base) AS base_orders,
           count(*) FILTER (in_current) AS current_orders,
           coalesce(sum(amount) FILTER (in_base), 0) AS earlier, coalesce(sum(amount) FILTER (in_current), 0) AS later
    FROM levels GROUP BY ALL
)
SELECT * EXCLUDE (earlier, later), earlier::DOUBLE AS base_revenue, later::DOUBLE AS current_revenue,
       (later - earlier)::DOUBLE AS revenue_change,
       (100 * (later - earlier))::DOUBLE / nullif(abs(earlier), 0)::DOUBLE AS change_pct
FROM totals"""
