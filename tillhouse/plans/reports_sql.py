"""Plain SQL equivalents of the sales reporting jobs."""

from tillhouse.plans.shared_sql import SALES

SALES_CUBE = f"""
WITH {SALES}
SELECT CAST(grouping(year, store_id, category_name) AS INTEGER) AS rolled_up, year, store_id, category_name,
       sum(amount) AS revenue, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM sales GROUP BY CUBE (year, store_id, category_name) HAVING count(*) > 0
"""

MONTHLY_SALES_KPIS = f"""
WITH {SALES}
SELECT month, sum(amount) AS revenue, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers,
       CAST(sum(amount) AS DOUBLE) / count(DISTINCT order_id) AS average_order_value,
       count(DISTINCT customer_id) FILTER (is_new) AS new_customers,
       sum(if(is_new, amount, 0)) AS new_customer_revenue
FROM (SELECT *, month = min(month) OVER (PARTITION BY customer_id) AS is_new FROM sales)
GROUP BY month
"""

STORE_SALES_GROWTH = f"""
WITH {SALES},
quarters AS (SELECT store_id, quarter_start, sum(amount) AS revenue FROM sales GROUP BY ALL)
SELECT q.store_id, q.quarter_start, q.revenue, p.revenue AS previous_revenue, y.revenue AS year_ago_revenue,
       CASE WHEN y.revenue > 0 THEN CAST(q.revenue - y.revenue AS DOUBLE) / y.revenue END AS yearly_growth,
       CAST(rank() OVER (PARTITION BY q.quarter_start ORDER BY q.revenue DESC) AS INTEGER) AS store_rank
FROM quarters q
LEFT JOIN quarters p ON p.store_id = q.store_id AND p.quarter_start = q.quarter_start - INTERVAL 3 MONTH
LEFT JOIN quarters y ON y.store_id = q.store_id AND y.quarter_start = q.quarter_start - INTERVAL 1 YEAR
"""

STORE_ROLLING_REVENUE = f"""
WITH {SALES},
days AS (SELECT store_id, order_date, sum(amount) AS revenue FROM sales GROUP BY ALL)
SELECT *,
       sum(revenue) OVER (PARTITION BY store_id ORDER BY order_date RANGE INTERVAL 27 DAY PRECEDING)
           AS revenue_28_days,
       sum(revenue) OVER (PARTITION BY store_id, year(order_date) ORDER BY order_date) AS revenue_year_to_date
FROM days
"""

TOP_PRODUCTS_BY_CATEGORY = f"""
WITH {SALES}
SELECT year, category_name,
       CAST(row_number() OVER (PARTITION BY year, category_name ORDER BY sum(amount) DESC, product_id) AS INTEGER)
           AS position,
       product_id, sum(amount) AS revenue, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       count(DISTINCT order_id) AS orders
FROM sales GROUP BY year, category_name, product_id QUALIFY position <= 10
"""

BRAND_SHARE_BY_CATEGORY = f"""
WITH {SALES},
brands AS (
    SELECT year, category_name, brand_name, sum(amount) AS revenue,
           sum(sum(amount)) OVER (PARTITION BY year, category_name) AS total
    FROM sales GROUP BY year, category_name, brand_name
),
shares AS (
    SELECT * EXCLUDE (total), CASE WHEN total > 0 THEN CAST(revenue AS DOUBLE) / total END AS share FROM brands
)
SELECT s.*, p.share AS previous_share
FROM shares s
LEFT JOIN shares p ON p.year = s.year - 1 AND p.category_name IS NOT DISTINCT FROM s.category_name
    AND p.brand_name IS NOT DISTINCT FROM s.brand_name
"""

PRICE_REALIZATION = f"""
WITH {SALES},
parts AS (
    SELECT category_name, quarter_start, count(*) FILTER (NOT priced) AS unpriced_rows,
           sum(CAST(if(priced, units * catalog_price, 0) AS DECIMAL(38, 6))) AS catalog_value,
           sum(CAST(if(priced, units * (catalog_price - list_price), 0) AS DECIMAL(38, 6))) AS markdown,
           sum(CAST(if(priced, units * list_price * discount * 0.01, 0) AS DECIMAL(38, 6))) AS discount_given
    FROM (
        SELECT *, CAST(quantity AS DECIMAL(19, 0)) AS units,
               quantity + list_price + discount + catalog_price IS NOT NULL AS priced
        FROM sales
    )
    GROUP BY category_name, quarter_start
)
SELECT *, catalog_value - markdown - discount_given AS revenue,
       CASE WHEN catalog_value > 0 THEN CAST(revenue AS DOUBLE) / catalog_value END AS realization
FROM parts
"""

UNSOLD_PRODUCTS = f"""
WITH {SALES},
listed AS (
    SELECT DISTINCT product_id
    FROM production_products JOIN production_brands USING (brand_id) JOIN production_categories USING (category_id)
),
selling AS (SELECT product_id FROM sales WHERE quarter_start = (SELECT max(quarter_start) FROM sales))
SELECT product_id, max(order_date) AS last_sold, count(DISTINCT order_id) AS past_orders
FROM listed ANTI JOIN selling USING (product_id) LEFT JOIN sales USING (product_id)
GROUP BY product_id
"""

REVENUE_BRIDGE = f"""
WITH {SALES},
years AS (
    SELECT year, category_name FROM sales INTERSECT SELECT year + 1, category_name FROM sales
),
products AS (
    SELECT y.year, y.category_name,
           sum(if(s.year = y.year, amount, 0)) AS r1, sum(if(s.year = y.year, coalesce(quantity, 0), 0)) AS u1,
           sum(if(s.year < y.year, amount, 0)) AS r0, sum(if(s.year < y.year, coalesce(quantity, 0), 0)) AS u0,
           r1 > 0 AND u1 > 0 AND r0 > 0 AND u0 > 0 AS continues
    FROM years y JOIN sales s ON s.category_name IS NOT DISTINCT FROM y.category_name AND y.year - s.year IN (0, 1)
    GROUP BY y.year, y.category_name, product_id
)
SELECT year, category_name, sum(r0) AS previous_revenue, sum(r1) AS revenue,
       sum(if(continues, 0, r0)) AS leaving_revenue, sum(if(continues, 0, r1)) AS entering_revenue,
       sum(u1) FILTER (continues) / sum(u0) FILTER (continues) AS volume_index,
       sum(r0 / u0 * u1) FILTER (continues) / sum(r0) FILTER (continues) / volume_index AS mix_index,
       sum(r1) FILTER (continues) / sum(r0 / u0 * u1) FILTER (continues) AS price_index
FROM products GROUP BY year, category_name
"""
