"""Reference SQL queries for the audit jobs."""

from tillhouse.plans.shared_sql import AMOUNT, FACT_COLUMNS, SALES, union_all
from tillhouse.warehouse.audits import JOINED_TABLES

SALES_FACT_REJECTS = f"""
WITH dated AS (SELECT * FROM sales_orders WHERE order_date IS NOT NULL),
with_customer AS (SELECT * FROM dated SEMI JOIN sales_customers USING (customer_id)),
with_store AS (SELECT * FROM with_customer SEMI JOIN sales_stores USING (store_id)),
with_brand AS (SELECT * FROM production_products SEMI JOIN production_brands USING (brand_id)),
with_category AS (SELECT * FROM with_brand SEMI JOIN production_categories USING (category_id)),
judged AS (
    SELECT order_id, line_no, product_id,
           CASE WHEN NOT EXISTS (FROM sales_orders x WHERE x.order_id = i.order_id) THEN 'no_order'
                WHEN NOT EXISTS (FROM dated x WHERE x.order_id = i.order_id) THEN 'no_date'
                WHEN NOT EXISTS (FROM with_customer x WHERE x.order_id = i.order_id) THEN 'no_customer'
                WHEN NOT EXISTS (FROM with_store x WHERE x.order_id = i.order_id) THEN 'no_store'
                WHEN NOT EXISTS (FROM production_products x WHERE x.product_id = i.product_id) THEN 'no_product'
                WHEN NOT EXISTS (FROM with_brand x WHERE x.product_id = i.product_id) THEN 'no_brand'
                WHEN NOT EXISTS (FROM with_category x WHERE x.product_id = i.product_id) THEN 'no_category'
           END AS reason,
           {AMOUNT} AS lost_amount
    FROM sales_order_items i
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""

_DUPLICATE_KEYS = union_all(
    lambda name, key: f"""
    SELECT '{name}' AS table_name, {key} AS id, count(*) AS copies, count(DISTINCT t) AS variants,
           (SELECT count(*) FROM sales WHERE sales.{key} = t.{key}) AS sale_rows
    FROM {name} t GROUP BY {key} HAVING count(*) > 1""",
    JOINED_TABLES.items(),
)

REPEATED_KEY_AUDIT = f"WITH {SALES} {_DUPLICATE_KEYS}"

REVENUE_RECONCILIATION = f"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS line, order_id, product_id, coalesce({AMOUNT}, 0) AS amount,
           CAST(date_trunc('month', recorded_at) AS DATE) AS month
    FROM sales_order_items i
),
yields AS (
    SELECT line, count(*) AS sales
    FROM numbered
    JOIN sales_orders USING (order_id) JOIN sales_customers USING (customer_id) JOIN sales_stores USING (store_id)
    JOIN production_products USING (product_id) JOIN production_brands USING (brand_id)
    JOIN production_categories USING (category_id)
    WHERE order_date IS NOT NULL
    GROUP BY line
)
SELECT month, count(*) AS source_lines, sum(amount) AS source_amount,
       sum(if(k = 0, amount, 0)) AS dropped_amount, sum(if(k > 1, (k - 1) * amount, 0)) AS repeated_amount,
       CAST(sum(k) AS BIGINT) AS fact_rows, sum(k * amount) AS fact_amount
FROM (SELECT *, coalesce(sales, 0) AS k FROM numbered LEFT JOIN yields USING (line))
GROUP BY month
"""

DISCOUNT_UNIT_AUDIT = f"""
WITH {SALES}
SELECT store_id, count(*) AS sale_rows,
       count(*) FILTER (discount > 0 AND discount < 1) AS fraction_rows,
       count(*) FILTER (discount BETWEEN 1 AND 100) AS percent_rows,
       count(*) FILTER (discount IS NULL OR discount < 0 OR discount > 100) AS invalid_rows,
       sum(amount) AS revenue_as_percent,
       CAST(coalesce(sum(CAST(quantity AS DECIMAL(19, 0)) * list_price * (1 - discount)), 0) AS DECIMAL(38, 6))
           AS revenue_as_fraction
FROM sales GROUP BY store_id
"""

QUARTER_RESTATEMENT = f"""
WITH {SALES}
SELECT store_id, quarter_start, sum(if(late, 0, amount)) AS reported_revenue,
       sum(if(late, amount, 0)) AS late_revenue, sum(amount) AS final_revenue,
       count(DISTINCT order_id) FILTER (late) AS late_orders
FROM (SELECT *, arrived_at >= quarter_start + INTERVAL 3 MONTH AS late FROM sales)
GROUP BY store_id, quarter_start
"""

_VALID_SALE_FILTERS = {
    "sales_orders": """order_date IS NOT NULL AND store_id IN (SELECT store_id FROM main.sales_stores)
        AND customer_id IN (SELECT customer_id FROM main.sales_customers)""",
    "production_products": """brand_id IN (SELECT brand_id FROM main.production_brands)
        AND category_id IN (SELECT category_id FROM main.production_categories)""",
}

# These CTEs shadow the source tables of the same name, so the sales CTE that follows reads deduplicated rows.
_DEDUPLICATED_CTES = ",".join(f"""
{name} AS (
    SELECT * FROM main.{name} t WHERE {_VALID_SALE_FILTERS.get(name, "true")}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {"recorded_at DESC," if key == "order_id" else ""} t) = 1
)""" for name, key in JOINED_TABLES.items())

DEDUPLICATED_SALES_FACT = f"""
WITH sales_order_items AS (SELECT DISTINCT * FROM main.sales_order_items), {_DEDUPLICATED_CTES}, {SALES}
SELECT {FACT_COLUMNS} FROM sales
"""
