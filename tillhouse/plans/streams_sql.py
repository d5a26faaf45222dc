"""SQL equivalents of the streaming jobs, giving their results once all input is processed."""

from tillhouse.plans.shared_sql import AMOUNT, SALES, pair_ctes, segment_ctes
from tillhouse.plans.warehouse_sql import SALES_FACT

STREAM_STAGE_ORDERS = """
SELECT DISTINCT *, CAST(CAST(recorded_at AS DATE) - order_date AS INTEGER) AS days_late,
       date_trunc('quarter', recorded_at) > date_trunc('quarter', order_date) AS missed_refresh
FROM sales_orders
"""

STREAM_ORDER_LINE_MATCH = """
SELECT i.order_id, line_no, product_id, i.recorded_at AS line_recorded_at, o.order_id IS NOT NULL AS matched,
       o.recorded_at AS header_recorded_at, customer_id, store_id, order_date
FROM sales_order_items i
LEFT JOIN sales_orders o ON o.order_id = i.order_id
    AND o.recorded_at BETWEEN i.recorded_at - INTERVAL 24 HOUR AND i.recorded_at + INTERVAL 24 HOUR
"""

STREAM_CATEGORY_SALES_WINDOWS = f"""
SELECT CAST(recorded_at AS DATE) - days_back AS window_start, category_name, count(*) AS line_rows,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, coalesce(sum({AMOUNT}), 0) AS revenue
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_back FROM sales_order_items) i
JOIN production_products USING (product_id) JOIN production_categories USING (category_id)
GROUP BY window_start, category_name
"""

STREAM_SALES_FACT = SALES_FACT

STREAM_RFM_MEASURES = f"""
WITH {SALES}, {segment_ctes()}
SELECT customer_id, last_order_date, min_recency, frequency, monetary FROM measures
"""

STREAM_CATEGORY_PAIRS = f"""
WITH {SALES}, {pair_ctes("sales", "category_name")}
SELECT antecedent, consequent, freq, support, confidence, lift FROM pairs
"""
