"""SQL equivalents of the intermediate steps."""

from tillhouse.plans.baskets_sql import BASKETS
from tillhouse.plans.shared_sql import AMOUNT, SALES, mining_ctes
from tillhouse.plans.streams_sql import STREAM_RFM_MEASURES
from tillhouse.plans.warehouse_sql import CUSTOMER_DAYS, RFM_FACT, SALES_FACT, TIME_DIM

_ORDER_DATES = f"sales_orders o JOIN ({TIME_DIM}) t ON t.order_date IS NOT DISTINCT FROM o.order_date"

ORDER_DATE_PARTS = f"SELECT order_id, t.* EXCLUDE (date_key) FROM {_ORDER_DATES}"

ORDER_DATE_KEYS = f"SELECT order_id, t.order_date, date_key FROM {_ORDER_DATES}"

LINE_AMOUNTS = f"""
SELECT order_id, line_no, quantity, list_price, discount, {AMOUNT} AS sales_amount FROM sales_order_items i
"""

ORDER_LINES = """
SELECT order_id, line_no, product_id, quantity, list_price, discount, i.recorded_at AS line_recorded_at,
       customer_id, order_date, store_id, o.recorded_at AS order_recorded_at
FROM sales_order_items i JOIN sales_orders o USING (order_id)
"""

SALES_PREVIEW = f"{SALES_FACT} ORDER BY ALL NULLS FIRST LIMIT 5"

SALE_DATE_ANCHORS = f"WITH {SALES} SELECT DISTINCT order_date, max(order_date) OVER () AS anchor_date FROM sales"

SALE_DATE_RECENCY = f"""
SELECT *, CAST(date_diff('month', order_date, anchor_date) AS INTEGER) AS recency FROM ({SALE_DATE_ANCHORS})
"""

KNOWN_CUSTOMER_DAYS = (
    f"SELECT d.* FROM ({CUSTOMER_DAYS}) d JOIN sales_customers USING (customer_id)"
)

RFM_MEASURES = STREAM_RFM_MEASURES

RFM_SCORES = f"SELECT customer_id, r_score, f_score, m_score FROM ({RFM_FACT})"

RFM_CODES = f"SELECT customer_id, rfm_score FROM ({RFM_FACT})"

RFM_SEGMENT_GRID = f"""
SELECT r_score, f_score, m_score, customer_segment, count(*) AS customers FROM ({RFM_FACT}) GROUP BY ALL
"""

BASKET_LINES = f"WITH {SALES} SELECT order_id, category_name FROM sales"

BASKET_LABELS = f"SELECT order_id, coalesce(array_to_string(items, ', '), '') AS label FROM ({BASKETS})"

CANDIDATE_RULES = f"""
WITH RECURSIVE {SALES}, {mining_ctes(min_support="0.1", min_confidence="0.1")}
SELECT antecedents, consequents, support, confidence, lift FROM rules
"""
