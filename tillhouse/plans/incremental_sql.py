"""Plain SQL equivalents of the incremental load jobs, each computed as a single full refresh."""

from tillhouse.plans.shared_sql import CONTACTS, FACT_COLUMNS, SALES

SALES_FACT_INCREMENTAL = f"""
WITH {SALES}
SELECT {FACT_COLUMNS},
       CASE WHEN arrived_at < '2024-10-01' THEN 1 WHEN arrived_at < '2025-01-01' THEN 2 ELSE 3 END AS load_no
FROM sales
"""

CUSTOMER_DAYS_UPSERT = f"""
WITH {SALES}
SELECT customer_id, order_date, sum(sales_amount) AS revenue_per_order,
       CASE WHEN min(arrived_at) >= '2024-10-01' THEN 'inserted'
            WHEN max(arrived_at) >= '2024-10-01' THEN 'updated'
            ELSE 'kept' END AS merge_result
FROM sales GROUP BY customer_id, order_date
"""

CUSTOMER_DIM_UPSERT = f"""
WITH deciding AS (
    SELECT * FROM sales_customer_edits
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT customer_id, {CONTACTS}, edit_id AS last_edit_id FROM deciding WHERE edit_kind <> 'delete'
UNION ALL
SELECT customer_id, {CONTACTS}, NULL FROM sales_customers ANTI JOIN deciding USING (customer_id)
"""

CUSTOMER_DIM_HISTORY = f"""
WITH counting AS (
    SELECT * FROM sales_customer_edits
    QUALIFY row_number() OVER (PARTITION BY customer_id, edited_at ORDER BY edit_id DESC) = 1
),
versions AS (
    SELECT customer_id, {CONTACTS}, edited_at AS valid_from,
           lead(edited_at) OVER (PARTITION BY customer_id ORDER BY edited_at) AS valid_to
    FROM counting QUALIFY edit_kind <> 'delete'
    UNION ALL
    SELECT DISTINCT customer_id, {CONTACTS}, NULL,
           (SELECT min(edited_at) FROM counting e WHERE e.customer_id = c.customer_id)
    FROM sales_customers c
)
SELECT *, valid_to IS NULL AS is_current FROM versions
"""

SALES_BY_STATE_AT_ORDER_TIME = f"""
WITH {SALES},
moves AS (
    SELECT * FROM sales_customer_edits WHERE edit_kind <> 'delete'
    QUALIFY row_number() OVER (PARTITION BY customer_id, edited_at ORDER BY edit_id DESC) = 1
),
placed AS (
    SELECT year, amount, customer_state, if(m.edit_id IS NULL, customer_state, m.state) AS state
    FROM sales s
    ASOF LEFT JOIN moves m ON m.customer_id = s.customer_id AND CAST(s.order_date AS TIMESTAMP) > m.edited_at
)
SELECT year, state, count(*) AS sale_rows, sum(amount) AS revenue,
       count(*) FILTER (state IS DISTINCT FROM customer_state) AS moved_rows
FROM placed GROUP BY year, state
"""
