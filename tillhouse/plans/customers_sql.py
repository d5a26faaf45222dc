"""Plain SQL equivalents of the customer analytics jobs."""

from tillhouse.plans.shared_sql import SALES, component_ctes, segment_ctes

_SEGMENT_COLUMNS = "customer_id, min_recency, frequency, monetary, r_score, f_score, m_score, customer_segment"

RFM_SEGMENT_SUMMARY = f"""
WITH {SALES}, {segment_ctes()},
totals AS (
    SELECT customer_segment, count(*) AS customers, avg(min_recency) AS mean_recency,
           avg(frequency) AS mean_frequency, coalesce(sum(monetary), 0) AS total_monetary
    FROM segments GROUP BY customer_segment
)
SELECT *,
       CASE WHEN sum(total_monetary) OVER () > 0
            THEN CAST(total_monetary AS DOUBLE) / sum(total_monetary) OVER () END AS monetary_share
FROM totals
"""

RFM_QUARTERLY_HISTORY = f"""
WITH {SALES},
seen AS (
    SELECT sales.*, CAST(refresh AS DATE) AS refresh_date
    FROM sales JOIN generate_series(DATE '2021-04-01', DATE '2025-01-01', INTERVAL 3 MONTH) AS r(refresh)
        ON order_date < refresh
),
{segment_ctes("seen", "refresh_date")}
SELECT grp AS refresh_date, {_SEGMENT_COLUMNS} FROM segments
"""

RFM_SEGMENT_MIGRATION = f"""
WITH {SALES},
seen AS (
    SELECT *, 'then' AS moment FROM sales WHERE order_date < '2024-10-01'
    UNION ALL
    SELECT *, 'now' FROM sales
),
{segment_ctes("seen", "moment")},
moves AS (
    SELECT coalesce(t.customer_segment, 'None') AS from_segment, n.customer_segment AS to_segment,
           count(*) AS customers
    FROM segments n LEFT JOIN (FROM segments WHERE grp = 'then') t USING (customer_id)
    WHERE n.grp = 'now'
    GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY from_segment) AS share FROM moves
"""

RFM_BY_STORE = f"""
WITH {SALES}, {segment_ctes(group="store_id")}
SELECT grp AS store_id, {_SEGMENT_COLUMNS} FROM segments
"""

WIN_BACK_LIST = f"""
WITH {SALES}, {segment_ctes()},
favorites AS (
    SELECT customer_id, category_name AS favorite_category
    FROM sales WHERE category_name IS NOT NULL GROUP BY customer_id, category_name
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(DISTINCT order_id) DESC, category_name) = 1
)
SELECT customer_id, customer_segment, monetary, last_order_date, favorite_category
FROM segments LEFT JOIN favorites USING (customer_id)
WHERE r_score <= 2 AND m_score = 4
"""

COHORT_RETENTION = f"""
WITH {SALES},
dated AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM sales),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL),
activity AS (
    SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since,
           count(DISTINCT customer_id) AS active_customers, sum(amount) AS revenue
    FROM dated GROUP BY ALL
)
SELECT cohort_month, months_since, active_customers, cohort_size, active_customers / cohort_size AS retention,
       revenue, sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_revenue
FROM activity JOIN cohorts USING (cohort_month)
"""

PURCHASE_GAPS = f"""
WITH {SALES},
gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM sales)
)
SELECT customer_id, count(*) AS purchase_days, CAST(median(gap) AS DOUBLE) AS median_gap,
       CAST(max(gap) AS INTEGER) AS longest_gap,
       CAST((SELECT max(order_date) FROM sales) - max(order_date) AS INTEGER) AS days_silent,
       (SELECT max(order_date) FROM sales) - max(order_date) > max(gap) AS overdue
FROM gaps GROUP BY customer_id HAVING count(*) >= 2
"""

CUSTOMER_REVENUE_CONCENTRATION = f"""
WITH {SALES},
buyers AS (SELECT customer_id, sum(amount) AS revenue FROM sales GROUP BY customer_id)
SELECT *, row_number() OVER best_first AS position, sum(revenue) OVER best_first AS cumulative_revenue,
       CASE WHEN sum(revenue) OVER () > 0
            THEN CAST(sum(revenue) OVER best_first AS DOUBLE) / sum(revenue) OVER () END AS cumulative_share
FROM buyers
WINDOW best_first AS (ORDER BY revenue DESC, customer_id)
"""

_SHARED_CONTACTS = "SELECT a.customer_id, b.customer_id FROM contacts a JOIN contacts b USING (kind, contact)"

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email' AS kind,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM sales_customers WHERE contains(email, '@')
    UNION
    SELECT customer_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM sales_customers WHERE length(digits) >= 7
),
{component_ctes("SELECT customer_id FROM sales_customers", _SHARED_CONTACTS)}
SELECT id AS customer_id, component AS group_id, count(*) OVER (PARTITION BY component) AS group_size
FROM components
"""

RFM_BY_PERSON = f"""
WITH accounts AS MATERIALIZED ({CUSTOMER_IDENTITY_GROUPS}),
sales_customers AS (SELECT customer_id, NULL AS state FROM accounts),
{SALES},
people AS (SELECT DISTINCT group_id AS customer_id, group_size FROM accounts),
pooled AS (SELECT group_id AS customer_id, order_date, sales_amount FROM sales JOIN accounts USING (customer_id)),
{segment_ctes("pooled", customers="people")}
SELECT customer_id AS group_id, group_size, min_recency, frequency, monetary, r_score, f_score, m_score,
       customer_segment
FROM segments JOIN people USING (customer_id)
"""

CATEGORY_PURCHASE_SEQUENCES = f"""
WITH RECURSIVE {SALES},
visits AS (SELECT DISTINCT customer_id, order_date, category_name FROM sales WHERE category_name IS NOT NULL),
followers AS (
    SELECT customer_id, [category_name] AS categories, min(order_date) AS done_by,
           (SELECT count(DISTINCT customer_id) FROM sales) AS everyone
    FROM visits GROUP BY customer_id, category_name
    UNION ALL
    SELECT f.customer_id, list_append(f.categories, v.category_name), min(v.order_date), f.everyone
    FROM followers f JOIN visits v ON v.customer_id = f.customer_id AND v.order_date > f.done_by
    WHERE len(f.categories) < 4
    GROUP BY f.customer_id, f.categories, v.category_name, f.everyone
    QUALIFY count(*) OVER (PARTITION BY f.categories, v.category_name) >= 0.2 * f.everyone
)
SELECT categories, count(*) AS customers, count(*) / everyone AS support
FROM followers WHERE len(categories) >= 2 GROUP BY categories, everyone
"""
