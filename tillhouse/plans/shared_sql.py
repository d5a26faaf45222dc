"""Common table expressions (CTEs) shared by the plain SQL queries."""

from collections.abc import Callable, Iterable

AMOUNT = "CAST(CAST(i.quantity AS DECIMAL(19, 0)) * i.list_price * (1 - i.discount * 0.01) AS DECIMAL(33, 6))"

FACT_COLUMNS = (
    "order_id, order_date, customer_id, product_id, store_id, category_name, quantity, list_price, discount, "
    "sales_amount"
)
CONTACTS = "first_name, last_name, phone, email, city, state"

# The `sales` CTE has one row per sale. `amount` is `sales_amount` with nulls coalesced to 0.
SALES = f"""
sales AS (
    SELECT i.order_id, o.order_date, o.customer_id, i.product_id, o.store_id, k.category_name,
           i.quantity, i.list_price, i.discount, {AMOUNT} AS sales_amount, coalesce({AMOUNT}, 0) AS amount,
           p.brand_id, b.brand_name, p.category_id, p.list_price AS catalog_price, c.state AS customer_state,
           greatest(i.recorded_at, o.recorded_at) AS arrived_at,
           CAST(year(o.order_date) AS INTEGER) AS year,
           CAST(date_trunc('quarter', o.order_date) AS DATE) AS quarter_start,
           CAST(date_trunc('month', o.order_date) AS DATE) AS month
    FROM sales_order_items i
    JOIN sales_orders o ON o.order_id = i.order_id AND o.order_date IS NOT NULL
    JOIN sales_customers c ON c.customer_id = o.customer_id
    JOIN sales_stores s ON s.store_id = o.store_id
    JOIN production_products p ON p.product_id = i.product_id
    JOIN production_brands b ON b.brand_id = p.brand_id
    JOIN production_categories k ON k.category_id = p.category_id
)"""


def union_all(build_query: Callable[..., str], arg_tuples: Iterable[tuple]) -> str:
    return "\nUNION ALL\n".join(build_query(*args) for args in arg_tuples)


def segment_ctes(
    source: str = "sales", group: str = "0", customers: str = "sales_customers"
) -> str:
    """Build the ``segments`` CTE: RFM measures, scores and segment per ``grp`` and customer in ``source``."""
    return f"""
buyers AS (
    SELECT grp, customer_id, max(order_date) AS last_order_date, count(DISTINCT order_date) AS days,
           sum(sales_amount) AS revenue
    FROM (SELECT {group} AS grp, * FROM {source})
    GROUP BY grp, customer_id
),
measures AS (
    SELECT grp, customer_id, last_order_date,
           CAST(date_diff('month', last_order_date, max(last_order_date) OVER (PARTITION BY grp)) AS INTEGER)
               AS min_recency,
           days * listings AS frequency, CAST(revenue * listings AS DECIMAL(38, 6)) AS monetary
    FROM buyers
    JOIN (SELECT customer_id, count(*) AS listings FROM {customers} GROUP BY ALL) USING (customer_id)
),
scores AS (
    SELECT *,
           CAST(ntile(4) OVER (PARTITION BY grp ORDER BY min_recency DESC, customer_id) AS INTEGER) AS r_score,
           CAST(ntile(4) OVER (PARTITION BY grp ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
           CAST(ntile(4) OVER (PARTITION BY grp ORDER BY monetary NULLS FIRST, customer_id) AS INTEGER)
               AS m_score
    FROM measures
),
segments AS (
    SELECT *, concat_ws('-', r_score, f_score, m_score) AS rfm_score,
           CASE WHEN r_score = 1 THEN 'Lost'
                WHEN r_score = 2 THEN 'Could be lost'
                WHEN f_score = 1 THEN 'New Customer'
                WHEN f_score = 2 THEN 'Normal'
                WHEN m_score >= 3 THEN 'Special Customer'
                ELSE 'Loyal Customer' END AS customer_segment
    FROM scores
)"""


def mining_ctes(
    source: str = "sales",
    item: str = "category_name",
    group: str = "0",
    min_support: str = "0.2",
    min_confidence: str = "0.2",
    min_count: int = 1,
) -> str:
    """``itemsets``, their ``holders`` and the ``rules`` of each ``grp``. Needs ``WITH RECURSIVE``."""
    return f"""
members AS (SELECT DISTINCT {group} AS grp, order_id, {item} AS item FROM {source}),
sizes AS (SELECT grp, count(DISTINCT order_id) AS baskets FROM members GROUP BY grp),
holders AS (
    SELECT grp, baskets, order_id, [item] AS items
    FROM members JOIN sizes USING (grp)
    WHERE item IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY grp, item) >= greatest({min_support} * baskets, {min_count})
    UNION ALL
    SELECT h.grp, h.baskets, h.order_id, list_append(h.items, m.item)
    FROM holders h JOIN members m ON m.grp = h.grp AND m.order_id = h.order_id AND m.item > h.items[-1]
    QUALIFY count(*) OVER (PARTITION BY h.grp, h.items, m.item)
        >= greatest({min_support} * h.baskets, {min_count})
),
itemsets AS (
    SELECT grp, baskets, items, count(*) AS freq, count(*) / baskets AS support
    FROM holders GROUP BY grp, baskets, items
),
splits AS (
    SELECT *, list_filter(items, lambda x, n: mask >> (n - 1) & 1 = 1) AS antecedents,
           list_filter(items, lambda x, n: mask >> (n - 1) & 1 = 0) AS consequents
    FROM (SELECT *, unnest(range(1, (1 << len(items)) - 1)) AS mask FROM itemsets)
),
rules AS (
    SELECT u.grp, u.baskets, a.items AS antecedents, c.items AS consequents,
           u.freq, a.freq AS antecedent_freq, c.freq AS consequent_freq, u.support,
           u.freq / a.freq AS confidence, (u.freq * u.baskets) / (a.freq * c.freq) AS lift,
           u.freq * u.baskets > a.freq * c.freq AS is_strong
    FROM splits u
    JOIN itemsets a ON (a.grp, a.items) = (u.grp, u.antecedents)
    JOIN itemsets c ON (c.grp, c.items) = (u.grp, u.consequents)
    WHERE u.freq >= {min_confidence} * a.freq
)"""


def pair_ctes(source: str, item: str) -> str:
    """Build CTEs for item frequencies (``singles``) and basket co-occurrence counts of ordered ``pairs``."""
    return f"""
members AS (SELECT DISTINCT order_id, {item} AS item FROM {source}),
singles AS (SELECT item, count(*) AS freq FROM members WHERE item IS NOT NULL GROUP BY item),
shared AS (
    SELECT a.item AS antecedent, b.item AS consequent, count(*) AS freq,
           (SELECT count(DISTINCT order_id) FROM members) AS baskets
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.item <> b.item
    GROUP BY a.item, b.item
),
pairs AS (
    SELECT shared.*, a.freq AS antecedent_freq, c.freq AS consequent_freq, shared.freq / baskets AS support,
           shared.freq / a.freq AS confidence, (shared.freq * baskets) / (a.freq * c.freq) AS lift
    FROM shared JOIN singles a ON a.item = antecedent JOIN singles c ON c.item = consequent
)"""


def component_ctes(vertices: str, edges: str) -> str:
    """Build the ``components`` CTE, which labels each ``id`` with the lowest id in its connected component.

    ``edges`` must include each edge in both directions.
    """
    return f"""
reached AS (
    SELECT id, id AS origin FROM ({vertices}) AS v(id)
    UNION
    SELECT l.dst, r.origin FROM reached r JOIN ({edges}) AS l(src, dst) ON l.src = r.id AND r.origin < l.dst
),
components AS (SELECT id, min(origin) AS component FROM reached GROUP BY id)"""
