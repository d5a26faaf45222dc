"""Plain SQL equivalents of the product affinity jobs."""

from tillhouse.plans.shared_sql import component_ctes, mining_ctes, pair_ctes

_PAIRS = pair_ctes("sales_order_items", "product_id")

PRODUCT_ASSOCIATION_RULES = f"""
WITH RECURSIVE {mining_ctes("sales_order_items", "product_id", min_support="0.0005", min_count=3)}
SELECT antecedents, consequents, freq, support, confidence, lift FROM rules
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_PAIRS}
SELECT antecedent AS product_id,
       CAST(row_number() OVER (PARTITION BY antecedent ORDER BY freq DESC, consequent) AS INTEGER) AS position,
       consequent AS other_product_id, freq AS shared_orders, confidence, lift
FROM pairs QUALIFY position <= 5
"""

APPROX_FREQUENT_PRODUCT_PAIRS = f"""
WITH {_PAIRS}
SELECT antecedent AS product_a, consequent AS product_b, freq AS approx_orders, baskets
FROM pairs WHERE antecedent < consequent AND freq >= 2 AND freq >= 0.001 * baskets
"""

STRONG_EDGES = f"""
WITH {_PAIRS}
SELECT antecedent AS src, consequent AS dst, lift AS weight
FROM pairs WHERE freq >= 3 AND freq >= 0.2 * antecedent_freq AND freq * baskets > antecedent_freq * consequent_freq
"""

CROSS_SELL_PATHS = f"""
WITH RECURSIVE edges AS MATERIALIZED ({STRONG_EDGES}),
paths (from_product_id, to_product_id, hops, next_product_id) USING KEY (from_product_id, to_product_id) AS (
    SELECT src, dst, 1, dst FROM edges
    UNION ALL
    SELECT p.from_product_id, e.dst, min(p.hops) + 1, min(p.next_product_id)
    FROM paths p JOIN edges e ON e.src = p.to_product_id AND e.dst <> p.from_product_id
    ANTI JOIN recurring.paths k ON k.from_product_id = p.from_product_id AND k.to_product_id = e.dst
    GROUP BY p.from_product_id, e.dst
)
SELECT * FROM paths
"""

_FAMILY_LINKS = (
    "SELECT antecedent, consequent FROM pairs "
    "WHERE freq >= 3 AND 20 * freq >= antecedent_freq + consequent_freq - freq"
)

PRODUCT_FAMILIES = f"""
WITH RECURSIVE {_PAIRS}, links AS MATERIALIZED ({_FAMILY_LINKS}),
{component_ctes("SELECT item FROM singles", "FROM links")}
SELECT id AS product_id, component AS family_id, count(*) OVER (PARTITION BY component) AS family_size
FROM components
"""
