"""Plain SQL equivalents of the market basket analysis jobs."""

from tillhouse.plans.shared_sql import SALES, mining_ctes, segment_ctes

_RULE_COLUMNS = "antecedents, consequents, support, confidence, lift"
_CATEGORY_RULES = f"WITH RECURSIVE {SALES}, {mining_ctes()}"

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'

# The `lines` CTE has one row per uploaded line, with its parsed fields, two required values and validation status.
_UPLOAD_LINES = f"""
texts AS (
    SELECT upload_id, line_no, if(line_no = 1 AND csv_line[1] = chr(65279), csv_line[2:], csv_line) AS text
    FROM basket_uploads
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*')
                THEN [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
                      FOR f IN regexp_extract_all(text || ',', '({_CSV_FIELD_PATTERN}),', 1)] END AS fields
    FROM texts
),
lines AS (
    SELECT p.*,
           [name FOR name IN ['order_id', 'category_name'] IF list_position(h.fields, name) IS NULL]
               AS missing_columns,
           p.fields[list_position(h.fields, 'order_id')] AS order_id,
           nullif(p.fields[list_position(h.fields, 'category_name')], '') AS category_name,
           CASE WHEN p.line_no = 1 OR NOT coalesce(list_has_all(h.fields, ['order_id', 'category_name']), false)
                    THEN NULL
                WHEN p.text = '' THEN 'blank'
                WHEN len(p.fields) IS DISTINCT FROM len(h.fields) THEN 'malformed'
                WHEN order_id = '' THEN 'keyless'
                WHEN category_name IS NULL THEN 'itemless'
                ELSE 'usable' END AS status
    FROM parsed p LEFT JOIN (FROM parsed WHERE line_no = 1) h USING (upload_id)
)"""

BASKET_ANALYSIS = f"""
WITH RECURSIVE {_UPLOAD_LINES},
keyed AS (SELECT * FROM lines WHERE status IN ('itemless', 'usable')),
{mining_ctes("keyed")}
SELECT {_RULE_COLUMNS}, is_strong FROM rules
"""

BASKET_UPLOAD_VALIDATION = f"""
WITH {_UPLOAD_LINES}
SELECT upload_id, len(missing_columns) = 0 AS accepted, missing_columns,
       count(*) FILTER (line_no <> 1) AS data_lines,
       if(accepted, count(*) FILTER (status = 'blank'), NULL) AS blank_lines,
       if(accepted, count(*) FILTER (status = 'malformed'), NULL) AS malformed_lines,
       if(accepted, count(*) FILTER (status = 'keyless'), NULL) AS keyless_lines,
       if(accepted, count(*) FILTER (status = 'itemless'), NULL) AS itemless_lines,
       if(accepted, count(*) FILTER (status = 'usable'), NULL) AS usable_lines
FROM lines GROUP BY upload_id, missing_columns
"""

BASKET_UPLOAD_PREVIEW = f"""
WITH {_UPLOAD_LINES}
SELECT upload_id, line_no, fields FROM parsed WHERE line_no > 1 AND text <> ''
QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY line_no) <= 5
"""

BASKETS = f"""
WITH {SALES}
SELECT order_id, list_sort(list_distinct(list(category_name))) AS items FROM sales GROUP BY order_id
"""

BASKET_ONE_HOT = f"""
WITH baskets AS ({BASKETS})
SELECT order_id, [list_contains(items, name) FOR name IN vocabulary] AS flags
FROM (SELECT *, (SELECT list_sort(list_distinct(flatten(list(items)))) FROM baskets) AS vocabulary FROM baskets)
"""

FREQUENT_ITEMSETS = f"{_CATEGORY_RULES} SELECT items, freq, support FROM itemsets"

ASSOCIATION_RULES = f"{_CATEGORY_RULES} SELECT {_RULE_COLUMNS} FROM rules"

STRONG_RULES = f"{ASSOCIATION_RULES} WHERE is_strong"

RULE_TEXT = f"""
{_CATEGORY_RULES}
SELECT antecedents, consequents,
       array_to_string(antecedents, ', ') || ' → ' || array_to_string(consequents, ', ')
       || ' (Support: ' || round(1000 * freq // baskets * 0.001, 2)
       || ', Confidence: ' || round(1000 * freq // antecedent_freq * 0.001, 2)
       || ', Lift: ' || round(1000 * freq * baskets // (antecedent_freq * consequent_freq) * 0.001, 2)
       || ')' AS description
FROM rules
"""

RULE_GRAPH = f"""
{_CATEGORY_RULES}
SELECT array_to_string(antecedents, ', ') AS src, array_to_string(consequents, ', ') AS dst, max(lift) AS weight
FROM rules WHERE is_strong GROUP BY src, dst
"""

THRESHOLD_SWEEP = f"""
WITH RECURSIVE {SALES}, {mining_ctes(min_support="0.1", min_confidence="0.1")},
settings AS (
    SELECT CAST((2 + n // 19) * 0.05 AS DECIMAL(3, 2)) AS min_support,
           CAST((2 + n % 19) * 0.05 AS DECIMAL(3, 2)) AS min_confidence
    FROM range(19 * 19) AS r(n)
)
SELECT min_support, min_confidence,
       (SELECT count(*) FROM itemsets s WHERE s.freq >= min_support * s.baskets) AS itemsets,
       count(r.freq) AS rules, count(*) FILTER (is_strong) AS strong_rules
FROM settings LEFT JOIN rules r ON r.freq >= min_support * r.baskets AND r.freq >= min_confidence * antecedent_freq
GROUP BY min_support, min_confidence
"""

RULES_BY_STORE = f"""
WITH RECURSIVE {SALES}, {mining_ctes(group="store_id")}
SELECT grp AS store_id, {_RULE_COLUMNS}, baskets FROM rules WHERE baskets >= 50
"""

STORE_RULE_SIGNIFICANCE = f"""
WITH RECURSIVE {SALES}, {mining_ctes(group="store_id")}
SELECT grp AS store_id, antecedents, consequents, baskets, lift, support - a * c AS leverage,
       (1 - c) / nullif(1 - confidence, 0) AS conviction,
       baskets * pow(support - a * c, 2) / nullif(a * (1 - a) * c * (1 - c), 0) AS chi_square
FROM (SELECT *, antecedent_freq / baskets AS a, consequent_freq / baskets AS c FROM rules)
WHERE baskets >= 50
"""

RULES_BY_SEGMENT = f"""
WITH RECURSIVE {SALES}, {segment_ctes()},
segmented AS (SELECT order_id, category_name, customer_segment FROM sales JOIN segments USING (customer_id)),
{mining_ctes("segmented", group="customer_segment")}
SELECT grp AS customer_segment, {_RULE_COLUMNS} FROM rules WHERE baskets >= 50
"""

RULE_TREND_BY_QUARTER = f"""
{_CATEGORY_RULES},
quarterly AS (
    SELECT quarter_start, list_distinct(list(category_name)) AS items FROM sales GROUP BY quarter_start, order_id
),
counts AS (
    SELECT quarter_start, antecedents, consequents, count(*) AS n,
           count(*) FILTER (list_has_all(items, antecedents)) AS a,
           count(*) FILTER (list_has_all(items, consequents)) AS c,
           count(*) FILTER (list_has_all(items, antecedents || consequents)) AS u
    FROM quarterly, rules GROUP BY quarter_start, antecedents, consequents
)
SELECT quarter_start, antecedents, consequents, u / n AS support, u / nullif(a, 0) AS confidence,
       (u * n) / nullif(a * c, 0) AS lift, n AS baskets
FROM counts
"""

ITEMSET_REVENUE = f"""
{_CATEGORY_RULES}
SELECT items, count(DISTINCT order_id) AS orders,
       sum(if(list_contains(items, category_name), amount, 0)) AS itemset_revenue, sum(amount) AS basket_revenue
FROM holders JOIN sales USING (order_id) WHERE len(items) >= 2 GROUP BY items
"""

MAXIMAL_BRAND_ITEMSETS = f"""
WITH RECURSIVE {SALES}, {mining_ctes(item="brand_name", min_support="0.005", min_count=3)}
SELECT items, freq, support FROM itemsets s
WHERE NOT EXISTS (FROM itemsets t WHERE len(t.items) > len(s.items) AND list_has_all(t.items, s.items))
"""

CROSS_SELL_SUGGESTIONS = f"""
{_CATEGORY_RULES},
suggested AS (
    SELECT order_id, unnest(consequents) AS item, confidence, lift
    FROM rules JOIN holders ON items = antecedents WHERE is_strong
)
SELECT order_id, item AS category_name, count(*) AS rules, max(confidence) AS best_confidence, max(lift) AS best_lift
FROM suggested ANTI JOIN members USING (order_id, item) GROUP BY order_id, item
"""
