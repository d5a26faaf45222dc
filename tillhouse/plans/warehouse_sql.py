"""SQL equivalents of the warehouse jobs."""

from tillhouse.plans.shared_sql import (
    CONTACTS,
    FACT_COLUMNS,
    SALES,
    segment_ctes,
    union_all,
)
from tillhouse.sources.retail import SCHEMAS, TABLE_NAMES

TIME_DIM = """
SELECT DISTINCT order_date, CAST(year(order_date) AS INTEGER) AS year,
       CAST(quarter(order_date) AS INTEGER) AS quarter, CAST(month(order_date) AS INTEGER) AS month,
       CAST(day(order_date) AS INTEGER) AS day, CAST(strftime(order_date, '%Y%m%d') AS BIGINT) AS date_key
FROM sales_orders
"""

CUSTOMER_DIM = f"SELECT customer_id, {CONTACTS} FROM sales_customers"

PRODUCT_DIM = """
SELECT product_id, product_name, brand_name, category_name, model_year, list_price
FROM production_products JOIN production_brands USING (brand_id) JOIN production_categories USING (category_id)
"""

STORE_DIM = "SELECT store_id, store_name, city, state FROM sales_stores"

SALES_FACT = f"WITH {SALES} SELECT {FACT_COLUMNS} FROM sales"

CUSTOMER_DAYS = f"""
WITH {SALES}
SELECT customer_id, order_date,
       CAST(date_diff('month', order_date, (SELECT max(order_date) FROM sales)) AS INTEGER) AS recency,
       sum(sales_amount) AS revenue_per_order
FROM sales GROUP BY customer_id, order_date
"""

RFM_FACT = f"""
WITH {SALES}, {segment_ctes()}
SELECT customer_id, min_recency, frequency, monetary, r_score, f_score, m_score, rfm_score, customer_segment
FROM segments
"""

# (table name, query, amount column) for each warehouse table.
WAREHOUSE_TABLES = (
    ("time_dim", f"SELECT * EXCLUDE (date_key) FROM ({TIME_DIM})", "NULL"),
    ("customer_dim", CUSTOMER_DIM, "NULL"),
    ("product_dim", PRODUCT_DIM, "NULL"),
    ("store_dim", STORE_DIM, "NULL"),
    ("sales_fact", SALES_FACT, "sales_amount"),
    ("rfm_factless", CUSTOMER_DAYS, "revenue_per_order"),
    ("rfm_fact", RFM_FACT, "monetary"),
)

WAREHOUSE_REFRESH = union_all(
    lambda table_name, query, amount_column: f"""
    SELECT '{table_name}' AS table_name, count(*) AS row_count, count(*) AS exported_rows,
           sum(CAST({amount_column} AS DECIMAL(38, 6))) AS amount_total
    FROM ({query})""",
    WAREHOUSE_TABLES,
)

WAREHOUSE_REFRESH_RESTART = f"""
SELECT table_name, if(table_name LIKE '%dim', 'dimensions', 'facts') AS task,
       if(table_name LIKE '%dim', 1, 2) AS written_in_attempt, row_count, exported_rows
FROM ({WAREHOUSE_REFRESH})
"""

EXPORT_CSV = f"SELECT table_name, row_count FROM ({WAREHOUSE_REFRESH})"

EXPORT_WAREHOUSE_CSV = CUSTOMER_DIM

REPLACE_DIMENSIONS = f"{EXPORT_CSV} WHERE table_name LIKE '%dim'"

WAREHOUSE_SCAN = union_all(
    lambda table_name, query, _: f"""
    SELECT '{table_name}' AS table_name, (SELECT list(column_name) FROM (DESCRIBE {query})) AS "columns",
           count(*) AS row_count
    FROM ({query})""",
    WAREHOUSE_TABLES,
)

# (table name, column name, data type) for each column of the seven extracts.
_SOURCE_COLUMNS = [
    (name, *field.split())
    for name in TABLE_NAMES.values()
    for field in SCHEMAS[name].split(", ")
]

STAGE_VIA_CSV = union_all(
    lambda table_name, column, data_type: f"""
    SELECT '{table_name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           CAST({f"coalesce(sum(length({column})), 0)" if data_type == "string" else "NULL"} AS BIGINT)
               AS text_length
    FROM {table_name}""",
    _SOURCE_COLUMNS,
)

STAGE_TABLES = f"SELECT * EXCLUDE (distinct_count) FROM ({STAGE_VIA_CSV})"

LOAD_REPORT = f"SELECT DISTINCT table_name, row_count FROM ({STAGE_TABLES})"
