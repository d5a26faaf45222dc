"""Schemas and readers for the retail chain's operational tables, covering the columns that the jobs use."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillhouse.sources.tables import TableFolder

CONTACT_COLUMNS = ("first_name", "last_name", "phone", "email", "city", "state")

_CONTACT_FIELDS = ", ".join(f"{column} string" for column in CONTACT_COLUMNS)

SCHEMAS = {
    "sales_orders": (
        "order_id bigint, customer_id bigint, order_date date, store_id bigint, recorded_at timestamp_ntz"
    ),
    "sales_order_items": (
        "order_id bigint, line_no int, product_id bigint, quantity int, list_price decimal(12,2), "
        "discount decimal(5,2), recorded_at timestamp_ntz"
    ),
    "sales_customers": f"customer_id bigint, {_CONTACT_FIELDS}",
    "sales_stores": "store_id bigint, store_name string, city string, state string",
    "production_products": (
        "product_id bigint, product_name string, brand_id bigint, category_id bigint, model_year int, "
        "list_price decimal(12,2)"
    ),
    "production_brands": "brand_id bigint, brand_name string",
    "production_categories": "category_id bigint, category_name string",
    "sales_customer_edits": (
        f"edit_id bigint, customer_id bigint, edit_kind string, {_CONTACT_FIELDS}, "
        "edited_at timestamp_ntz, recorded_at timestamp_ntz"
    ),
    "basket_uploads": "upload_id bigint, line_no bigint, file_name string, csv_line string",
}

# Only audits and incremental loads use these, so the star schema can be built from a source without them.
OPTIONAL_COLUMNS = ("line_no", "recorded_at")

# Maps each RetailTables attribute to its source table.
TABLE_NAMES = {
    "orders": "sales_orders",
    "order_items": "sales_order_items",
    "customers": "sales_customers",
    "stores": "sales_stores",
    "products": "production_products",
    "brands": "production_brands",
    "categories": "production_categories",
}


def read_extract(folder: TableFolder, name: str) -> DataFrame:
    """Read a source table that is already stored in its declared schema."""
    return folder.read(name, SCHEMAS[name])


def conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    """Cast a staged table to its declared schema, filling missing optional columns with nulls."""
    columns = {column.lower() for column in df.columns}
    fields = StructType.fromDDL(SCHEMAS[name]).fields
    missing = [
        field.name
        for field in fields
        if field.name not in (*columns, *OPTIONAL_COLUMNS)
    ]
    if missing:
        raise ValueError(f"Table {name} lacks the columns {', '.join(missing)}")
    return df.select(
        *(
            (col(field.name) if field.name in columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in fields
        )
    )


@dataclass(frozen=True)
class RetailTables:
    """The seven operational tables. They have no key constraints, so any ID may be duplicated or orphaned."""

    orders: DataFrame
    order_items: DataFrame
    customers: DataFrame
    stores: DataFrame
    products: DataFrame
    brands: DataFrame
    categories: DataFrame

    @classmethod
    def read(cls, folder: TableFolder) -> "RetailTables":
        """Read extracts that are already stored in the declared schemas."""
        return cls(
            **{
                attribute: read_extract(folder, name)
                for attribute, name in TABLE_NAMES.items()
            }
        )

    @classmethod
    def conformed(cls, tables: Mapping[str, DataFrame]) -> "RetailTables":
        """Conform tables from any source, keyed by staging table name, to the declared schemas."""
        missing = [name for name in TABLE_NAMES.values() if name not in tables]
        if missing:
            raise ValueError(f"The source lacks the tables {', '.join(missing)}")
        return cls(
            **{
                attribute: conform_to_schema(name, tables[name])
                for attribute, name in TABLE_NAMES.items()
            }
        )

    def by_name(self) -> dict[str, DataFrame]:
        return {
            name: getattr(self, attribute) for attribute, name in TABLE_NAMES.items()
        }
