"""Column expressions built only from native Spark functions, so rows are never serialized to Python."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote and escape an external name, such as a CSV header, for use as a Spark identifier."""
    return "`" + name.replace("`", "``") + "`"
