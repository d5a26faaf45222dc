"""Customer segment labels for recency, frequency and monetary (RFM) quartile scores, where 4 is always best."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, when

from tillhouse.functions import ColumnOrName, as_column


def rfm_code(
    r: ColumnOrName = "r_score",
    f: ColumnOrName = "f_score",
    m: ColumnOrName = "m_score",
) -> Column:
    """Concatenate the three scores into an RFM code, such as ``3-1-4``."""
    return concat_ws("-", *(as_column(score).cast("string") for score in (r, f, m)))


def rfm_segment(
    r: ColumnOrName = "r_score",
    f: ColumnOrName = "f_score",
    m: ColumnOrName = "m_score",
) -> Column:
    """Assign one of six customer segments, checking recency first, then frequency, then monetary value."""
    recency = as_column(r)
    frequency = as_column(f)
    monetary = as_column(m)
    return (
        when(recency == 1, "Lost")
        .when(recency == 2, "Could be lost")
        .when(frequency == 1, "New Customer")
        .when(frequency == 2, "Normal")
        .when(monetary >= 3, "Special Customer")
        .otherwise("Loyal Customer")
    )
