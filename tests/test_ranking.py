"""The distributed ranking operators match the window functions they replace."""

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lead, lit, ntile, row_number

from tests.support import collect_rows
from tillhouse.operators import ranking

GROUPS = st.sampled_from([None, "hot", "hot", "hot", "rare"])
GROUPED_VALUES = st.lists(
    st.tuples(GROUPS, st.none() | st.integers(-3, 3)), min_size=10, max_size=80
)


def make_grouped_df(spark, values):
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate(values)], "id bigint, grp string, value int"
    )


@given(
    values=GROUPED_VALUES, by=st.sampled_from([[], ["grp"]]), tiles=st.integers(2, 7)
)
@example(values=[], by=[], tiles=4)
@example(values=[("a", 1), ("a", 1), ("a", None), ("b", 0)], by=["grp"], tiles=4)
def test_with_ntiles_matches_window_ntile(spark, scattered, values, by, tiles):
    df = make_grouped_df(spark, values)
    scores = {"up": col("value"), "down": -col("value")}
    window = Window.partitionBy(*by)
    expected = {
        name: ntile(tiles).over(window.orderBy(sort_col, "id"))
        for name, sort_col in scores.items()
    }
    assert collect_rows(
        ranking.with_ntiles(df, scores, "id", by, tiles)
    ) == collect_rows(df.withColumns(expected))


@given(values=GROUPED_VALUES, by=st.sampled_from([[], ["grp"]]))
def test_with_running_totals_matches_window_sum(spark, scattered, values, by):
    df = make_grouped_df(spark, values)
    order_by = [desc("value"), "id"]
    window = Window.partitionBy(*by).orderBy(*order_by)
    expected = df.select(
        "*", row_number().over(window), coalesce(F.sum("value").over(window), lit(0))
    )
    assert collect_rows(
        ranking.with_running_totals(df, order_by, {"total": "value"}, by)
    ) == collect_rows(expected)


@given(values=GROUPED_VALUES)
def test_with_next_value_matches_window_lead(spark, scattered, values):
    df = make_grouped_df(spark, values)
    expected = df.select("*", lead("id").over(Window.partitionBy("grp").orderBy("id")))
    assert collect_rows(
        ranking.with_next_value(df, "id", ["grp"], "next_id")
    ) == collect_rows(expected)


def test_preview(spark):
    assert collect_rows(ranking.preview(spark.range(100), [desc("id")], 2)) == [
        (98,),
        (99,),
    ]
    assert ranking.preview(spark.range(100)).count() == 5
