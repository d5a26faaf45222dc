"""Tests for column expressions. The contact details and malformed CSV lines are synthetic."""

import csv
import io
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import size

from tillhouse.functions import (
    contacts,
    csv_text,
    dates,
    itemsets,
    money,
    ratios,
    segments,
)


def evaluate(spark, expression, schema, rows):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_month_diff_counts_calendar_month_boundaries(spark):
    date_pairs = [
        (date(2024, 6, 1), date(2024, 5, 31)),
        (date(2024, 5, 31), date(2024, 5, 1)),
        (date(2024, 1, 1), date(2022, 12, 31)),
    ]
    assert evaluate(
        spark, dates.month_diff("end", "start"), "end date, start date", date_pairs
    ) == [1, 0, 13]


def test_date_key(spark):
    assert evaluate(
        spark, dates.date_key("day"), "day date", [(date(2024, 2, 29),), (None,)]
    ) == [20240229, None]


def test_quarter_starts_range_is_inclusive():
    assert dates.quarter_starts(date(2023, 7, 2), date(2024, 1, 1)) == [
        date(2023, 10, 1),
        date(2024, 1, 1),
    ]


@pytest.mark.parametrize(
    "unit, expected", [("percent", "29.949021"), ("fraction", "27.872100")]
)
def test_sales_amount_is_exact_for_each_discount_unit(spark, unit, expected):
    schema = "quantity int, list_price decimal(12,2), discount decimal(5,2)"
    order_lines = [(3, Decimal("9.99"), Decimal("0.07")), (3, Decimal("9.99"), None)]
    assert evaluate(spark, money.sales_amount(unit=unit), schema, order_lines) == [
        Decimal(expected),
        None,
    ]


def test_sales_amount_rejects_unknown_discount_unit():
    with pytest.raises(ValueError, match="permille"):
        money.sales_amount(unit="permille")


def test_ratio_thresholds_are_exact_for_small_and_large_counts(spark):
    scale = 10**17
    counts = [
        (55, 100),
        (54, 100),
        (55 * scale // 2, 50 * scale),
        (55 * scale // 2 - 1, 50 * scale),
    ]
    schema = "part bigint, whole bigint"
    assert evaluate(
        spark, ratios.ratio_at_least("part", "whole", 0.55), schema, counts
    ) == [True, False, True, False]
    assert (
        evaluate(spark, ratios.ratio_exceeds("part", "whole", 0.55), schema, counts)
        == [False] * 4
    )
    assert evaluate(
        spark, ratios.min_count_for_share("whole", 0.55), schema, [(0, 100), (0, 101)]
    ) == [55, 56]


def test_format_ratio_rounds_half_up_to_two_decimals(spark):
    counts = [(1, 8), (1, 1), (2, 3), (201, 200), (0, 5), (12345, 10)]
    formatted = evaluate(
        spark, ratios.format_ratio("part", "whole"), "part bigint, whole bigint", counts
    )
    assert formatted == ["0.13", "1.00", "0.67", "1.01", "0.00", "1234.50"]


def test_rfm_segment_maps_every_score_combination(spark):
    scores = list(product(range(1, 5), repeat=3))
    actual = dict(
        zip(
            scores,
            evaluate(
                spark,
                segments.rfm_segment(),
                "r_score int, f_score int, m_score int",
                scores,
            ),
        )
    )
    expected = {
        "Lost": ([1], [1, 2, 3, 4], [1, 2, 3, 4]),
        "Could be lost": ([2], [1, 2, 3, 4], [1, 2, 3, 4]),
        "New Customer": ([3, 4], [1], [1, 2, 3, 4]),
        "Normal": ([3, 4], [2], [1, 2, 3, 4]),
        "Special Customer": ([3, 4], [3, 4], [3, 4]),
        "Loyal Customer": ([3, 4], [3, 4], [1, 2]),
    }
    assert actual == {
        combination: name
        for name, ranges in expected.items()
        for combination in product(*ranges)
    }


def test_itemset_label_sorts_by_code_point(spark):
    labels = evaluate(
        spark,
        itemsets.itemset_label("items"),
        "items array<string>",
        [(["b", "É", "Z"],), ([],)],
    )
    assert labels == ["Z, b, É", ""]


def test_subset_masks_rejects_oversized_itemset_instead_of_truncating(spark):
    with pytest.raises(Exception, match="raise the support"):
        evaluate(
            spark,
            size(itemsets.subset_masks("items")),
            "items array<int>",
            [(list(range(21)),)],
        )


def test_contact_keys(spark):
    emails = [(" A@Example.com ",), ("É@x",), ("\ta@x",), ("none",), (None,)]
    keys = evaluate(spark, contacts.email_key(), "email string", emails)
    assert keys == ["a@example.com", "É@x", "\ta@x", None, None]
    phones = [("(000) 555-0100",), ("555-010",), ("５５５０１００",)]
    assert evaluate(spark, contacts.phone_key(), "phone string", phones) == [
        "0005550100",
        None,
        None,
    ]


@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=5), min_size=1, max_size=4),
        min_size=20,
        max_size=40,
    )
)
def test_csv_fields_parses_stdlib_csv_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = [(line,) for line in buffer.getvalue().splitlines()]
    assert evaluate(spark, csv_text.csv_fields("line"), "line string", lines) == records


def test_csv_fields_returns_null_for_malformed_quoting(spark):
    lines = [
        ('a,"open',),
        ('in"side',),
        ('"closed"x',),
        (' "a"',),
        ('"a""',),
        ('"a"\n',),
    ]
    assert evaluate(spark, csv_text.csv_fields("line"), "line string", lines) == [
        None
    ] * len(lines)


def test_csv_fields_handles_very_long_lines(spark):
    lines = [('"' + 'a""' * 200_000 + '"',), ('"a",' * 200_000,)]
    assert evaluate(spark, size(csv_text.csv_fields("line")), "line string", lines) == [
        1,
        200_001,
    ]
