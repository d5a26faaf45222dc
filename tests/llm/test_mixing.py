import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import sorted_rows, edge_case_rows, read_rows, table
from tillhouse.llm import queries
from tillhouse.llm.mixing import mix_sources, plan_mix

SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        size_per_weight = (
            1.5 * sum(sizes.values()) - sum(capped.values())
        ) / uncapped_weight
        targets = {
            source: size_per_weight * weight for source, weight in weights.items()
        } | capped
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in sizes
                if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= newly_capped


def assert_matches_targets(plan: list, rows: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    assert sorted_rows(
        (row.doc_id, row.size, row.source) for row in plan
    ) == sorted_rows(doc_sizes)
    by_source = defaultdict(list)
    for row in plan:
        assert row.copies in (0, 1, 2) and row.taken == row.copies * row.size
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_deep_tree_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["hot"] * 10 + [
        "B",
        "a",
        "é",
        "\U0001f600",
        "\N{REPLACEMENT CHARACTER}",
        "",
        None,
    ]
    rows = [(n, "word " * rng.randint(0, 30), rng.choice(sources)) for n in range(1500)]
    docs = table(spark, rows, SCHEMA)
    plan = plan_mix(docs, (5, 2, 1), fan_in=8).collect()
    assert_matches_targets(plan, rows)
    assert sorted_rows(
        plan_mix(docs.repartition(5), (5, 2, 1), fan_in=8).collect()
    ) == sorted_rows(plan)


def test_sampling_probability_is_independent_of_document_length(spark):
    rows = [(n, "word " * (1 if n % 2 else 20), "kept") for n in range(8000)] + [
        (-1, "some words", "unweighted")
    ]
    plan = plan_mix(table(spark, rows, SCHEMA), {"kept": 1}, budget=0.3).collect()
    sampled = Counter(row.size for row in plan if row.copies)
    assert sampled[1] / 4000 == pytest.approx(0.3, abs=0.025) and sampled[
        20
    ] / 4000 == pytest.approx(0.3, abs=0.005)
    assert sampled[2] == 0


def test_short_documents_offset_rounding_error_from_long_document(spark):
    rows = [(n, "word " * (10 if n else 1000), "only") for n in range(300)]
    plan = plan_mix(table(spark, rows, SCHEMA), [1]).collect()
    assert abs(sum(row.taken for row in plan) - plan[0].target) <= 5 and {
        row.copies for row in plan
    } == {1, 2}


def test_mix_of_edge_case_rows_matches_planned_copy_counts(spark):
    rows = [(doc_id, text, "odd") for doc_id, text in edge_case_rows(10)]
    rows += [(1, "the same row " * 300, "repeated")] * 101 + [
        (2, None, "wordless"),
        (3, "no source", None),
    ]
    docs = table(spark, rows, SCHEMA)
    plan = plan_mix(docs, (5, 2, 1)).collect()
    assert_matches_targets(plan, rows)
    mixed = mix_sources(docs, (5, 2, 1))
    assert mixed.columns == docs.columns
    expected = [[row.doc_id] for row in plan for _ in range(row.copies)]
    assert sorted_rows(mixed.select("doc_id").collect()) == sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(table(spark, [], SCHEMA), (5, 2, 1)).collect() == []


def test_job_meets_source_targets(spark, medium_sample):
    rows = read_rows(medium_sample, "documents", "doc_id", "text", "source")
    assert_matches_targets(queries.source_mix(spark, medium_sample).collect(), rows)
