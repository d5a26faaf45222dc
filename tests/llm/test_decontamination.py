import random
import re
from itertools import combinations

import pytest

from tests.llm.support import (
    documents,
    sorted_rows,
    edge_case_rows,
    random_text,
    read_rows,
    table,
)
from tillhouse.llm import queries
from tillhouse.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tillhouse.operators import checkpoints

BENCHMARK_WORDS = random_text("question", 30).split()


def benchmark(spark, rows):
    return table(spark, rows, "item_id long, text string")


def has_overlap(doc_words: list[str], item_words: list[str]) -> bool:
    length = min(13, len(item_words))
    max_mismatches = {7: 0, 8: 0, 9: 0, 10: 1, 11: 1, 12: 1, 13: 2}.get(length, -1)
    return any(
        sum(map(str.__ne__, doc_words[i : i + length], item_words[j : j + length]))
        <= max_mismatches
        for i in range(len(doc_words) - length + 1)
        for j in range(len(item_words) - length + 1)
    )


def replaced(words: list[str], positions) -> str:
    return " ".join("other" if n in positions else word for n, word in enumerate(words))


def test_thirteen_word_match_allows_at_most_two_substitutions(spark):
    cases = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    rows = [
        (n, replaced(BENCHMARK_WORDS[8:21], positions))
        for n, positions in enumerate(cases)
    ]
    flagged = flag_contaminated(
        documents(spark, rows), benchmark(spark, [(1, " ".join(BENCHMARK_WORDS))])
    ).collect()
    assert {row.doc_id: row.contaminated for row in flagged} == {
        n: len(positions) < 3 for n, positions in enumerate(cases)
    }


def test_locates_overlaps_ignoring_case_and_punctuation(spark):
    rows = [(1, f"one two three {'!! '.join(BENCHMARK_WORDS[5:25]).upper()} four")]
    overlaps = find_overlaps(
        documents(spark, rows), benchmark(spark, [(7, " ".join(BENCHMARK_WORDS))])
    )
    assert sorted_rows(
        overlaps.select(
            "key.doc_id", "item_id", "doc_word", "item_word", "n_words"
        ).collect()
    ) == [(1, 7, 3, 5, 20)]


@pytest.mark.parametrize("crowded_seed", [0, 256])
def test_reports_full_overlap_span_regardless_of_seed_frequency(spark, crowded_seed):
    rng = random.Random(4)
    cases = [set(rng.sample(range(30), 5)) for _ in range(400)]
    expected = []
    for n, positions in enumerate(cases):
        windows = (set(range(start, start + 13)) - positions for start in range(18))
        if matched := set().union(*(window for window in windows if len(window) >= 11)):
            expected.append((n, min(matched), max(matched) - min(matched) + 1))
    docs = documents(
        spark,
        [
            (n, replaced(BENCHMARK_WORDS, positions))
            for n, positions in enumerate(cases)
        ],
    )
    overlaps = find_overlaps(
        docs,
        benchmark(spark, [(1, " ".join(BENCHMARK_WORDS))]),
        crowded_seed=crowded_seed,
    )
    assert (
        sorted(
            map(tuple, overlaps.select("key.doc_id", "doc_word", "n_words").collect())
        )
        == expected
    )


@pytest.fixture
def two_word_language(spark):
    """Return documents, a benchmark and their overlapping (doc_id, item_id) pairs, computed by brute force."""
    rng = random.Random(3)
    items = [
        rng.choices("xy", k=length) for length in (5, 13, 12, 9, 14, 10, 20, 7, 30)
    ]
    texts = [rng.choices("xy", k=rng.randint(0, 30)) for _ in range(120)] + items
    expected = {
        (n, m)
        for n, text in enumerate(texts)
        for m, item in enumerate(items)
        if has_overlap(text, item)
    }
    assert len({item_id for _, item_id in expected}) == len(items) - 1
    doc_rows, item_rows = (
        enumerate(map(" ".join, word_lists)) for word_lists in (texts, items)
    )
    return documents(spark, doc_rows), benchmark(spark, item_rows), expected


@pytest.mark.parametrize("broadcast_rows", [300_000, -1])
def test_overlaps_match_brute_force(two_word_language, monkeypatch, broadcast_rows):
    monkeypatch.setattr(checkpoints, "BROADCAST_ROWS", broadcast_rows)
    docs, items, expected = two_word_language
    assert (
        set(
            map(
                tuple,
                find_overlaps(docs, items).select("key.doc_id", "item_id").collect(),
            )
        )
        == expected
    )


@pytest.mark.parametrize("crowded_seed", [0, 1])
def test_extended_seeds_flag_each_contaminated_document_with_lowest_item_id(
    two_word_language, crowded_seed
):
    docs, items, expected = two_word_language
    flagged = flag_contaminated(docs, items, crowded_seed=crowded_seed).filter(
        "contaminated"
    )
    assert dict(flagged.select("doc_id", "item_id").collect()) == dict(
        sorted(expected, reverse=True)
    )


@pytest.mark.parametrize(("crowded_seed", "broadcast_rows"), [(0, 300_000), (1, -1)])
def test_extended_seeds_find_all_overlapping_items(
    two_word_language, monkeypatch, crowded_seed, broadcast_rows
):
    monkeypatch.setattr(checkpoints, "BROADCAST_ROWS", broadcast_rows)
    docs, items, expected = two_word_language
    duplicated_items = items.unionByName(
        items.withColumn("item_id", items.item_id + 100)
    )
    overlaps = find_overlaps(docs, duplicated_items, crowded_seed=crowded_seed).select(
        "key.doc_id", "item_id"
    )
    assert set(map(tuple, overlaps.collect())) == expected | {
        (doc_id, item_id + 100) for doc_id, item_id in expected
    }


@pytest.mark.parametrize("sharing", [256, 257])
def test_shared_passage_matches_every_item_containing_it(spark, sharing):
    template = " ".join(BENCHMARK_WORDS[:14])
    items = [(n, f"{template} {random_text(n, 15)}") for n in range(sharing)]
    docs = documents(
        spark,
        [
            (1, f"as in {template}"),
            (2, " ".join(BENCHMARK_WORDS[:9])),
            (3, items[77][1]),
        ],
    )
    overlaps = find_overlaps(docs, benchmark(spark, items))
    rows = overlaps.select(
        "key.doc_id", "item_id", "doc_word", "item_word", "n_words"
    ).collect()
    assert sorted(row[:4] for row in rows) == [
        (doc_id, n, offset, 0)
        for doc_id, offset in ((1, 2), (3, 0))
        for n in range(sharing)
    ]
    assert {row.n_words for row in rows if row.doc_id == 1} == {14}
    assert (3, 77, 0, 0, 29) in rows


def test_shared_template_avoids_fan_out_when_only_lowest_item_id_is_needed(spark):
    template = " ".join(BENCHMARK_WORDS[:14])
    items = [(n, f"{template} {random_text(n, 15)}") for n in range(300)]
    docs = documents(
        spark,
        [
            (1, f"{template} and so on"),
            (2, " ".join(BENCHMARK_WORDS[:9])),
            (3, items[77][1]),
        ],
    )
    overlaps = find_overlaps(docs, benchmark(spark, items), every_item=False).select(
        "key.doc_id", "item_id", "n_words"
    )
    assert sorted_rows(overlaps.collect()) == [(1, 0, 14), (3, 0, 14), (3, 77, 29)]
    flagged = flag_contaminated(docs, benchmark(spark, items)).collect()
    assert sorted_rows(flagged) == [
        (1, True, 0, 0, 14),
        (2, False, None, None, None),
        (3, True, 0, 0, 14),
    ]


def test_edge_case_rows_are_filtered_by_their_own_text(spark):
    leaked_text = " ".join(BENCHMARK_WORDS)
    clean_rows = edge_case_rows(10)
    docs = documents(
        spark,
        [
            *clean_rows,
            (16, leaked_text),
            (None, leaked_text),
            (1, f"{random_text(1, 100_000)} {leaked_text}"),
        ],
    )
    items = benchmark(
        spark, [(None, leaked_text), (None, leaked_text), (2, None), (3, "")]
    )
    decontaminated = drop_contaminated(docs, items)
    assert decontaminated.columns == docs.columns
    assert sorted_rows(
        decontaminated.select("doc_id", "text").collect()
    ) == sorted_rows(clean_rows)


def test_handles_empty_tables(spark):
    rows = [(1, " ".join(BENCHMARK_WORDS))]
    unflagged_row = (1, False, None, None, None)
    assert sorted_rows(
        flag_contaminated(documents(spark, rows), benchmark(spark, [])).collect()
    ) == [unflagged_row]
    assert (
        flag_contaminated(documents(spark, []), benchmark(spark, rows)).collect() == []
    )


def test_rejects_masks_that_could_miss_an_overlap(spark):
    with pytest.raises(ValueError, match="would miss"):
        find_overlaps(documents(spark, []), benchmark(spark, []), masks=["111111"])


def test_job_flags_documents_containing_benchmark_passages(spark, medium_sample):
    def extract_ngrams(text: str, length: int) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.upper())
        return {tuple(words[n : n + length]) for n in range(len(words) - length + 1)}

    def find_matching_doc_ids(length: int) -> set[int]:
        item_ngrams = set().union(
            *(
                extract_ngrams(text, length)
                for text, in read_rows(medium_sample, "benchmark", "text")
            )
        )
        return {
            n
            for n, text in read_rows(medium_sample, "documents", "doc_id", "text")
            if extract_ngrams(text, length) & item_ngrams
        }

    result = queries.benchmark_contamination(spark, medium_sample).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert set() < find_matching_doc_ids(13) <= flagged_ids <= find_matching_doc_ids(4)
