import re
from itertools import combinations
from random import Random

import pytest

from tallywatch.llm import decontamination, queries
from tallywatch.llm.decontamination import (
    SEED_MASKS,
    MATCHING_WORDS,
    WINDOW_WORDS,
    with_contamination,
)
from tests.checks import rows
from tests.llm.corpus import (
    documents,
    stored,
    table,
    with_conflicting_columns,
    random_words,
)

RESULT_COLUMNS = ("doc_id", "contaminated", "item_id", "matched_words")


def benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


def reference_contamination_check(
    doc_words: list[str], items: list[list[str]]
) -> tuple:
    overlaps = []
    for item_id, item in enumerate(items):
        for offset in range(-len(item), len(doc_words)):
            matches = [
                0 <= offset + i < len(doc_words) and doc_words[offset + i] == word
                for i, word in enumerate(item)
            ]
            max_matches = max(
                sum(matches[start : start + WINDOW_WORDS]) for start in range(len(item))
            )
            if max_matches >= max(min(MATCHING_WORDS, len(item)), 7):
                overlaps.append((-max_matches, item_id))
    return (
        (True, min(overlaps)[1], -min(overlaps)[0]) if overlaps else (False, None, None)
    )


def test_seed_masks_tolerate_any_three_substitutions():
    mask_placements = [
        {offset + pos for pos, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for offset in range(WINDOW_WORDS - len(mask) + 1)
    ]
    for substituted_positions in combinations(
        range(WINDOW_WORDS), WINDOW_WORDS - MATCHING_WORDS
    ):
        assert any(
            required_positions.isdisjoint(substituted_positions)
            for required_positions in mask_placements
        )


@pytest.mark.parametrize("filter_cells", [1, 1 << 22])
def test_results_match_brute_force_alignment(spark, monkeypatch, filter_cells):
    monkeypatch.setattr(decontamination, "_MOST_CELLS", filter_cells)
    rng = Random(1)
    items = [random_words(rng, length) for length in (5, 7, 10, 13, 14, 16, 17, 25, 40)]
    texts = []
    for _ in range(300):
        excerpt, substitution_rate = rng.choice(items)[
            rng.choice([0, 0, 1, 4]) :
        ], rng.choice([0, 0.1, 0.25])
        noisy_excerpt = [
            "other" if rng.random() < substitution_rate else word for word in excerpt
        ]
        texts.append(
            random_words(rng, rng.choice([0, 3, 20]))
            + noisy_excerpt
            + random_words(rng, rng.choice([0, 20]))
        )
    expected = [
        (doc_id, *reference_contamination_check(text, items))
        for doc_id, text in enumerate(texts)
    ]
    docs = documents(spark, map(" ".join, texts))
    result = with_contamination(docs, benchmark(spark, enumerate(map(" ".join, items))))
    assert rows(result, *RESULT_COLUMNS) == expected
    assert {13, 14, 15, 16, None} <= {row[-1] for row in expected}


def test_edge_case_rows(spark):
    rng = Random(2)
    item_words = random_words(rng, 20)
    null_id_text = " ".join(random_words(rng, 20))
    item_text = " ".join(item_words)
    filler = " ".join(random_words(rng, 300_000))
    items = with_conflicting_columns(
        benchmark(
            spark,
            [
                (9, item_text),
                (4, item_text),
                (4, item_text),
                (5, None),
                (6, ""),
                (None, null_id_text),
            ],
        )
    )
    cases = [
        (None, "clean", False, None, None),
        (None, item_text, True, 4, 16),
        (0, None, False, None, None),
        (1, "", False, None, None),
        (2, " ".join(item_words[:10]), False, None, None),
        (3, " ".join(item_words[10:]), False, None, None),
        (4, "!!\n| ".join(item_words).upper(), True, 4, 16),
        (5, f"{filler} {item_text}", True, 4, 16),
        (6, "clean", False, None, None),
        (6, null_id_text, True, None, 16),
        (6, null_id_text, True, None, 16),
    ]
    docs = with_conflicting_columns(
        documents(spark, [case[1] for case in cases], [case[0] for case in cases])
    )
    result = with_contamination(docs, items)
    assert rows(result, *RESULT_COLUMNS) == [
        (doc_id, *expected) for doc_id, _, *expected in cases
    ]
    assert sorted(result.columns) == sorted(docs.columns)


def test_empty_tables(spark):
    text = " ".join(random_words(Random(3), 20))
    assert rows(
        with_contamination(documents(spark, [text]), benchmark(spark, [])),
        "contaminated",
    ) == [(False,)]
    assert (
        with_contamination(documents(spark, []), benchmark(spark, [(1, text)])).count()
        == 0
    )


def test_query_flags_documents_containing_benchmark_items(spark, sample_tables):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [normalize(item["text"]) for item in stored(sample_tables, "benchmark")]
    texts = {
        doc["doc_id"]: normalize(doc["text"])
        for doc in stored(sample_tables, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row[0]
        for row in rows(queries.benchmark_contamination(spark, sample_tables))
        if row[1]
    }
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert len(flagged_ids) <= 1.2 * len(exact_match_ids)
