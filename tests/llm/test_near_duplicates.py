import math
from itertools import combinations
from random import Random

import pytest

from tallywatch.llm import crowds, near_duplicates, queries
from tallywatch.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tallywatch.llm.shingles import SimilarityConfig
from tallywatch.storage import Workspace
from tests.checks import assert_same_rows, rows
from tests.llm.corpus import (
    run_reference_query,
    documents,
    with_conflicting_columns,
    random_words,
)


def reference_duplicate_groups(texts: list[str], shingle_size: int) -> list[tuple]:
    tokenized_texts = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in tokenized_texts
    ]
    component_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if shingle_sets[left] and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= 80 * len(shingle_sets[left] | shingle_sets[right]):
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(component_ids)
    ]


def apply_random_edits(rng: Random, original: list[str], num_edits: int) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randint(0, 1)] = rng.choices(
            ["x", "y", f"w{rng.random()}"], k=rng.randint(0, 1)
        )
    return edited


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.mark.parametrize("longest_list", [1, 8])
def test_groups_match_all_pairs_reference(spark, monkeypatch, longest_list):
    monkeypatch.setattr(crowds, "TILE_SHINGLES", 2000)
    rng = Random(longest_list)
    base = random_words(rng, 120)
    omitted_base = random_words(rng, 90)
    shared_prefix = random_words(rng, 70)
    edit_chain = [random_words(rng, 80)]
    for _ in range(60):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    word_lists = [
        *edit_chain,
        *(apply_random_edits(rng, base, rng.randint(0, 7)) for _ in range(200)),
        *(apply_random_edits(rng, omitted_base, 3) for _ in range(120)),
        *(shared_prefix + random_words(rng, rng.randint(5, 40)) for _ in range(80)),
        *(apply_random_edits(rng, base[:length], 1) for length in range(1, 60)),
        *(random_words(rng, rng.randint(1, 200)) for _ in range(50)),
    ]
    texts = [" ".join(words) for words in rng.sample(word_lists, len(word_lists))]
    groups_df = near_duplicate_groups(
        documents(spark, texts),
        SimilarityConfig(shingle_words=4, longest_list=longest_list),
    )
    assert rows(groups_df) == reference_duplicate_groups(texts, 4)


def test_handles_edge_cases_and_threshold_boundary(spark):
    cases = [
        (0, None, 0, 0),
        (1, " \t\n", 0, 1),
        (2, "", 0, 2),
        (3, "Two\x0bWORDS", 1, 3),
        (4, "two words", 1, 3),
        (5, "two\xa0words", 1, 5),
        (6, "É", 1, 6),
        (7, "é", 1, 7),
        (8, numbered_words(0, 104), 100, 8),
        (9, numbered_words(0, 84), 80, 8),
        (10, numbered_words(21, 104), 79, 10),
        (11, numbered_words(1000, 201_000), 199_996, 11),
        (12, numbered_words(1000, 190_000), 188_996, 11),
        (
            13,
            numbered_words(1000, 100_000) + " " + numbered_words(300_000, 400_000),
            198_996,
            13,
        ),
        (14, "twice the same row", 1, 14),
        (14, "twice the same row", 1, 14),
        (15, "one id", 1, 7),
        (15, "é", 1, 7),
        (None, "two words", 1, None),
    ]
    ids, texts, _, _ = zip(*cases, strict=True)
    expected = [
        (doc_id, num_shingles, component_id, doc_id == component_id)
        for doc_id, _, num_shingles, component_id in cases
    ]
    assert rows(
        near_duplicate_groups(with_conflicting_columns(documents(spark, texts, ids)))
    ) == [expected[-1], *expected[:-1]]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = ["a b", "A b", "a b", "c", None, None, "a b", "d", "e"]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [1, 2, 1, 3, 4, 5, None, 6, 6])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (None, "a b"),
        (1, "a b"),
        (3, "c"),
        (4, None),
        (5, None),
        (6, "d"),
        (6, "e"),
    ]
    assert rows(deduplicated_df, "doc_id", "text") == expected
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    row_counts = {}

    class RowCountingWorkspace(Workspace):
        def table(self, name, result):
            materialized_df = super().table(name, result)
            row_counts[name] = materialized_df.count()
            return materialized_df

    monkeypatch.setattr(near_duplicates, "Workspace", RowCountingWorkspace)
    rng = Random(3)
    base = random_words(rng, 200)
    texts = [
        " ".join([*base[: i % 200], f"edit{i}", *base[i % 200 :]]) for i in range(3000)
    ]
    assert (
        rows(near_duplicate_groups(documents(spark, texts)), "component_id")
        == [(0,)] * 3000
    )
    assert row_counts["verified"] + row_counts["seats"] < 3 * 3000
    assert row_counts["grids"] == 0


def test_rows_with_same_id_and_shingle_set_are_compared_once(spark, scratch_tables):
    texts = [
        numbered_words(0, length) + " " * num_spaces
        for length in (100, 101)
        for num_spaces in range(12)
    ]
    groups_df = near_duplicate_groups(documents(spark, texts, [1] * 12 + [2] * 12))
    assert rows(groups_df, "component_id") == [(1,)] * len(texts)
    assert max(count for _, count in scratch_tables) <= SimilarityConfig().sketch_size
    assert [count for df, count in scratch_tables if "sketch" in df.columns] == [2]


def test_agreement_threshold_matches_binomial_tail():
    def binomial_lower_tail(num_matches: int) -> float:
        return sum(math.comb(64, n) * 4**n for n in range(num_matches)) / 5**64

    min_matches = SimilarityConfig().least_agreement
    assert (
        binomial_lower_tail(min_matches) <= 1e-9 < binomial_lower_tail(min_matches + 1)
    )
    assert SimilarityConfig(percent=100).least_agreement == 64
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(percent=20)


def test_query_matches_reference(spark, sample_tables):
    assert_same_rows(
        queries.near_duplicates(spark, sample_tables),
        run_reference_query("near_duplicates", sample_tables),
    )
