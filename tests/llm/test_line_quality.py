from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallywatch.llm import queries
from tallywatch.llm.batches import Ragged
from tallywatch.llm.line_quality import (
    forward_backward,
    extract_line_features,
    train_line_quality,
    with_quality,
)
from tests.checks import rows
from tests.llm.corpus import (
    documents,
    collect_in_id_order,
    labels,
    plan,
    prose,
    stored,
    with_conflicting_columns,
)


def junk(rng: Random, count: int) -> str:
    """Generate synthetic low-quality text by inserting symbols between words."""
    return prose(rng, count).replace(" ", "### ")


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    label_values = rng.choices([0, 1], k=200)
    texts = [
        (prose if is_good else junk)(rng, rng.randint(10, 200))
        for is_good in label_values
    ]
    docs_df = with_conflicting_columns(documents(spark, [*texts, None, " \n "]))
    return train_line_quality(docs_df, labels(spark, [*label_values, 1, 0, None]))


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = Ragged.of_lengths(rng.normal(size=17) * 2, np.array([1, 0, 9, 2, 5]))
    transitions = rng.normal(size=(2, 2))
    expected_marginals = []
    expected_transition_counts = np.zeros((2, 2))
    for sequence_scores in filter(len, scores):
        paths = np.array(list(product([0, 1], repeat=len(sequence_scores))))
        path_probs = np.exp(
            paths @ sequence_scores
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        path_probs /= path_probs.sum()
        expected_marginals.extend(path_probs @ paths)
        np.add.at(
            expected_transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            path_probs[:, None],
        )
    marginals, transition_counts = forward_backward(scores, transitions)
    assert marginals == pytest.approx(expected_marginals)
    assert transition_counts == pytest.approx(expected_transition_counts)


def test_line_features_are_independent_of_batching():
    texts = ["a a a a", "", " one two\n\n\tTwö 3 \n", "a a a a", "\n"]
    batch_features, lengths = extract_line_features(pa.array(texts))
    assert batch_features.lengths.tolist() == [1, 0, 2, 1, 0]
    assert lengths.tolist() == [7, 7, 5, 7]
    assert batch_features.values == pytest.approx(
        np.vstack([extract_line_features(pa.array([text]))[0].values for text in texts])
    )


def test_quality_is_length_weighted_mean_of_line_scores(spark, model):
    rng = Random(2)
    text = f"{prose(rng, 60)}\n\n{junk(rng, 60)}"
    (quality, line_scores), *_ = rows(
        with_quality(documents(spark, [text]), model), "quality", "line_quality"
    )
    assert [score > 0.5 for score in line_scores] == [True] * 3 + [False] * 3
    assert quality == pytest.approx(
        np.average(
            line_scores, weights=[len(line) for line in text.split("\n") if line]
        )
    )


def test_line_score_depends_on_adjacent_lines(spark, model):
    rng, borderline_line = Random(3), "Bado### kimu lefa### nopi ruse tavi."
    texts = [
        f"{generate(rng, 20)}\n{borderline_line}\n{generate(rng, 20)}"
        for generate in (prose, junk)
    ]
    good_context_scores, bad_context_scores = collect_in_id_order(
        with_quality(documents(spark, texts), model), "line_quality"
    )
    assert good_context_scores[1] > bad_context_scores[1] + 0.2


def test_handles_edge_cases_and_very_long_texts(spark, model):
    rng = Random(4)
    good_text = prose(rng, 80)
    texts = [
        None,
        "",
        " \n\t",
        good_text,
        good_text,
        prose(rng, 200_000),
        f"{good_text}\n{junk(rng, 200_000)}",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    scored_df = with_quality(docs_df, model)
    scores = collect_in_id_order(scored_df, "quality")
    assert scores[:5] == [0, 0, 0, scores[4], scores[3]]
    assert [score >= 0.3 for score in scores] == [
        False,
        False,
        False,
        True,
        True,
        True,
        False,
    ]
    assert scored_df.columns == docs_df.columns
    assert "Exchange" not in plan(scored_df)
    assert with_quality(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("marks", [[], [1, 1, 0]])
def test_rejects_nothing_when_a_class_has_no_training_lines(spark, marks):
    docs_df = documents(spark, ["One.", "Two.", " "])
    scored_df = with_quality(docs_df, train_line_quality(docs_df, labels(spark, marks)))
    assert rows(scored_df, "quality", "is_good") == [(0.5, True)] * 3


def test_held_out_accuracy(spark, large_sample_tables):
    true_labels = {
        row["doc_id"]: row["quality"] for row in stored(large_sample_tables, "labels")
    }
    scored_rows = rows(queries.quality_scores(spark, large_sample_tables))
    outcomes = [
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scored_rows
        if held_out and doc_id in true_labels
    ]
    for class_label in (0, 1):
        assert outcomes.count((class_label, class_label)) >= 0.97 * sum(
            label == class_label for label, _ in outcomes
        )
