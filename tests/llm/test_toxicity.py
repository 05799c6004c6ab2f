import zlib
from random import Random

import numpy as np
import pytest

from tallywatch.llm import queries, recurrent
from tallywatch.llm.toxicity import train_toxicity, with_toxicity
from tests.checks import rows
from tests.llm.corpus import (
    documents,
    collect_in_id_order,
    labels,
    plan,
    stored,
    with_conflicting_columns,
    random_words,
    write_corpus,
)

# Made-up insults.
INSULTS = ["zorgwick", "zorgwump", "zorgwozzle", "quaxhead"]


def generate_toxic_text(rng: Random, num_clean_words: int, num_insults: int) -> str:
    words = random_words(rng, num_clean_words) + rng.choices(INSULTS, k=num_insults)
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    label_values = [i % 3 == 0 for i in range(600)]
    texts = [
        generate_toxic_text(rng, rng.randint(5, 90), rng.randint(1, 2) * is_toxic)
        for is_toxic in label_values
    ]
    docs_df = with_conflicting_columns(documents(spark, [*texts, None, "?!"]))
    return train_toxicity(docs_df, labels(spark, [*map(int, label_values), 1, 0, 1]))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = recurrent.init_weights(np.array([0.0, 1, -1]), rng)
    weights = {name: value.astype(float) for name, value in initial_weights.items()}
    windows = rng.normal(size=(5, 2, 3))
    d_logits = np.array([1.0, -0.5])
    word_mask = np.arange(5)[:, None] < [5, 3]
    gradients, d_windows = recurrent.backward(
        weights, recurrent.forward(weights, windows, word_mask), d_logits
    )
    for values, gradient in [
        (windows, d_windows),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        perturbation = 1e-6 * rng.normal(size=values.shape)
        outputs = []
        for step in (perturbation, -2 * perturbation, perturbation):
            values += step
            outputs.append(
                recurrent.forward(weights, windows, word_mask).logits @ d_logits
            )
        assert (outputs[0] - outputs[1]) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )


def test_detects_single_insult_at_any_position_and_text_length(spark, model):
    clean_words = random_words(Random(2), 200_000)
    toxic_texts = [
        " ".join([*clean_words[:position], "Quaxhead!", *clean_words[position:70]])
        for position in range(71)
    ]
    long_texts = [
        " ".join([*clean_words, "zorgwick"]),
        " ".join(clean_words[:70] * 3000),
    ]
    assert collect_in_id_order(
        with_toxicity(documents(spark, toxic_texts + long_texts), model), "is_toxic"
    ) == [True] * 72 + [False]


def test_character_features_generalize_to_unseen_spelling(spark, model):
    texts = ["bado kimu zorgwicks lefa", "bado kimu tabletop lefa"]
    assert collect_in_id_order(
        with_toxicity(documents(spark, texts), model), "is_toxic"
    ) == [True, False]


def test_scoring_handles_edge_cases(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [None, "", "... 😀", *["zorgwump"] * 3], [1, 2, 3, 4, 4, None])
    )
    scored_df = with_toxicity(docs_df, model)
    scores = collect_in_id_order(scored_df, "toxicity")
    assert scores == [0, 0, 0, *[pytest.approx(scores[3], abs=1e-6)] * 3]
    assert scores[3] > 0.5
    assert scored_df.columns == docs_df.columns
    assert "Exchange" not in plan(scored_df)
    assert with_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("marks", [[], [None, None], [0, 0], [1, 1]])
def test_scores_are_zero_when_a_training_class_is_missing(spark, marks):
    docs_df = documents(spark, ["zorgwick", "bado"])
    assert collect_in_id_order(
        with_toxicity(docs_df, train_toxicity(docs_df, labels(spark, marks))),
        "toxicity",
    ) == [0, 0]


def test_training_handles_texts_without_words(spark):
    docs_df = documents(spark, ["!!!", "..."])
    assert collect_in_id_order(
        with_toxicity(docs_df, train_toxicity(docs_df, labels(spark, [1, 0]))),
        "toxicity",
    ) == [0, 0]


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_and_other_columns_do_not_change_scores(
    spark, tmp_path_factory, query
):
    texts = [
        generate_toxic_text(Random(doc_id), 20, doc_id % 2) for doc_id in range(40)
    ]
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(40)]

    def compute_scores(flip_held_out: bool, lang: str) -> list[tuple]:
        label_values = [
            doc_id % 2 ^ (flip_held_out and held_out[doc_id]) for doc_id in range(40)
        ]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"),
            documents=[
                (doc_id, text, lang, lang, None) for doc_id, text in enumerate(texts)
            ],
            labels=[
                (doc_id, label, label) for doc_id, label in enumerate(label_values)
            ],
        )
        return rows(query(spark, corpus_dir))

    baseline = compute_scores(flip_held_out=False, lang="en")
    assert [row[1] for row in baseline] == held_out
    assert compute_scores(flip_held_out=True, lang="de") == baseline


def test_held_out_recall_and_precision(spark, large_sample_tables):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in stored(large_sample_tables, "labels")
    }
    scored_rows = rows(queries.toxicity_scores(spark, large_sample_tables))
    outcomes = [
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scored_rows
        if held_out and doc_id in true_labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.85
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.9
