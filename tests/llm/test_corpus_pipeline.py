from random import Random

import pytest

import corpus_pipeline
from tallywatch.llm.tables import read_corpus
from tallywatch.storage import materialize_to_parquet
from tests.checks import rows
from tests.llm.corpus import prose, with_conflicting_columns, write_corpus

# Both the insult and the credential are synthetic.
INSULT = "zorgwick"
CREDENTIAL = "password=correct.horse.battery"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    rng = Random(1)
    base_text = prose(rng, 300)
    benchmark_text = prose(rng, 30)
    labelled_docs = [
        (1000 + i, f"{prose(rng, 40)} {INSULT * (i % 2)}") for i in range(200)
    ]
    test_docs = [
        (1, f"{base_text} {INSULT}"),
        (2, base_text),
        (2, base_text),
        (3, f"{base_text} and more"),
        (4, f"{prose(rng, 20) * 5000} {benchmark_text}"),
        (5, f"Bado {CREDENTIAL} kimu."),
        (6, None),
        (7, ""),
        (None, "Lefa nopi."),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in labelled_docs + test_docs
        ],
        labels=[(doc_id, None, doc_id % 2) for doc_id, _ in labelled_docs],
        benchmark=[(1, benchmark_text)],
    )


def test_each_stage_processes_previous_stage_output(spark, corpus):
    docs, doc_ids_by_stage = read_corpus(spark, corpus, "documents"), {}
    schema = docs.schema
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        docs = materialize_to_parquet(
            stage(spark, with_conflicting_columns(docs), corpus), name
        )
        doc_ids_by_stage[name] = [
            doc_id for (doc_id,) in rows(docs, "doc_id") if not doc_id or doc_id < 1000
        ]
    assert doc_ids_by_stage == {
        "toxicity": [None, 2, 2, 3, 4, 5, 6, 7],
        "near_duplicates": [None, 2, 4, 5, 6, 7],
        "decontamination": [None, 2, 5, 6, 7],
        "secrets": [None, 2, 5, 6, 7],
        "bpe": [None, 2, 5, 6, 7],
    }
    assert rows(docs.where("doc_id >= 1000"), "doc_id") == [
        (doc_id,) for doc_id in range(1000, 1200, 2)
    ]
    redacted_text = "Bado password=[SECRET] kimu."
    assert rows(docs.where("doc_id IN (5, 6)"), "text", "n_chars") == [
        (None, None),
        (redacted_text, len(redacted_text)),
    ]
    assert rows(
        docs.where("NOT round_trips OR n_tokens = 0"), "doc_id", "round_trips"
    ) == [(6, True), (7, True)]


def test_empty_tables_return_no_rows(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert result.columns == [
        *corpus_pipeline.DOCUMENT_COLUMNS,
        "token_ids",
        "n_tokens",
        "round_trips",
    ]
    assert result.count() == 0
