from collections import Counter

from tallywatch.llm.training import SampleLimits, sample_labelled_texts
from tests.llm.corpus import documents, labels


def test_skewed_id_does_not_exceed_limit_or_dominate_sample(spark):
    ids = [*[0] * 2000, *range(1, 10)]
    docs_df = documents(
        spark, [f"{doc_id} text {i}" for i, doc_id in enumerate(ids)], ids
    )
    texts, sampled_labels = sample_labelled_texts(
        docs_df, labels(spark, [0, 1] * 5), SampleLimits(documents=10, text_bytes=100)
    )
    sampled_ids = [int(text.split()[0]) for text in texts.to_pylist()]
    assert sorted(sampled_ids) == list(range(10))
    assert sampled_labels.tolist() == [doc_id % 2 for doc_id in sampled_ids]


def test_sample_balances_classes_regardless_of_partitioning(spark):
    docs_df = documents(spark, map(str, range(5000)))
    labels_df = labels(spark, [int(n % 25 == 0) for n in range(5000)])
    limits = SampleLimits(documents=200, text_bytes=100)
    texts, sampled_labels = sample_labelled_texts(docs_df, labels_df, limits)
    assert len(texts) == 200
    assert min(Counter(sampled_labels).values()) > 75
    assert (
        sample_labelled_texts(docs_df.repartition(5), labels_df.repartition(3), limits)[
            0
        ]
        == texts
    )


def test_sample_drops_oversized_empty_and_duplicate_texts(spark):
    docs_df = documents(spark, ["copy", "copy", "é" * 3, "", None, "free"])
    texts, sampled_labels = sample_labelled_texts(
        docs_df,
        labels(spark, [1, 1, 0, 0, 0, None]),
        SampleLimits(documents=10, text_bytes=5),
    )
    assert (texts.to_pylist(), sampled_labels.tolist()) == (["copy"], [1])
