import math
import re
from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from tallywatch.llm import queries
from tallywatch.llm.quality_rules import (
    CUTOFF_GRID,
    CalibrationTarget,
    calibrate_cutoffs,
    apply_quality_rules,
    compute_text_metrics,
)
from tallywatch.llm.tails import binomial_cdf
from tests.checks import assert_same_rows, rows
from tests.llm.corpus import (
    run_reference_query,
    labels,
    plan,
    prose,
    table,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id long, text string, lang string"
METRICS_SCHEMA = "doc_id long, stratum string, severity double, base_failed boolean"
BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_text_metrics_match_reference(spark):
    rng, parts = Random(1), [
        "a",
        "b",
        "ab",
        "A",
        "😀",
        "#",
        "<|",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "\x85",
    ]
    distinct_words = [f"w{i}" for i in range(50)]
    exactly_half_repeated = " ".join(["x"] * 50 + distinct_words)
    texts = [
        None,
        "",
        " ",
        "a a a",
        "a a a a",
        " ".join(distinct_words),
        exactly_half_repeated,
        f"x {exactly_half_repeated}",
    ]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 400))) for _ in range(200)]
    texts += [prose(rng, 60_000) * 2, "same\n" * 100_000]
    metrics_df = compute_text_metrics(
        with_conflicting_columns(
            table(
                spark,
                DOCS_SCHEMA,
                [(doc_id, text, None) for doc_id, text in enumerate(texts)],
            )
        )
    )
    assert rows(metrics_df, "doc_id", *BASE_METRIC_COLUMNS) == [
        (doc_id, *reference_quality_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert not re.search("Exchange|Python|Arrow", plan(metrics_df))


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(k, n) for n in (1, 19, 21, 59, 400) for k in {0, 1, n // 20, n // 10, n}]
    counts_df = table(spark, "k long, n long", [*cases, (50_000_000, 10**9)])
    cdf_df = counts_df.withColumn("p", binomial_cdf(F.col("k"), F.col("n"), 0.05))
    *cdf_rows, (_, _, cdf_at_mean) = rows(cdf_df)
    for k, n, actual in cdf_rows:
        expected = sum(
            math.comb(n, i) * Fraction(1, 20) ** i * Fraction(19, 20) ** (n - i)
            for i in range(k + 1)
        )
        assert actual == pytest.approx(float(expected), rel=1e-9)
    assert cdf_at_mean == pytest.approx(0.5, abs=1e-3)


def test_more_strata_require_more_labels_per_stratum(spark):
    def compute_cutoffs(**stratum_sizes: int) -> list[tuple]:
        strata = [
            stratum for stratum, size in stratum_sizes.items() for _ in range(size)
        ]
        metrics_df = table(
            spark,
            METRICS_SCHEMA,
            [(doc_id, stratum, 1.0, False) for doc_id, stratum in enumerate(strata)]
            * 2,
        )
        return rows(calibrate_cutoffs(metrics_df, labels(spark, [1] * len(strata))))

    # 0.95 ** 59 is just below 0.05, and 0.95 ** 72 is just below 0.05 / 2 (two strata).
    assert compute_cutoffs(a=59) == [("a", 59, 1.0)]
    assert compute_cutoffs(a=71, b=72) == [("a", 71, None), ("b", 72, 1.0)]


def test_false_rejection_bound_holds_in_every_stratum(spark):
    rng = Random(2)
    scales = {f"s{i}": 0.3 + i / 10 for i in range(40)}
    samples = [
        (stratum, rng.expovariate(1 / scale), False)
        for stratum, scale in scales.items()
        for _ in range(500)
    ]
    metrics_df = table(
        spark, METRICS_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(samples)]
    )
    cutoffs = rows(
        calibrate_cutoffs(
            metrics_df,
            labels(spark, [1] * len(samples)),
            CalibrationTarget(false_rejection=0.1),
        )
    )
    true_rates = [math.exp(-cutoff / scales[stratum]) for stratum, _, cutoff in cutoffs]
    assert all(cutoff in CUTOFF_GRID for _, _, cutoff in cutoffs)
    assert 0.002 < min(true_rates) and max(true_rates) <= 0.1


def test_cutoffs_are_calibrated_on_good_documents_per_stratum(spark):
    def make_text_with_symbols(n_symbols: int) -> str:
        return " ".join(f"{'#' * (i < n_symbols)}word{i}" for i in range(100))

    calibration_docs = [
        (make_text_with_symbols(n_symbols), lang)
        for lang, n_symbols in (("code", 19), (None, 0))
        for _ in range(90)
    ]
    cases = [
        (None, make_text_with_symbols(0), None, 1.0, True),
        (1000, make_text_with_symbols(19), "code", 2.0, True),
        (1001, make_text_with_symbols(19), None, 1.0, False),
        (1001, make_text_with_symbols(19), None, 1.0, False),
        (1002, make_text_with_symbols(10), None, 1.0, True),
        (1003, make_text_with_symbols(90), "unlabelled", None, True),
        (1004, None, "code", 2.0, False),
    ]
    docs_df = table(
        spark,
        DOCS_SCHEMA,
        [(doc_id, *doc) for doc_id, doc in enumerate(calibration_docs)]
        + [case[:3] for case in cases],
    )
    result_df = apply_quality_rules(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(labels(spark, [None, 0, *[1] * 178])),
    )
    unlabelled_df = result_df.where("doc_id IS NULL OR doc_id >= 1000")
    assert rows(unlabelled_df, "doc_id", "cutoff", "kept") == [
        (case[0], *case[3:]) for case in cases
    ]
    assert (
        apply_quality_rules(table(spark, DOCS_SCHEMA, []), labels(spark, [])).count()
        == 0
    )


def test_query_matches_reference(spark, sample_tables):
    assert_same_rows(
        queries.quality_rules(spark, sample_tables),
        run_reference_query("quality_rules", sample_tables),
    )
