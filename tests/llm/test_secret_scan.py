"""All keys and passwords in this file are synthetic test data."""

import hashlib
import math
import re
from random import Random

import pytest
from pyspark.sql import functions as F

from tallywatch.llm import queries, randomness
from tallywatch.llm.secret_scan import (
    compute_fdr_cutoffs,
    redact_secrets,
    with_secret_spans,
)
from tallywatch.llm.tails import normal_tail
from tests.checks import rows
from tests.llm.corpus import (
    documents,
    collect_in_id_order,
    plan,
    stored,
    table,
    with_conflicting_columns,
    write_corpus,
)

PATTERNS = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def random_token(rng: Random, encoding: str, length: int) -> str:
    return "".join(rng.choices("".join(randomness.ENCODINGS[encoding]), k=length))


def reference_secret_scan(text: str) -> tuple:
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    counts = [
        sum(span[1] == pattern_index for span in spans) for pattern_index in range(3)
    ]
    return (
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def p_values(spark, p_value_fn, tokens: list[tuple[str, str]]) -> list[float]:
    tokens_df = table(
        spark,
        "n long, token string, encoding string",
        [(n, *token) for n, token in enumerate(tokens)],
    )
    return collect_in_id_order(
        tokens_df.withColumn("p", p_value_fn(F.col("token"), F.col("encoding"))), "p"
    )


def test_pattern_spans_match_reference(spark, tmp_path, sample_tables):
    parts = [
        "token",
        "SeCreT",
        "api_key",
        "apikey",
        "ſecret",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "\n",
        "😀",
        "é",
    ]
    parts += ["AKIA", "AKIA0123456789ABCD", "deadbeef", "0123456789ab", "x.y-z"]
    rng = Random(1)
    texts = [
        None,
        "",
        'token=secret: "abcdefghijklmnop"',
        "password = deadbeefdeadbeef",
    ]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 80))) for _ in range(300)]
    texts += [doc["text"] for doc in stored(sample_tables, "documents")]
    texts += ["😀 0123456789abcdef " * 20_000, "f" * 1_000_000]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None, None, None) for doc_id, text in enumerate(texts)
        ],
    )
    actual = rows(queries.secret_spans(spark, corpus_dir))
    assert [row[:-1] for row in actual] == [
        (doc_id, *reference_secret_scan(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert [row[-1] for row in actual[:4]] == ["", "", "", "assign:0:27,hex:11:27"]


def test_reports_full_assignment_but_checks_and_redacts_only_the_value(spark, tmp_path):
    texts = ['😀 "API_KEY": "correct.horse"', "password      = short.horse"]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None, None, None) for doc_id, text in enumerate(texts)
        ],
    )
    assert rows(queries.secret_spans(spark, corpus_dir)) == [
        (0, 1, 0, 0, hashlib.sha256(b"assign:3:27").hexdigest(), "assign:3:27"),
        (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
    assert collect_in_id_order(redact_secrets(documents(spark, texts), {}), "text") == [
        '😀 "API_KEY": "[SECRET]"',
        texts[1],
    ]


def test_normal_tail_matches_erfc(spark):
    z_scores_df = table(spark, "z double", [(z / 2,) for z in range(-8, 12)])
    for z, tail in rows(z_scores_df.withColumn("tail", normal_tail(F.col("z")))):
        assert tail == pytest.approx(math.erfc(z / math.sqrt(2)) / 2, rel=0.005)


def test_random_token_rejection_rate_matches_significance_level(spark):
    rng = Random(2)
    tokens = [
        (random_token(rng, encoding, rng.randint(20, 90)), encoding)
        for encoding in randomness.ENCODINGS
        for _ in range(500)
    ]
    for p_value_fn in (
        randomness.uniformity_p_value,
        randomness.runs_p_value,
        randomness.serial_p_value,
    ):
        assert (
            0.02
            < sum(p <= 0.05 for p in p_values(spark, p_value_fn, tokens)) / len(tokens)
            < 0.07
        )
    assert (
        sum(p <= 0.01 for p in p_values(spark, randomness.battery_p_value, tokens))
        / len(tokens)
        < 0.015
    )


@pytest.mark.parametrize(
    ("test", "token"),
    [
        (randomness.uniformity_p_value, "7a77aa7a7aa777a7a77a7aa7"),
        (randomness.runs_p_value, "0a9b1c8d2e7f3a6b4c5d0e9f"),
        (randomness.serial_p_value, "0123456789abcdeffedcba9876543210"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(spark, test, token):
    assert p_values(spark, test, [(token, "hex")])[0] < 1e-4


def test_infers_encoding_with_smallest_matching_alphabet(spark):
    expected = {
        "0f": "hex",
        "0F": "upper hex",
        "Z7": "base32",
        "z9": "base36",
        "Z9": "upper base36",
        "Zz": "base62",
    }
    expected |= {"a+": "base64", "a-": "base64url", "+-": None}
    inferred_df = documents(spark, expected).select(
        "text", randomness.infer_encoding(F.col("text"))
    )
    assert dict(rows(inferred_df)) == expected


def test_detects_standalone_keys_and_ignores_non_random_tokens(spark):
    rng = Random(3)
    keys = [
        f"7{random_token(rng, encoding, 39)}"
        for encoding in ("base62", "base64", "base32", "upper hex") * 50
    ]
    prefixes = "/usr/share/documentation/chapter", "QUARTERLY_REPORT_FOR_"
    non_random_tokens = [f"{prefix}{i}" for prefix in prefixes for i in range(100)]
    non_candidates = ["antidisestablishmentarianism", "2024-01-05-10-30-00-123"]
    docs_df = documents(
        spark, [f"é {token}." for token in keys + non_random_tokens + non_candidates]
    )
    spans = collect_in_id_order(
        with_secret_spans(docs_df, compute_fdr_cutoffs(docs_df)), "secret_spans"
    )
    assert spans[:200].count([{"start": 2, "end": 42, "kind": "random"}]) >= 196
    assert not any(spans[200:])


def test_cutoffs_follow_benjamini_hochberg_per_length_bucket(spark):
    rng = Random(4)
    short_tokens = [f"a1{random_token(rng, 'hex', 22)}" for _ in range(90)] + [
        f"{n}{'a' * 23}" for n in range(10)
    ]
    long_tokens = [f"{n}{'a' * 70}" for n in range(100)]
    cutoffs = compute_fdr_cutoffs(
        documents(spark, short_tokens + long_tokens + short_tokens[-1:] * 500)
    )
    assert cutoffs == {
        "hex 16": pytest.approx(0.001, rel=0.09),
        "hex 64": pytest.approx(0.01, rel=0.09),
    }


def test_redacts_secrets_and_handles_edge_cases(spark):
    key = "7" + random_token(Random(5), "base62", 39)
    expected = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        key: "[SECRET]",
        f"😀 token='x{key}.deadbeefdeadbeef.y' and AKIA0123456789ABCD": "😀 token='[SECRET]' and [SECRET]",
        "é deadbeefdeadbeef" * 20_000: "é [SECRET]" * 20_000,
    }
    docs_df = with_conflicting_columns(documents(spark, [*expected, *expected]))
    redacted_df = redact_secrets(docs_df, compute_fdr_cutoffs(docs_df))
    assert collect_in_id_order(redacted_df, "text") == [*expected.values()] * 2
    assert redacted_df.columns == docs_df.columns
    assert not re.search("Exchange|Python|Arrow", plan(redacted_df))
    empty_df = documents(spark, [])
    assert redact_secrets(empty_df, compute_fdr_cutoffs(empty_df)).count() == 0
