"""Detect and redact secrets, using regexes for known formats and randomness tests for all other keys.

The null hypothesis is that a long token mixing letters and digits is a random key. A discovery is therefore a
token that the test battery rejects as non-random, and a missed key is a false discovery. The Benjamini-Hochberg
procedure controls the false discovery rate (FDR) separately for each encoding and length bucket, because the
tests have far more power on long tokens and easy discoveries there must not relax the threshold for short ones.
"""

from collections.abc import Callable, Mapping
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.arrays import evaluate_once, let
from tallywatch.llm.randomness import battery_p_value, infer_encoding

# Span kinds, in tie-break order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 12
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_PATTERN = "[0-9a-f]{16,}"
LONG_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}"

FALSE_DISCOVERY_RATE = 0.01
REDACTED = "[SECRET]"

# P-values are binned on a log scale, so Benjamini-Hochberg only sorts a few rows per stratum.
_STEPS_PER_HALVING, _FINEST_STEP = 8, 512

Cutoffs = Mapping[str, float]


def compute_fdr_cutoffs(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> Cutoffs:
    """Return each stratum's p-value cutoff, at or below which a token is considered non-random.

    Each distinct candidate token in the corpus is counted once, and strata with no discoveries are omitted.
    The result is bounded by 8 encodings times 31 length buckets.
    """
    long_tokens = docs.select(
        F.explode_outer(
            F.regexp_extract_all("text", F.lit(LONG_TOKEN_PATTERN), 0)
        ).alias("token")
    )
    scores = (
        long_tokens.where(_is_candidate(F.col("token")))
        .distinct()
        .select(evaluate_once(_score_randomness(F.col("token"))))
    )
    p_value_bin = F.least(
        F.floor(-_STEPS_PER_HALVING * F.log2("col.p_value")), F.lit(_FINEST_STEP)
    )
    histogram = scores.groupBy("col.stratum", p_value_bin.alias("step")).count()

    stratum_window = Window.partitionBy("stratum")
    cumulative_fraction = F.sum("count").over(
        stratum_window.orderBy(F.desc("step"))
    ) / F.sum("count").over(stratum_window)
    thresholds = histogram.withColumn(
        "cutoff", false_discovery_rate * cumulative_fraction
    )
    significant_bins = thresholds.where(
        2 ** (-F.col("step") / _STEPS_PER_HALVING) <= F.col("cutoff")
    )
    return dict(significant_bins.groupBy("stratum").max("cutoff").collect())


def with_secret_spans(
    docs: DataFrame, cutoffs: Cutoffs, whole_assignments: bool = False
) -> DataFrame:
    """Add ``secret_spans``, an array of ``start``, ``end`` and ``kind`` structs.

    Offsets are zero-based, end-exclusive and measured in code points. An assignment's span covers its value,
    or the full match including the keyword if ``whole_assignments`` is set. Spans of different kinds may
    overlap, and ties on ``start`` follow ``SECRET_KINDS`` order. Null or empty text has no spans, and duplicate
    rows get identical spans. The full text is scanned without a shuffle, in roughly linear time regardless of
    the number of spans.
    """
    text = F.coalesce("text", F.lit(""))
    cutoff_map = F.map_from_arrays(
        F.lit(list(cutoffs)).cast("array<string>"), F.lit(list(cutoffs.values()))
    )

    def extract_assignment(match: Column) -> Column:
        value = F.regexp_extract(match, ASSIGNMENT_PATTERN, 2)
        return F.when(
            F.length(value) >= MIN_ASSIGNED_VALUE_LENGTH,
            match if whole_assignments else value,
        )

    def keep_if_random(token: Column) -> Column:
        is_random = let(
            _score_randomness(token),
            lambda score: score["p_value"]
            > F.coalesce(cutoff_map[score["stratum"]], F.lit(-1.0)),
        )
        return F.when(_is_candidate(token) & is_random, token)

    rules = [
        (ASSIGNMENT_PATTERN, extract_assignment),
        (ACCESS_KEY_PATTERN, None),
        (HEX_PATTERN, None),
        (LONG_TOKEN_PATTERN, keep_if_random),
    ]
    sorted_spans = F.sort_array(
        F.concat(
            *(_find_match_spans(text, rank, *rule) for rank, rule in enumerate(rules))
        )
    )

    def label_span(span: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[span["rank"]]
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"), kind.alias("kind")
        )

    return docs.withColumn("secret_spans", F.transform(sorted_spans, label_span))


def redact_secrets(
    docs: DataFrame, cutoffs: Cutoffs, marker: str = REDACTED
) -> DataFrame:
    """Add ``secret_spans`` and replace each run of overlapping or adjacent spans in ``text`` with one ``marker``.

    Text without secrets, including null text, is unchanged. Span offsets refer to the original text.
    """
    spans = F.col("secret_spans")

    def redact(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.concat_ws("", F.slice(chars, start + 1, end - start))

        def get_preceding_text(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            return F.when(
                (index == 0) | (span["start"] > prev_end),
                slice_text(prev_end, span["start"]),
            )

        return F.concat_ws(
            marker,
            F.transform(spans, get_preceding_text),
            slice_text(F.array_max(max_ends), F.size(chars)),
        )

    running_max_ends = _prefix_scan(spans["end"], F.greatest)
    redacted_text = let(
        F.split("text", ""),
        lambda chars: let(running_max_ends, lambda max_ends: redact(chars, max_ends)),
    )
    text = F.when(F.size(spans) > 0, redacted_text).otherwise(F.col("text"))
    return with_secret_spans(docs, cutoffs).withColumn("text", text)


def _is_candidate(token: Column) -> Column:
    return (
        token.rlike("[0-9]")
        & token.rlike("[A-Za-z]")
        & infer_encoding(token).isNotNull()
    )


def _score_randomness(token: Column) -> Column:
    """Return a candidate's ``p_value`` and ``stratum`` (its encoding and its length rounded down to a power of two)."""

    def build_score(encoding: Column) -> Column:
        stratum = F.concat_ws(
            " ", encoding, (2 ** F.floor(F.log2(F.length(token)))).cast("long")
        )
        return F.struct(
            stratum.alias("stratum"), battery_p_value(token, encoding).alias("p_value")
        )

    return let(infer_encoding(token), build_score)


def _find_match_spans(
    text: Column,
    rank: int,
    pattern: str,
    extract_secret: Callable[[Column], Column] | None,
) -> Column:
    """Return the spans matching ``pattern``. ``extract_secret`` returns the suffix to report, or null to drop a match.

    Spark does not expose match offsets, so they are derived from a cumulative sum of match and gap lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        length = F.length(extract_secret(match) if extract_secret else match)
        return F.struct(
            (end - length).alias("start"), F.lit(rank).alias("rank"), end.alias("end")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            add,
        )
        spans = F.filter(
            F.zip_with(matches, ends, build_span),
            lambda span: span["start"].isNotNull(),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array, doubling the stride on each pass (Hillis-Steele)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = (2**level).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    return let(
        values,
        lambda initial: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(initial)))), initial, scan_step
        ),
    )
