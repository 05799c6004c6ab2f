"""Quality rules with thresholds calibrated to bound the false rejection rate in every stratum.

Each rule has a nominal limit, and a document's severity is its largest ratio of a metric to that limit. Labelled
good documents determine how far the limits must be relaxed in each stratum, as in Angelopoulos et al., "Learn
then Test", 2021. A fixed grid of cutoffs is tested with exact binomial tails. The cutoffs are nested, so this is
a fixed-sequence test that needs no correction within a stratum. A Bonferroni correction is applied across strata.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.arrays import let
from tallywatch.llm.lookups import with_lookup
from tallywatch.llm.tails import binomial_cdf
from tallywatch.operators.skew import broadcast_if_small
from tallywatch.storage import materialize_to_parquet

WORD, SYMBOL, CAPITAL = r"[^\x20\x09-\x0D]+", r"[#*$%&|<>]", r"\p{Lu}"
FEWEST_WORDS, MOST_REPEATED_PERCENT = 50, 50
REPEAT_WINDOW = 3

# Nominal limits, as (numerator column, denominator column, maximum ratio).
RULES = (
    ("n_symbols", "n_words", 0.1),
    ("n_dup_lines", "n_lines", 0.5),
    ("n_repeat_words", "n_words", 0.4),
    ("n_capitals", "word_chars", 0.4),
    ("word_chars", "n_words", 12.0),
    ("n_words", "word_chars", 0.4),
)
# Candidate severity cutoffs for calibration, strictest first.
CUTOFF_GRID = (
    1.0,
    1.125,
    1.25,
    1.5,
    1.75,
    2.0,
    2.5,
    3.0,
    4.0,
    6.0,
    8.0,
    12.0,
    16.0,
    24.0,
    32.0,
)


@dataclass(frozen=True)
class CalibrationTarget:
    """Maximum ``false_rejection`` rate for good documents, guaranteed jointly over all strata with ``confidence``."""

    false_rejection: float = 0.05
    confidence: float = 0.95


DEFAULT_CALIBRATION_TARGET = CalibrationTarget()


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    target: CalibrationTarget = DEFAULT_CALIBRATION_TARGET,
) -> DataFrame:
    """Return the ``compute_text_metrics`` columns, the stratum's ``cutoff`` and a ``kept`` flag for each row.

    ``labels`` has ``doc_id`` and ``label`` (1 for good); label rows with a null in either are ignored. A row is
    kept if it passes the base rules and its severity is at or below the cutoff. A stratum with too few labels
    to meet ``target`` has no cutoff, so only the base rules apply. Null is treated as a separate stratum.
    """
    metrics = materialize_to_parquet(
        compute_text_metrics(docs, stratum_col), "text-measures"
    )
    cutoffs = calibrate_cutoffs(metrics, labels, target).select(
        F.struct("stratum"), "cutoff"
    )
    within_cutoff = F.coalesce(F.col("severity") <= F.col("cutoff"), F.lit(True))
    with_cutoffs = with_lookup(
        metrics, F.struct("stratum"), broadcast_if_small(cutoffs)
    )
    return with_cutoffs.withColumn("kept", ~F.col("base_failed") & within_cutoff)


def compute_text_metrics(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, the rule counts, ``base_failed`` and ``severity`` for each row.

    Duplicate rows are preserved. The counts cover the whole text, take O(n log n) time and need no shuffle.
    A null or empty text has counts of 0, fails the base rules and has a null severity.
    """
    texts = docs.select(
        "doc_id",
        F.col(stratum_col).alias("stratum"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    tokenized = texts.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD), 0),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)),
        }
    )
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _words_in_repeated_windows(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(CAPITAL)),
    }
    counts = tokenized.select(
        "doc_id",
        "stratum",
        *(col.cast("long").alias(name) for name, col in count_exprs.items())
    )
    n_words = F.col("n_words")
    return counts.withColumns(
        {
            "base_failed": (n_words < FEWEST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * n_words),
            "severity": F.greatest(
                *(F.try_divide(num, denom) / limit for num, denom, limit in RULES)
            ),
        }
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    target: CalibrationTarget = DEFAULT_CALIBRATION_TARGET,
) -> DataFrame:
    """Return each stratum's ``n_good`` and the strictest ``cutoff`` that meets ``target``.

    ``n_good`` counts the good documents that pass the base rules. There is no sampling: each of them counts
    once, with the maximum severity of its rows.
    """
    good_rows = metrics.where(~F.col("base_failed")).join(
        labels.where(F.col("label") == 1), "doc_id", "left_semi"
    )
    good_docs = good_rows.groupBy("stratum", "doc_id").agg(
        F.max("severity").alias("severity")
    )
    rejected_counts = F.array(
        *(F.count_if(F.col("severity") > cutoff) for cutoff in CUTOFF_GRID)
    )
    stratum_counts = good_docs.groupBy("stratum").agg(
        F.count("*").alias("n_good"), rejected_counts.alias("rejected")
    )
    strata = materialize_to_parquet(stratum_counts, "strata")
    alpha = (1 - target.confidence) / max(strata.count(), 1)

    def meets_target(_: Column, index: Column) -> Column:
        return (
            binomial_cdf(
                F.col("rejected")[index], F.col("n_good"), target.false_rejection
            )
            <= alpha
        )

    return strata.select(
        "stratum",
        "n_good",
        F.array_min(F.filter(F.lit(list(CUTOFF_GRID)), meets_target)).alias("cutoff"),
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting by 64-bit hash so that duplicates are adjacent."""

    def hash_ngram(start: Column) -> Column:
        ngram_hash = F.xxhash64(
            *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(ngram_hash.alias("content"), start.alias("start"))

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            previous = F.get(sorted_ngrams, index - 1)
            following = F.get(sorted_ngrams, index + 1)
            return (ngram["content"] == previous["content"]) | (
                ngram["content"] == following["content"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, index: start - F.get(starts, index - 1)
        )
        return F.aggregate(
            gaps,
            F.lit(0),
            lambda total, gap: total + F.least(gap, F.lit(REPEAT_WINDOW)),
        )

    ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), hash_ngram)
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW,
        let(let(ngrams, find_repeated_starts), count_covered),
    ).otherwise(0)
