"""Queries that apply each corpus operator to a directory of corpus tables, reducing long outputs to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.functions.arrays import count_where
from tallywatch.llm.bpe import BytePairCodec, with_round_trip
from tallywatch.llm.decontamination import with_contamination
from tallywatch.llm.language import detect_page_languages, train_text_model
from tallywatch.llm.line_quality import train_line_quality, with_quality
from tallywatch.llm.near_duplicates import near_duplicate_groups
from tallywatch.llm.quality_rules import apply_quality_rules
from tallywatch.llm.secret_scan import compute_fdr_cutoffs, with_secret_spans
from tallywatch.llm.sharding import make_shard_names, with_shard
from tallywatch.llm.shingles import SimilarityConfig
from tallywatch.llm.tables import read_corpus, read_training_labels
from tallywatch.llm.token_counts import PieceCounter, with_token_counts
from tallywatch.llm.toxicity import train_toxicity, with_toxicity
from tallywatch.llm.training import is_held_out
from tallywatch.llm.vocabulary import read_vocabulary

NUM_SHARDS = 256


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each web page's language, using a text model trained on the documents."""
    model = train_text_model(read_corpus(spark, sf_dir, "documents"))
    return detect_page_languages(read_corpus(spark, sf_dir, "pages"), model)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_corpus(spark, sf_dir, "documents")
    model = train_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
    return _select_evaluation_columns(
        with_toxicity(docs, model), "toxicity", "is_toxic"
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded text."""
    return with_round_trip(
        read_corpus(spark, sf_dir, "documents"), BytePairCodec(read_vocabulary())
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 80% Jaccard similarity of four-word shingles."""
    return near_duplicate_groups(
        read_corpus(spark, sf_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's tokens, using greedy longest-match tokenization with the byte-level vocabulary."""
    counter = PieceCounter.of_byte_vocabulary(read_vocabulary())
    return with_token_counts(read_corpus(spark, sf_dir, "documents"), counter).select(
        "doc_id", "n_tokens"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark passage, and which item it matches."""
    checked = with_contamination(
        read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "benchmark")
    )
    return checked.select("doc_id", "contaminated", "item_id", "matched_words")


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's rule counts and filter result, with cutoffs calibrated per language."""
    results = apply_quality_rules(
        read_corpus(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir, "quality"),
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "stratum", "severity", "cutoff"
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of the pattern matches."""
    docs = read_corpus(spark, sf_dir, "documents")
    spans = F.col("secret_spans")

    def count_spans(kind: str) -> Column:
        return count_where(spans, lambda span: span["kind"] == kind).alias(f"n_{kind}")

    def format_spans(span_array: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    return with_secret_spans(
        docs, compute_fdr_cutoffs(docs), whole_assignments=True
    ).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter(spans, lambda span: span["kind"] != "random")), 256
        ).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's line-based quality score and whether its label was held out from training."""
    docs = read_corpus(spark, sf_dir, "documents")
    model = train_line_quality(docs, read_training_labels(spark, sf_dir, "quality"))
    return _select_evaluation_columns(with_quality(docs, model), "quality", "is_good")


def shard_placement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's lookup table slot and assigned shard."""
    sharded = with_shard(
        read_corpus(spark, sf_dir, "documents"), make_shard_names(NUM_SHARDS)
    )
    return sharded.select("doc_id", "slot", "shard")


def _select_evaluation_columns(
    scored: DataFrame, score_col: str, prediction_col: str
) -> DataFrame:
    predicted = F.col(prediction_col).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col(score_col).alias("score"),
        predicted,
    )
