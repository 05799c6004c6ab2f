"""Clean and tokenize a corpus: drop toxic, near-duplicate and benchmark-contaminated documents and redact secrets.

    python corpus_pipeline.py TABLES OUTPUT

``TABLES`` is the directory containing ``documents``, ``labels`` and ``benchmark``. Each stage takes the session, the
previous stage's output and that directory. Stages process the full text, return empty output for empty input, and
drop any input columns outside the ``documents`` schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.llm.bpe import BytePairCodec, with_round_trip
from tallywatch.llm.decontamination import with_contamination
from tallywatch.llm.near_duplicates import drop_near_duplicates
from tallywatch.llm.secret_scan import compute_fdr_cutoffs, redact_secrets
from tallywatch.llm.tables import read_corpus, read_training_labels
from tallywatch.llm.toxicity import train_toxicity, with_toxicity
from tallywatch.llm.vocabulary import read_vocabulary
from tallywatch.session import build_session
from tallywatch.storage import Workspace, materialize_to_parquet

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.5 or more, using a model trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. All rows are kept unless the
    labels include both classes.
    """
    model = train_toxicity(
        read_corpus(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir, "toxic"),
    )
    return (
        with_toxicity(docs, model).where(~F.col("is_toxic")).select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the smallest id in each cluster linked by 80% similarity of five-word shingles.

    Rows with no words or no id are not clustered and are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text contains a benchmark passage, including duplicates. Null and empty texts are kept."""
    flagged_df = with_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))
    return flagged_df.where(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for those rows. Other rows pass through as is."""
    n_chars = F.when(F.size("secret_spans") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        redact_secrets(docs, compute_fdr_cutoffs(docs))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and a flag for whether they decode to the text. Null text is treated as empty."""
    decoded_df = with_round_trip(docs, BytePairCodec(read_vocabulary()))
    round_trips = F.col("decoded_text") == F.coalesce("text", F.lit(""))
    return decoded_df.select(
        *DOCUMENT_COLUMNS, "token_ids", "n_tokens", round_trips.alias("round_trips")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet on shared storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    *cleaning_stages, (final_stage_name, final_stage) = STAGES
    with Workspace(spark, "corpus") as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.table("documents", stage(spark, docs, sf_dir))
        return materialize_to_parquet(
            final_stage(spark, docs, sf_dir), final_stage_name
        )


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument("tables", help="folder that holds the corpus tables")
    parser.add_argument("output", help="new folder for the tokenized documents")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
