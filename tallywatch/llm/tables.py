"""Schemas and readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.llm.training import is_held_out
from tallywatch.session import apply_memory_safety_defaults

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read the table at ``<corpus_dir>/<table_name>.parquet``."""
    return (
        apply_memory_safety_defaults(spark)
        .read.schema(CORPUS_SCHEMAS[table_name])
        .parquet(f"{corpus_dir}/{table_name}.parquet")
    )


def read_training_labels(
    spark: SparkSession, corpus_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (``quality`` or ``toxic``) aliased to ``label``, excluding the held-out fold."""
    return (
        read_corpus(spark, corpus_dir, "labels")
        .where(~is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )
