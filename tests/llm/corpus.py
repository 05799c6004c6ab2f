"""Builders and helpers for small synthetic test corpora."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywatch.definitions import get_sql_definition
from tallywatch.llm.tables import CORPUS_SCHEMAS

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]

# Output and intermediate column names used by the operators, plus names that require quoting.
CONFLICTING_COLUMNS = (
    "toxicity is_toxic quality line_quality is_good token_ids n_tokens decoded_text secret_spans slot shard "
    "contaminated item_id matched_words kept component_id set set_id count key row words lines stratum severity "
    "cutoff label token host vote col dotted.name"
).split()


def random_words(
    rng: Random, count: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def prose(rng: Random, count: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate ``count`` random words as sentences of up to 20 words, one sentence per line."""
    words = random_words(rng, count, syllables)
    return "\n".join(
        " ".join(words[start : start + 20]).capitalize() + "."
        for start in range(0, count, 20)
    )


def table(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, records)).coalesce(2)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    records = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return table(spark, "doc_id long, text string", records)


def labels(spark: SparkSession, label_values: Iterable[int | None]) -> DataFrame:
    return table(spark, "doc_id long, label int", enumerate(label_values))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("theirs")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def collect_in_id_order(result: DataFrame, column: str) -> list:
    return (
        result.select(result.columns[0], column)
        .toArrow()
        .sort_by(result.columns[0])[column]
        .to_pylist()
    )


def write_corpus(data_dir: Path, **records_by_table: list[tuple]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, records_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def stored(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_reference_query(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for corpus_table in CORPUS_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{corpus_table}.parquet").create_view(
                corpus_table
            )
        return connection.sql(get_sql_definition(query_name)).to_arrow_table()


def plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def _to_arrow_table(schema: str, records: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record, strict=True)) for record in records],
        arrow_schema,
    )
