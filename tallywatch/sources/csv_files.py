"""Read comma-delimited CSV files with a header. Fields may be double-quoted, with inner quotes escaped as ``\\"``.

Lines end in LF or CRLF; lines that are empty or contain only spaces are skipped. Fields are always read as
strings and then cast individually, so a malformed value does not affect the rest of its row, and declared and
inferred types share the same parsing rules.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from tallywatch.functions.parsing import is_blank, parse_as
from tallywatch.sources.archives import with_source_file

# Candidate types for schema inference, narrowest first. Columns that match none fall back to string.
INFERABLE_TYPES = {"integer": LongType(), "double": DoubleType(), "date": DateType()}
_TYPE_BITS = {name: 1 << i for i, name in enumerate(INFERABLE_TYPES)}

_FIELD_AFTER_COMMA = r',(?:"(?:[^"\\]|\\.)*+")?[^,]*'


def read_fields(
    reader: DataFrameReader | DataStreamReader, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Read all files under ``folder`` into untrimmed string columns by position. Empty and missing fields are null.

    Spark's CSV source handles blank lines and line endings differently, and its text source has no line
    numbers, so a single Arrow pass is used to drop each file's header.
    """

    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_file_id = pa.array([None], pa.int64())
        for batch in batches:
            file_ids = batch["opened"]
            is_same_file = pc.equal(
                file_ids, pa.concat_arrays([prev_file_id, file_ids[:-1]])
            ).fill_null(False)
            yield batch.select(["value"]).filter(
                pc.or_(is_same_file, file_ids.is_null())
            )
            prev_file_id = file_ids[-1:]

    first_split_file_id = F.when(
        F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path")
    )
    lines = reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        "value", first_split_file_id.alias("opened")
    )
    text = F.col("value")
    line = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
    return (
        lines.mapInArrow(drop_headers, "value string")
        .where(~is_blank(line))
        .select(split_line(line, columns))
    )


def split_line(line: Column, columns: Sequence[str]) -> Column:
    """Parse a CSV line into string ``columns``, all null for a null line. Must be top-level in a ``select``."""
    return F.inline(
        F.array(F.from_csv(line, ", ".join(f"{name} string" for name in columns)))
    )


def read_header_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the column names of the first non-empty file under ``folder``, or an empty list if there is none.

    Empty names become ``_c<position>``, and duplicate names (case-insensitive) are suffixed with their position.
    """
    files = with_source_file(
        spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    ).where("length > 0")
    sort_key = F.struct(
        F.when(F.col("piece").isNotNull(), F.col("file_name")), "piece", "path"
    )
    first_file = files.agg(F.min_by("_metadata.file_path", sort_key)).first()[0]
    if first_file is None:
        return []
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    field_count_expr = F.regexp_count(
        F.concat(F.lit(","), "value"), F.lit(_FIELD_AFTER_COMMA)
    )
    is_first_split = (F.col("_metadata.file_path") == first_file) & (
        F.col("_metadata.file_block_start") == 0
    )
    header, num_fields = (
        lines.where(is_first_split).select("value", field_count_expr).first()
    )
    default_names = [f"_c{position}" for position in range(num_fields)]
    header_names = (
        spark.range(1)
        .select(split_line(F.lit(header.removesuffix("\r")), default_names))
        .first()
    )
    names = [
        name or fallback
        for name, fallback in zip(header_names, default_names, strict=True)
    ]
    while max((name_counts := Counter(map(str.lower, names))).values()) > 1:
        names = [
            f"{name}{position}" if name_counts[name.lower()] > 1 else name
            for position, name in enumerate(names)
        ]
    return names


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type name compatible with all values of each string column. Requires one scan."""
    types_df = df.agg(
        *(
            narrowest_type_name(F.bit_and(compatible_type_mask(F.col(name)))).alias(
                name
            )
            for name in df.columns
        )
    )
    return types_df.first().asDict()


def cast_to_inferred_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast string columns to the types returned by ``infer_types``."""
    parsed = {
        name: parse_as(F.col(name), INFERABLE_TYPES.get(type_name, StringType()))
        for name, type_name in types.items()
    }
    return df.withColumns(parsed)


def compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the inferable types ``text`` parses as (null for null). Aggregate with ``bit_and``."""

    def can_parse_as(type_name: str) -> Column:
        return parse_as(text, INFERABLE_TYPES[type_name]).isNotNull()

    # Numbers and dates start with a digit, sign or decimal point, so most other strings can skip the regex checks.
    return (
        F.when(text >= ":", 0)
        .when(can_parse_as("integer"), _TYPE_BITS["integer"] | _TYPE_BITS["double"])
        .when(can_parse_as("double"), _TYPE_BITS["double"])
        .when(can_parse_as("date"), _TYPE_BITS["date"])
        .when(text.isNotNull(), 0)
    )


def narrowest_type_name(type_mask: Column) -> Column:
    """Return the narrowest type name in a ``compatible_type_mask``, or ``string`` if the mask is zero or null."""
    candidates = (
        F.when(type_mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    )
    return F.coalesce(*candidates, F.lit("string"))
