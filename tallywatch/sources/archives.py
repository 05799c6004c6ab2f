"""Restore text files from line-level archive tables so that file-based jobs can be rerun.

Spark controls output file names, so each file is restored as a partition directory,
``piece=<n>-<name>/``. Large files are split into chunks, which are written in parallel.
"""

import os
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.storage import hadoop_path

LINES_PER_CHUNK = 100_000

_CHUNK_DIR_PREFIX = "piece="
# Characters that Spark escapes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def restore_order_files(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write archived CSV lines to a new ``folder``, repeating each file's header in every chunk."""
    is_header = F.col("line_no") == 1
    header = F.coalesce(F.max(F.when(is_header, F.col("line"))), F.lit("")).alias(
        "line"
    )
    files = lines.groupBy("file_name").agg(
        F.collect_set(_chunk_id(lines_per_piece)).alias("pieces"), header
    )
    headers = files.select(F.explode("pieces").alias("piece"), "line")
    content = _assign_chunks(lines.where(~is_header), lines_per_piece).unionByName(
        headers, allowMissingColumns=True
    )
    # Terminate lines that already end in a carriage return with CRLF, so the original CR is preserved on read.
    content = content.withColumn(
        "line", F.concat_ws("", "line", F.when(F.col("line").endswith("\r"), "\r"))
    )
    _write_chunks(content, folder)


def restore_event_logs(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write archived event log lines to a new ``folder``, deduplicating lines that were archived more than once."""
    _write_chunks(_assign_chunks(lines, lines_per_piece).distinct(), folder)


def with_source_file(scan_df: DataFrame) -> DataFrame:
    """Add ``file_name`` (including at most one parent directory) and ``piece`` columns to a file scan.

    For restored files, these hold the original file name and the chunk number. For other files, ``piece`` is null.
    """
    # Decode twice: the path is URI-encoded, and the writer also escaped the partition directory name.
    df = scan_df.withColumn(
        "file_name", F.substring_index("_metadata.file_path", "/", -2)
    )
    df = df.withColumn("file_name", _unescape(F.col("file_name")))
    name = F.col("file_name")
    chunk_prefix = F.substring_index("file_name", "-", 1)
    archived_name = _unescape(
        F.substr(F.substring_index(name, "/", 1), F.length(chunk_prefix) + 2)
    )
    source_columns = {
        "file_name": F.when(
            name.startswith(_CHUNK_DIR_PREFIX), archived_name
        ).otherwise(name),
        "piece": F.when(
            name.startswith(_CHUNK_DIR_PREFIX),
            F.substring_index(chunk_prefix, "=", -1).try_cast("long"),
        ),
    }
    return df.withColumns(source_columns)


def _chunk_id(lines_per_piece: int) -> Column:
    chunk_no = F.greatest(F.floor(F.col("line_no") / lines_per_piece), F.lit(0))
    return F.concat_ws("-", chunk_no, "file_name").alias("piece")


def _assign_chunks(lines: DataFrame, lines_per_piece: int) -> DataFrame:
    return lines.select(_chunk_id(lines_per_piece), "line_no", "line")


def _write_chunks(chunks_df: DataFrame, folder: str) -> None:
    # Write cost depends on file count as much as on data size, so partitions must not be coalesced by size.
    num_partitions = int(
        chunks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sorted_df = chunks_df.repartition(num_partitions, "piece").sortWithinPartitions(
        "piece", F.asc_nulls_first("line_no")
    )
    fs, fs_path = hadoop_path(chunks_df.sparkSession, folder)
    uri = fs.makeQualified(fs_path).toUri()
    if uri.getScheme() == "file":
        _write_to_shared_mount(sorted_df, uri.getPath())
    else:
        sorted_df.select("piece", "line").write.partitionBy("piece").text(folder)


def _write_to_shared_mount(sorted_df: DataFrame, folder: str) -> None:
    """Write chunks directly from each task to a mount shared by all executors, using Spark's partition layout.

    On a local file system, Hadoop without its native library spawns three processes per chunk to set permissions,
    and the commit moves chunks sequentially. Here each chunk is renamed only once complete, so task retries are safe.
    """
    os.makedirs(folder)

    def iter_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            yield from zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, lines in groupby(iter_lines(batches), itemgetter(0)):
            chunk_dir = f"{folder}/{_CHUNK_DIR_PREFIX}" + _PARTITION_ESCAPE_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", chunk_id
            )
            temp_path = f"{chunk_dir}/_{uuid.uuid4().hex}"
            os.makedirs(chunk_dir, exist_ok=True)
            with open(temp_path, "xb") as file:
                file.writelines(map(itemgetter(1), lines))
            os.replace(temp_path, f"{chunk_dir}/part-00000.txt")
        yield from ()

    line_bytes = F.concat_ws("", "line", F.lit("\n")).cast("binary").alias("line")
    sorted_df.select("piece", line_bytes).mapInArrow(
        write_partition, "piece string"
    ).write.save(format="noop", mode="append")


def _unescape(text: Column) -> Column:
    return F.when(
        text.contains("%"), F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    ).otherwise(text)
