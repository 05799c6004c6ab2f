"""Read Spark event logs as rows of ``app_id``, ``position`` and ``line``.

Sorting by ``position`` puts an application's lines in write order. Lines read from files also have a ``damage``
column. It is null except on the placeholder line that replaces the undecodable remainder of a corrupt file,
where it holds that file's ``path`` and ``problem``.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.session import apply_small_file_defaults
from tallywatch.sources.archives import with_source_file
from tallywatch.sources.log_codecs import CorruptLogError, read_lines

# Spark names its logs <app>, <app>.inprogress or eventlog_v2_<app>/events_<n>_<app>.
# Compressed files have a codec extension after the application ID.
_ROLLED_FOLDER = "eventlog_v2_"
_ROLLED_FILE = "/events_"
_SPARK_CODECS = ("lz4", "lzf", "snappy", "zstd")
_SUFFIX_PATTERN = rf"(?:\.({'|'.join(_SPARK_CODECS)}|gz))?(?:\.inprogress|\.compact)?$"

_UNREADABLE_MARKER = b"(unreadable)"
_BUFFER_BYTES = 1 << 20


def read_event_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all completed, in-progress and rolling logs under ``folder``, plain or compressed.

    Plain logs are read in the JVM and split across tasks. Logs compressed with a Spark codec are streamed.
    """
    text_df = apply_small_file_defaults(spark).read.text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    plain_df = with_source_file(
        text_df.where(~_codec(F.col("_metadata.file_name")).isin(*_SPARK_CODECS))
    )
    position = _position(_file_no(), F.col("_metadata.file_block_start"))
    lines = plain_df.select(_app_id(), position, F.col("value").alias("line"))
    compressed_files = list_event_logs(spark, folder).where(
        F.col("codec").isin(*_SPARK_CODECS)
    )
    return lines.unionByName(
        stream_event_logs(compressed_files), allowMissingColumns=True
    )


def list_event_logs(spark: SparkSession, folder: str) -> DataFrame:
    """List non-empty log files with their ``app_id``, ``path``, ``codec``, ``length`` and ``modified`` time."""
    reader = apply_small_file_defaults(spark).read
    files = with_source_file(
        reader.load(
            folder, "binaryFile", recursiveFileLookup=True, ignoreMissingFiles=True
        )
    )
    codec = F.nullif(_codec(F.col("_metadata.file_name")), F.lit("")).alias("codec")
    modified = F.col("modificationTime").alias("modified")
    return files.where("length > 0").select(
        _app_id(), "file_name", "piece", "path", codec, "length", modified
    )


def stream_event_logs(files: DataFrame) -> DataFrame:
    """Read the lines of files from ``list_event_logs``. Executors stream each file through a PyArrow file system."""
    endpoint = files.sparkSession._jsc.hadoopConfiguration().get("fs.s3a.endpoint")

    def open_stream(path: str) -> pa.NativeFile:
        scheme, _, fs_path = path.partition(":")
        if scheme == "file":
            fs = pyarrow.fs.LocalFileSystem()
        elif scheme == "s3a":
            fs = pyarrow.fs.S3FileSystem(endpoint_override=endpoint)
            fs_path = fs_path.lstrip("/")
        else:
            fs, fs_path = pyarrow.fs.FileSystem.from_uri(path)
        return fs.open_input_stream(
            fs_path, compression=None, buffer_size=_BUFFER_BYTES
        )

    def build_batch(
        file: pa.RecordBatch, lines: pa.Array, error_message: str | None = None
    ) -> pa.RecordBatch:
        path = file["path"][0] if error_message else pa.scalar(None, pa.string())
        metadata = [
            file["app_id"][0],
            file["file_no"][0],
            file["piece"][0],
            path,
            pa.scalar(error_message, pa.string()),
        ]
        columns = [*(pa.repeat(value, len(lines)) for value in metadata), lines]
        return pa.record_batch(
            columns, ["app_id", "file_no", "piece", "path", "problem", "line"]
        )

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            try:
                with open_stream(file["path"][0].as_py()) as stream:
                    yield from (
                        build_batch(file, lines)
                        for lines in read_lines(stream, file["codec"][0].as_py())
                    )
            except (CorruptLogError, FileNotFoundError) as error:
                yield build_batch(file, pa.array([_UNREADABLE_MARKER]), str(error))

    schema = "app_id string, file_no long, piece long, path string, problem string, line binary"
    lines = files.select("app_id", _file_no(), "piece", "path", "codec").mapInArrow(
        decode_files, schema
    )
    error_details = F.when(
        F.col("problem").isNotNull(), F.struct("path", "problem")
    ).alias("damage")
    position = _position(F.col("file_no"), F.lit(0).cast("long"))
    return lines.select("app_id", position, F.col("line").cast("string"), error_details)


def damaged_logs(lines: DataFrame) -> DataFrame:
    """Return the ``app_id``, ``path`` and ``problem`` of each file that could not be fully decoded."""
    return lines.where(F.col("damage").isNotNull()).select("app_id", "damage.*")


def archived_log_lines(archive_df: DataFrame) -> DataFrame:
    """Convert a table or stream of ``app_id``, ``file_no``, ``line_no`` and ``line`` to the log line schema."""
    return archive_df.select(
        "app_id", F.struct("file_no", "line_no").alias("position"), "line"
    )


def _codec(file_name: Column) -> Column:
    return F.regexp_extract(file_name, _SUFFIX_PATTERN, 1)


def _is_rolled() -> Column:
    return F.col("file_name").startswith(_ROLLED_FOLDER) & F.col("file_name").contains(
        _ROLLED_FILE
    )


def _app_id() -> Column:
    parent_dir = F.substring_index("file_name", "/", 1)
    base_name = F.substring_index("file_name", "/", -1)
    return (
        F.when(_is_rolled(), F.substr(parent_dir, F.lit(len(_ROLLED_FOLDER) + 1)))
        .when(base_name.contains("."), F.regexp_replace(base_name, _SUFFIX_PATTERN, ""))
        .otherwise(base_name)
        .alias("app_id")
    )


def _file_no() -> Column:
    file_no = F.split_part(
        F.substring_index("file_name", "/", -1), F.lit("_"), F.lit(2)
    ).try_cast("long")
    return F.when(_is_rolled(), file_no).otherwise(1).alias("file_no")


def _position(file_no: Column, split_offset: Column) -> Column:
    row_id = F.monotonically_increasing_id().alias("row")
    return F.struct(file_no, "piece", split_offset.alias("split"), row_id).alias(
        "position"
    )
