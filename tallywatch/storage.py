"""Persist intermediate results to shared storage so that they survive executor loss."""

import json
import tempfile
import uuid
from contextlib import closing, suppress

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    fs, fs_path = hadoop_path(spark, pattern)
    return bool(fs.globStatus(fs_path))


def write_json(spark: SparkSession, path: str, value: object) -> None:
    """Write a small value to ``path`` as JSON."""
    fs, fs_path = hadoop_path(spark, path)
    with closing(fs.create(fs_path)) as stream:
        stream.write(json.dumps([value]).encode())


def read_json(spark: SparkSession, path: str, default: object = None):
    """Read a value written by ``write_json``, or return ``default`` if the file is missing or truncated."""
    fs, fs_path = hadoop_path(spark, path)
    if fs.exists(fs_path):
        with closing(fs.open(fs_path)) as stream, suppress(json.JSONDecodeError):
            return json.loads(stream.readAllBytes())[0]
    return default


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = _delete_on_exit(
            spark, "file:" + tempfile.mkdtemp(prefix="tallywatch-")
        )
    fs, fs_path = hadoop_path(spark, checkpoint_dir)
    if not f"{sc.getCheckpointDir()}/".startswith(
        f"{fs.makeQualified(fs_path).toString()}/"
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    return _delete_on_exit(
        spark, f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


def _delete_on_exit(spark: SparkSession, new_folder: str) -> str:
    fs, fs_path = hadoop_path(spark, new_folder)
    fs.mkdirs(fs_path)
    fs.deleteOnExit(fs_path)
    return new_folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` for reuse by multiple consumers, preserving partitioning and ordering."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics. Iterative jobs need
    this because a checkpoint inherits its plan's size estimate, which every self-join squares.
    """
    return _stored(rows, f"{create_temp_dir(rows.sparkSession, purpose)}/rows")


class Workspace:
    """Context manager for temporary tables. They are deleted on exit, so final results must be written elsewhere."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = create_temp_dir(spark, purpose)
        self._paths: dict[str, str] = {}

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or replace table ``name``, as in ``materialize_to_parquet``. ``rows`` may read the old version."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        materialized_df = _stored(rows, path)
        if name in self._paths:
            self._remove(self._paths[name])
        self._paths[name] = path
        return materialized_df

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *error) -> None:
        self._remove(self._folder)

    def _remove(self, temp_path: str) -> None:
        fs, fs_path = hadoop_path(self._spark, temp_path)
        fs.delete(fs_path, True)
        fs.cancelDeleteOnExit(fs_path)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
