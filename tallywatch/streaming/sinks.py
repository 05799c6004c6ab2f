"""Exactly-once append and upsert sinks for ``foreachBatch``, backed by plain Parquet or JSON directories."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywatch.concurrency import run_concurrently
from tallywatch.operators.ranking import latest_per_key
from tallywatch.sources.tables import JSON_OPTIONS, empty_table, publish
from tallywatch.storage import read_json, write_json

_MAX_BUCKETS = 1 << 16


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _format_options(file_format: str) -> dict[str, str]:
    return JSON_OPTIONS if file_format == "json" else {}


def _bucket_id(clustered_by: Sequence[str], num_buckets: int) -> Column:
    return (
        F.pmod(F.xxhash64(*clustered_by), F.lit(num_buckets))
        .cast("int")
        .alias("bucket")
    )


@dataclass(frozen=True)
class AppendLog:
    """An append-only table with one ``batch=<id>`` partition per batch."""

    spark: SparkSession
    path: str
    schema: StructType | str
    file_format: str = "parquet"

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return its stored rows. The write is skipped if the batch is already committed."""
        batch_path = f"{self.path}/batch={batch_id}"
        if self._last_delivered() < batch_id:
            projected = df.select(_to_struct_type(self.schema).names)
            projected.write.save(
                batch_path,
                self.file_format,
                "overwrite",
                **_format_options(self.file_format),
            )
            write_json(self.spark, f"{self.path}/_delivered", batch_id)
        return self._load(batch_path)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        last_batch_id = self._last_delivered()
        if last_batch_id < 0:
            return empty_table(self.spark, self.schema)
        return (
            self._load(self.path).where(F.col("batch") <= last_batch_id).drop("batch")
        )

    def _last_delivered(self) -> int:
        return read_json(self.spark, f"{self.path}/_delivered", -1)

    def _load(self, path: str) -> DataFrame:
        return self.spark.read.load(
            path, self.file_format, self.schema, **_format_options(self.file_format)
        )


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored in ``bucket=<n>`` partitions. Key matching is null-safe.

    Rows are bucketed by a hash of ``clustered_by`` (the full key by default), and a batch reads and rewrites
    only the affected buckets. The bucket count doubles when the average bucket size exceeds ``bucket_rows``,
    which keeps the cost per batch roughly constant as the table grows.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType | str
    clustered_by: Sequence[str] = ()
    bucket_rows: int = 4096
    file_format: str = "parquet"

    def read(self) -> DataFrame:
        sizes = self._sizes()
        return Section(self, sizes, range(len(sizes))).rows

    def section(self, df: DataFrame) -> "Section":
        """Return the buckets that the rows of ``df`` hash to. This may evaluate ``df``, so materialise it first."""
        sizes = self._sizes()
        bucket_ids = df.select(
            _bucket_id(self.clustered_by or self.keys, len(sizes))
        ).distinct()
        return Section(
            self,
            sizes,
            [bucket for (bucket,) in bucket_ids.collect()] if len(sizes) > 1 else [0],
        )

    def upsert(self, df: DataFrame) -> "Replacement":
        """Stage an upsert of ``df``."""
        return self.section(df).upsert(df)

    def accumulate(self, increments: DataFrame) -> "Replacement":
        """Stage adding ``increments`` to the stored totals. A total stays null until a non-null value is added."""
        section = self.section(increments)
        sums = (
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in self.keys
        )
        return section.replace(
            increments.unionByName(section.rows).groupBy(*self.keys).agg(*sums)
        )

    def _sizes(self) -> list[int]:
        return read_json(self.spark, f"{self.path}/_bucket_rows", [0])


@dataclass(frozen=True)
class Section:
    """A subset of a table's buckets. ``sizes`` holds the row count of every bucket in the table."""

    table: KeyedTable
    sizes: list[int]
    buckets: Sequence[int]

    @property
    def size(self) -> int:
        return sum(self.sizes[bucket] for bucket in self.buckets)

    @cached_property
    def rows(self) -> DataFrame:
        table = self.table
        paths = [
            f"{table.path}/bucket={bucket}"
            for bucket in self.buckets
            if self.sizes[bucket]
        ]
        if not paths:
            return empty_table(table.spark, table.schema)
        return table.spark.read.load(
            paths, table.file_format, table.schema, **_format_options(table.file_format)
        )

    def upsert(
        self, changes: DataFrame, delete_where: str | None = None
    ) -> "Replacement":
        """Stage ``changes``, which must hash to these buckets. ``delete_where`` names the delete flag column."""
        is_deleted = F.col(delete_where) if delete_where else F.lit(False)
        merged = changes.select(*self.rows.columns, is_deleted.alias("_deleted"))
        if self.size:
            # Existing rows have a null delete flag, so incoming changes take precedence.
            merged = latest_per_key(
                merged.unionByName(self.rows, allowMissingColumns=True),
                self.table.keys,
                "_deleted",
            )
        return self.replace(merged.where(~F.col("_deleted").eqNullSafe(True)))

    def replace(self, df: DataFrame) -> "Replacement":
        """Stage a full overwrite of these buckets with ``df``. The table is unchanged until it is applied."""
        table = self.table
        staging_path = f"{self.table.path}/_staged/rows"
        clustered_by = list(table.clustered_by or table.keys)
        staged = publish(df.select(self.rows.columns), staging_path)

        def count_rows_per_bucket(num_buckets: int) -> Counter:
            staged_rows = table.spark.read.schema(staged.schema).parquet(staging_path)
            return Counter(
                dict(
                    staged_rows.groupBy(_bucket_id(clustered_by, num_buckets))
                    .count()
                    .collect()
                )
            )

        num_buckets, replaced_buckets = len(self.sizes), set(self.buckets)
        unchanged = Section(
            table,
            self.sizes,
            [bucket for bucket in range(num_buckets) if bucket not in replaced_buckets],
        )
        sizes = count_rows_per_bucket(num_buckets) + Counter(
            {bucket: self.sizes[bucket] for bucket in unchanged.buckets}
        )
        while (
            sizes.total() > num_buckets * table.bucket_rows
            and num_buckets < _MAX_BUCKETS
        ):
            num_buckets *= 2
        if num_buckets > len(self.sizes):
            unchanged.rows.write.parquet(staging_path, mode="append")
            sizes, replaced_buckets = count_rows_per_bucket(num_buckets), range(
                len(self.sizes)
            )
        return Replacement(
            path=table.path,
            file_format=table.file_format,
            staged=staging_path,
            schema=staged.schema.jsonValue(),
            clustered_by=clustered_by,
            sizes=[sizes[bucket] for bucket in range(num_buckets)],
            emptied=[
                bucket
                for bucket in replaced_buckets
                if not sizes[bucket] and (self.sizes[bucket] or num_buckets == 1)
            ],
        )


@dataclass(frozen=True)
class Replacement:
    """A staged bucket overwrite. Its fields are JSON-serialisable so it can be stored in the commit journal."""

    path: str
    file_format: str
    staged: str
    schema: dict
    clustered_by: list[str]
    sizes: list[int]
    emptied: list[int]

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(StructType.fromJson(self.schema)).parquet(self.staged)

    def apply(self, spark: SparkSession) -> None:
        """Overwrite the table's buckets with the staged data. This operation is idempotent."""
        staged_rows = self.rows(spark)
        options = _format_options(self.file_format)
        bucketed = staged_rows.select(
            "*", _bucket_id(self.clustered_by, len(self.sizes))
        )
        writer = (
            bucketed.hint("rebalance", "bucket") if len(self.sizes) > 1 else bucketed
        ).write
        writer.save(
            self.path,
            self.file_format,
            "overwrite",
            "bucket",
            partitionOverwriteMode="dynamic",
            **options,
        )
        for bucket in self.emptied:
            staged_rows.limit(0).write.save(
                f"{self.path}/bucket={bucket}", self.file_format, "overwrite", **options
            )
        write_json(spark, f"{self.path}/_bucket_rows", self.sizes)


@dataclass(frozen=True)
class CommitJournal:
    """A write-ahead log that makes a batch's replacements all-or-nothing, even across a restart.

    No table is modified until all of the batch's replacements are staged and logged. A failure before that
    point leaves the tables unchanged, and a later failure is recovered by replaying the log.
    """

    spark: SparkSession
    path: str

    def commit(self, batch_id: int, write_results: Sequence[object]) -> None:
        """Log and apply each ``Replacement`` in ``write_results``."""
        replacements = [
            asdict(result)
            for result in write_results
            if isinstance(result, Replacement)
        ]
        write_json(self.spark, f"{self.path}/prepared", [batch_id, replacements])
        self.finish()

    def finish(self) -> int:
        """Apply any pending replacements and return the last committed batch ID, or -1 if there is none."""
        applied_id = read_json(self.spark, f"{self.path}/applied", -1)
        prepared_id, replacements = read_json(
            self.spark, f"{self.path}/prepared", [applied_id, []]
        )
        if prepared_id != applied_id:
            run_concurrently(
                self.spark,
                [
                    partial(Replacement(**entry).apply, self.spark)
                    for entry in replacements
                ],
            )
            write_json(self.spark, f"{self.path}/applied", prepared_id)
        return prepared_id
