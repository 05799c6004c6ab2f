"""Base class for streaming jobs that watch a source directory and write tables and a checkpoint to a target."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallywatch.concurrency import run_concurrently
from tallywatch.session import apply_memory_safety_defaults
from tallywatch.sources.tables import RAW_SCHEMAS, publish
from tallywatch.streaming.sinks import CommitJournal

# A callable that either appends to a log, or stages and returns a replacement.
DeferredWrite = Callable[[], object]


class StreamJob(ABC):
    """A streaming job that processes files arriving under ``source`` into tables under ``target``.

    After a failure, Spark replays the incomplete micro-batch through ``handle`` with the same batch ID. Logs and
    the commit journal are keyed by that ID, which provides exactly-once delivery.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        max_files_per_batch: int | None = None,
    ):
        self.spark = apply_memory_safety_defaults(spark)
        self.source = source
        self.target = target
        self.max_files_per_batch = max_files_per_batch

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``handle``."""

    @abstractmethod
    def writes(self, batch_df: DataFrame, batch_id: int) -> list[DeferredWrite]:
        """Return the deferred writes that apply one micro-batch to the stored tables. They run concurrently."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current contents of the job's main output table."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without an interval such as ``"10 seconds"``, process available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.target}/_checkpoint")
            .foreachBatch(self.handle)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start().awaitTermination()

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        journal = CommitJournal(self.spark, f"{self.target}/_journal")
        if journal.finish() < batch_id:
            journal.commit(
                batch_id, run_concurrently(self.spark, self.writes(batch_df, batch_id))
            )
        else:
            # This batch is already committed, but it must still be consumed for Spark's state store to advance.
            batch_df.write.save(format="noop", mode="append")

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for reuse within a micro-batch. The next batch overwrites it, keeping storage bounded."""
        return publish(df, f"{self.target}/_staged/{name}")

    def reader(self) -> DataStreamReader:
        # By default Spark skips files over a week older than the newest one, which could drop copied files.
        reader = self.spark.readStream.options(
            recursiveFileLookup="true", maxFileAge="36500d"
        )
        return (
            reader.option("maxFilesPerTrigger", self.max_files_per_batch)
            if self.max_files_per_batch
            else reader
        )

    def arriving(self, table_name: str) -> DataFrame:
        """Stream Parquet files from ``source`` using the schema of the given raw table."""
        return self.reader().schema(RAW_SCHEMAS[table_name]).parquet(self.source)
