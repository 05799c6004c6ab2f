"""Replay historical data through a streaming job to reproduce its output."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.storage import create_temp_dir
from tallywatch.streaming.job import StreamJob


def land_as_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(folder)


def replay(
    job_type: type[StreamJob],
    source_df: DataFrame,
    arrival_order: Column,
    waves: int = 2,
    land: Callable[[DataFrame, str], None] = land_as_parquet,
) -> StreamJob:
    """Replay ``source_df`` in ``waves`` batches of roughly equal size, by ascending ``arrival_order`` (a long).

    The job starts and stops once per batch, so each subsequent batch resumes from the checkpoint.
    Rows with equal ``arrival_order`` land in the same batch. Returns the job so that its tables can be read.
    """
    spark = source_df.sparkSession
    folder = create_temp_dir(spark, "replay")
    job = job_type(spark, f"{folder}/arriving", f"{folder}/output")
    quantiles = F.percentile_approx(
        arrival_order, [i / waves for i in range(1, waves + 1)], 100
    )
    boundaries = (source_df.agg(quantiles).first()[0] or [])[:-1]
    batch_index_expr = sum(
        ((arrival_order > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    for batch_index in range(len(boundaries) + 1):
        land(
            source_df.where(batch_index_expr == batch_index),
            f"{job.source}/wave-{batch_index}",
        )
        job.catch_up()
    return job
